"""Learned scores: accuracy on held-out documents, and awkward rows."""

from __future__ import annotations

import numpy as np
import pytest

from kopek.llm import quality, toxicity
from tests.conftest import table_root
from tests.llm.conftest import AWKWARD


def held_out(spark, root: str, scores, label: str) -> tuple[np.ndarray, np.ndarray]:
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", label)
    rows = scores.where("held_out").join(labels, "doc_id").select("predicted", label).collect()
    return tuple(np.array(rows).T)


def test_toxic_documents_are_found_and_clean_ones_left_alone(spark):
    root = table_root("sf0.1")
    predicted, toxic = held_out(spark, root, toxicity.toxicity_scores_at(spark, root), "toxic")
    assert predicted[toxic == 1].mean() > 0.85
    assert predicted[toxic == 0].mean() < 0.02


def test_quality_of_held_out_documents(spark):
    root = table_root("sf0.1")
    predicted, good = held_out(spark, root, quality.quality_scores_at(spark, root), "quality")
    assert (predicted == good).mean() > 0.97


def test_folded_spellings_and_exceptions():
    """The insults and the harmless phrase are made up for the test."""
    model = toxicity.ToxicityModel({"grumph": 5.0}, [" grumph valley "], (-5.0, 3.0, 1.0))
    plain, none = model.matcher().score("you grumph"), model.matcher().score("you there")
    assert plain > 0.5 > none
    assert model.matcher().score("you GRUMPHS!") > 0.5
    assert model.matcher().score("you ɢrumph") == none
    assert model.matcher().score("you grumрh") == plain  # a Cyrillic letter
    assert model.matcher().score("the Grumph Valley hotel") == pytest.approx(none, abs=0.01)
    assert model.matcher().score("megagrumph") == pytest.approx(none, abs=0.01)


def test_signs_and_digits_for_letters():
    """The insults and the harmless phrase are made up for the test."""
    model = toxicity.ToxicityModel({"glimpard": 5.0, "askrel": 5.0, "zug": 5.0}, ["zug valley"], (-5.0, 3.0, 0.0))
    score = model.matcher().score
    none = score("you there")
    for word in ("g1impard", "gl1mpard", "g!|mpard", "@glimpard", "!!gl1mp@rd", "@$krel", "!@$krel", "zug", "$zug!!", "so!zug"):
        assert score(f"you {word}") > 0.5 > none, word
    for word in ("zugs", "azug", "skrel", "Zug Valley!", "!zug valley"):
        assert score(f"you {word}") == none, word


def test_neighbours_of_a_term_are_taken_whole():
    """Made-up words: the one before the term is longer than any in the language."""
    text = toxicity.fold(f"a {'x' * 300}  !!zug {'y' * 300} end")
    start = text.index("zug")
    assert toxicity.word_before(text, start) == "x" * 300
    assert toxicity.TWO_WORDS.match(text, start).groups() == ("zug", "y" * 300)
    assert toxicity.word_before(toxicity.fold("zug"), 1) == ""


def test_short_insults_are_learned_as_whole_words(spark):
    """The insult is made up for the test."""
    texts = [("you !zug" if i % 4 == 0 else "a zugspitze tour") + f" number{i}" for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    assert "zug" in model.terms
    assert model.matcher().score("what a zug") > 0.5 > model.matcher().score("the zugspitze")


def test_interactions_equal_the_sum_over_all_pairs():
    rng = np.random.default_rng(2)
    x, v = rng.normal(size=(3, 6)), rng.normal(size=(6, 2))
    model = quality.FactorisationMachine(0.5, rng.normal(size=6), v, np.zeros(0), np.ones(0))
    pairs = [sum(r[i] * r[j] * (v[i] @ v[j]) for i in range(6) for j in range(i)) for r in x]
    assert np.allclose(model.margin(x), 0.5 + x @ model.linear + pairs)


def test_awkward_rows_get_scores(spark, clashing, no_docs):
    labels = spark.createDataFrame([(1, 1), (3, 0), (6, 0), (8, None), (None, 1), (77, 1)], "doc_id long, mark int")
    for learn, score in ((toxicity.learn_toxicity, toxicity.with_toxicity), (quality.learn_quality, quality.with_quality)):
        for some in (labels, labels.limit(0)):
            model = learn(clashing, some, "mark")
            rows = score(clashing, model, score_col="mark").collect()
            assert len(rows) == len(AWKWARD) and all(0 <= row.mark <= 1 for row in rows)
        assert score(no_docs, learn(no_docs, labels, "mark")).count() == 0
