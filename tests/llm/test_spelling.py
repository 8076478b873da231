"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random

import pytest

from kopek.llm import spelling


def plain_near(a: str, b: str) -> bool:
    """One edit apart, by the usual table of distances."""
    above = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
        above = row
    return above[-1] == 1


def plain_variants(counts: dict[str, int]) -> set[tuple]:
    near = {a: sorted((b for b in counts if plain_near(a, b)), key=lambda b: (-counts[b], b)) for a in counts}
    form = {a: near[a][0] if near[a] and counts[near[a][0]] >= 2 * counts[a] else None for a in counts}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {(a, form[a], root(a), counts[a], len(near[a]), counts.get(form[a])) for a in counts}


@pytest.mark.parametrize("trie_words", [50_000, 3])
def test_variants_of_many_close_words(spark, monkeypatch, trie_words):
    """Also when each branch of the trie is dealt over many small tries."""
    monkeypatch.setattr(spelling, "TRIE_WORDS", trie_words)
    rng = random.Random(trie_words)
    counts = {"".join(rng.choices("aeßÿ", k=rng.randint(3, 6))): rng.choice([3, 5, 10, 20, 40, 80]) for _ in range(300)}
    words = spark.createDataFrame(list(counts.items()), "word string, n long").selectExpr("*", "'x' AS near", "1 AS form")
    found = spelling.spelling_variants(words)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(row) for row in found.collect()]
    assert len(rows) == len(counts) and set(rows) == plain_variants(counts)


def test_long_chain_of_forms(spark):
    """Each word of the chain is twice as frequent as the one before and one letter longer."""
    counts = {"ab" * 3 + "c" * i: 3 * 2**i for i in range(20)}
    rows = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {row.root for row in rows} == {"ababab" + "c" * 19}
    assert sum(row.form is None for row in rows) == 1


def test_very_long_words(spark):
    """More letters of a class than the key by which words are dealt has room for."""
    long = "lx" * 1500
    counts = {long: 3, long + "l": 30, long[:-1]: 4, long[1:] + "q": 5, "l" + long[1:-1] + "z": 3}
    rows = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert set(map(tuple, rows)) == plain_variants(counts)


def test_counts_of_words(spark, clashing, no_docs):
    counts = dict(map(tuple, spelling.word_counts(clashing, least_letters=4, least_count=2).collect()))
    assert counts["same"] == 24 and counts["quick"] == 2 and counts["word"] == 30_000
    assert "the" not in counts and "élan" not in counts
    odd = spark.createDataFrame([("ÀB àb×÷ÿ_àb Àb",), (None,), ("",)], "text string")
    assert dict(map(tuple, spelling.word_counts(odd, least_letters=1, least_count=1).collect())) == {
        "Àb": 2, "àb×÷ÿ": 1, "àb": 1,
    }
    assert spelling.spelling_variants(spelling.word_counts(no_docs)).count() == 0
