"""Mixes of sources against plain water-filling, and the texts they hold."""

from __future__ import annotations

import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from kopek.llm.mixing import ADDED, document_mix_at, mix_sources, mixed_texts, word_count
from tests.conftest import table_root

WORD = re.compile("[^\x20\x09-\x0D]+")
BY_TURN = "array(3, 1, 2)[place % 3]"


def plain_targets(sizes: dict, weights: dict, total: Fraction, epochs: int) -> dict:
    """Share out, hold what is above its cap, and start again with the rest."""
    held: dict = {}
    while True:
        free = [s for s in sizes if s not in held]
        left = total - sum(held.values())
        share = {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
        above = [s for s in free if share[s] > epochs * sizes[s]]
        if not above:
            return held | share
        held |= {s: Fraction(epochs * sizes[s]) for s in above}


def test_document_mix_meets_plain_targets(spark):
    root = table_root("sf0.01")
    texts = {r.doc_id: (r.source, r.text or "") for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = document_mix_at(spark, root).collect()
    assert len(rows) == len(texts)
    sizes, taken, targets = {}, {}, {}
    for row in rows:
        source, text = texts[row.doc_id]
        assert row.size == len(WORD.findall(text)) and 0 <= row.taken <= 2 * row.size
        sizes[source] = sizes.get(source, 0) + row.size
        taken[source] = taken.get(source, 0) + row.taken
        targets.setdefault(source, set()).add((row.target, row.source_size))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    expected = plain_targets(sizes, weights, Fraction(3, 2) * sum(sizes.values()), 2)
    for source, target in expected.items():
        [(found, size)] = targets[source]
        assert found == pytest.approx(float(target)) and size == sizes[source]
        assert abs(taken[source] - target) <= 1


def test_runs_agree_and_seeds_differ(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "if(id % 3 = 0, 'a', 'b') AS source", "1 + id % 50 AS size")

    def taken(df, seed):
        return {r.doc_id: r.taken for r in mix_sources(df, F.lit(1), share=0.3, seed=seed).collect()}

    first = taken(docs.repartition(7), 1)
    assert first == taken(docs.repartition(3), 1)
    assert first != taken(docs, 2)


def test_texts_of_a_mix(spark, clashing):
    """Awkward rows: the texts hold just the words taken, and a cut text is the start of its document."""
    docs = clashing.withColumn("size", word_count(F.col("text"))).withColumn("target", F.lit("replaced"))
    mixed = mix_sources(docs, F.lit(2), share=1.5)
    assert mixed.columns == [c for c in docs.columns if c != "target"] + list(ADDED)
    rows = mixed.collect()
    assert len(rows) == docs.count()
    total = sum(row.size for row in rows)
    texts = mixed_texts(mixed).collect()
    assert sum(len(WORD.findall(row.text or "")) for row in texts) == sum(r.taken for r in rows)
    assert sum(row.taken for row in rows) == int(1.5 * total + 0.5)
    whole = [row.text for row in rows if row.text]
    assert all(any(text.startswith(row.text) for text in whole) for row in texts if row.text)


def test_sources_that_give_too_little(spark):
    """One source holds no words; the others together can't fill the mix."""
    docs = spark.createDataFrame([(1, "a", 10), (2, "b", None), (3, None, 4)], "doc_id long, source string, size long")
    rows = {r.doc_id: (r.target, r.taken) for r in mix_sources(docs, F.expr(BY_TURN), share=5.0).collect()}
    assert rows == {1: (20.0, 20), 2: (0.0, 0), 3: (8.0, 8)}


def test_no_documents(no_docs):
    assert mix_sources(no_docs.withColumn("size", F.lit(1)), F.expr(BY_TURN)).count() == 0
