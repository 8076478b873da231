"""Exact search against a full sort, with small tiles."""

from __future__ import annotations

import math
import random

import pytest

from kopek.llm import vector_search
from tests.conftest import table_root


def plain_top(vectors: dict[int, list[int]], queries, k: int) -> set[tuple]:
    found = set()
    for q in queries:
        others = [
            (-sum(a * b for a, b in zip(vectors[q], v)), i)
            for i, v in vectors.items()
            if i != q and len(v) == len(vectors[q])
        ]
        found |= {(q, rank, i, -score) for rank, (score, i) in enumerate(sorted(others)[:k], 1)}
    return found


@pytest.mark.parametrize("tile", [5, 100])
def test_equal_scores_and_unusable_vectors(spark, tile, monkeypatch):
    monkeypatch.setattr(vector_search, "FAN_IN", 3)
    rng = random.Random(3)
    rows = [(i, [rng.choice([-1.0, 0.0, 0.5]) for _ in range(3)]) for i in range(80)]
    rows += [(i, [0.5, 0.5, 0.5]) for i in range(80, 120)]
    bad = [(200, None), (201, [1.0, None, 0.0]), (202, [math.nan, 0.0, 0.0]), (203, [math.inf, 0.0, 0.0]), (None, [1.0])]
    odd = [(300, [1.0, 2.0]), (301, [0.1, 0.1]), (302, [])]
    df = spark.createDataFrame(rows + bad + odd, "vec_id long, embedding array<double>")
    vectors = vector_search.integer_vectors(df)
    expected = {i: [math.floor(x * 1024) for x in v] for i, v in rows + odd}
    queries = [i for i in expected if i % 10 == 0 and expected[i]]
    found = vector_search.exact_top_k(vectors.where("id % 10 = 0"), vectors, 7, tile_queries=tile, tile_vectors=tile)
    assert {tuple(row) for row in found.collect()} == plain_top(expected, queries, 7)


def test_no_vectors(spark):
    none = vector_search.integer_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert vector_search.exact_top_k(none, none).count() == 0


def test_products_beyond_the_exact_range_of_doubles(spark):
    big = 2**30
    df = spark.createDataFrame([(0, [big, 1]), (1, [big, 3]), (2, [big, 2])], "id long, vector array<bigint>")
    rows = vector_search.exact_top_k(df.where("id = 0"), df).collect()
    assert [(row.id, row.score) for row in sorted(rows, key=lambda r: r.rank)] == [(1, big**2 + 3), (2, big**2 + 2)]


def test_nearest_embeddings(spark):
    root = table_root("sf0.001")
    rows = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding").collect()
    vectors = {i: [math.floor(x * 1024) for x in v] for i, v in rows}
    found = {tuple(row) for row in vector_search.nearest_embeddings_at(spark, root).collect()}
    assert found == plain_top(vectors, [i for i in vectors if i % 100 == 0], 10)
