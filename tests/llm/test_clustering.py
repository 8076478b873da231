"""Clusters of vectors against comparing every vector with every centroid."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from kopek.llm import clustering
from tests.conftest import table_root


def plain_nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    squares = ((vectors[:, None] - centroids[None]) ** 2).sum(-1)
    return squares.argmin(1), squares.min(1)


@pytest.mark.parametrize(("points", "spread"), [(1, 5), (16, 2), (100, 3), (257, 1000)])
def test_tree_finds_nearest_points_and_first_of_ties(points, spread):
    """Small spreads give equal points and many equal distances."""
    rng = np.random.default_rng(points)
    centroids = rng.integers(-spread, spread + 1, (points, 4))
    vectors = rng.integers(-spread, spread + 1, (3000, 4))
    number, square = clustering.VantagePointTree(centroids).nearest(vectors)
    expected = plain_nearest(vectors, centroids)
    assert (number == expected[0]).all() and (square == expected[1]).all()


def test_clusters_of_embeddings(spark):
    root = table_root("sf0.01")
    rows = spark.read.parquet(f"{root}/embeddings.parquet").collect()
    kept = {
        r.vec_id: np.floor(64 * np.array(r.embedding, float)).astype(int)
        for r in rows
        if r.embedding is not None and len(r.embedding) == 64 and np.isfinite(np.array(r.embedding, float)).all()
    }
    vectors = np.array(list(kept.values()))
    first = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:16]
    centroids = np.array([kept[i] for i in first])
    for _ in range(3):
        number, _ = plain_nearest(vectors, centroids)
        for c in set(number):
            centroids[c] = vectors[number == c].sum(0) // (number == c).sum()
    number, square = plain_nearest(vectors, centroids)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    expected = {
        (i, n, s, square[number == n].sum(), square.sum(), digests[n]) for i, n, s in zip(kept, number, square)
    }
    assert {tuple(row) for row in clustering.embedding_clusters_at(spark, root).collect()} == expected


def test_awkward_vectors(spark):
    """A centroid without vectors stays; other lengths are left out; repeated ids count row by row."""
    rows = [(1, [0, 0]), (1, [0, 1]), (2, [10, 10]), (3, [1]), (4, None), (5, [-1, 0])]
    vectors = spark.createDataFrame(rows, "id long, vector array<long>").selectExpr("*", "'x' AS cluster", "1 AS distance")
    found, centroids = clustering.cluster_vectors(vectors, np.array([[0, 0], [9, 9], [500, 500]]), rounds=2)
    assert centroids.tolist() == [[-1, 0], [10, 10], [500, 500]]
    assert sorted(map(tuple, found.collect())) == [(1, 0, 1), (1, 0, 2), (2, 1, 0), (5, 0, 0)]
    none, _ = clustering.cluster_vectors(vectors.limit(0), np.empty((0, 2), int))
    assert none.count() == 0 and none.dtypes == found.dtypes


def test_components_too_large_for_exact_distances(spark):
    vectors = spark.createDataFrame([(1, [1 << 40])], "id long, vector array<long>")
    with pytest.raises(Exception, match="use a smaller scale"):
        clustering.nearest_centroids(vectors, np.array([[0]])).collect()
