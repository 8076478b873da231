"""Cluster vectors around centroids that move to the middle of their vectors."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kopek.operators.storage import checkpointed
from kopek.llm.vector_search import integer_vectors
from kopek.sources.tables import read_table

LEAF = 4
ROWS_AT_ONCE = 4096
LARGEST = 1 << 26  # the squared distances of vectors with up to 511 such components fit a long


def _squared_distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact squared distances between all rows of two whole-number matrices."""
    apart = vectors[:, None, :] - points[None, :, :]
    return np.einsum("vpi,vpi->vp", apart, apart)


class VantagePointTree:
    """Finds the nearest of some points, all of them whole-number vectors.

    An inner node splits its points by their distance from one of them, the
    vantage point: the nearer half, which lies within ``radius``, and the others,
    which start at ``gap``.  Leaves hold a few points.
    """

    def __init__(self, points: np.ndarray):
        self.points = points
        self.nodes: list[tuple] = []  # (members,) or (vantage point, radius, nearer node, gap, farther node)
        self._add(np.arange(len(points)))

    def _add(self, members: np.ndarray) -> int:
        at = len(self.nodes)
        self.nodes.append((members,))
        if len(members) > LEAF:
            vantage = self.points[members[:1]]
            distance = np.sqrt(_squared_distances(self.points[members], vantage)[:, 0])
            near = distance <= np.median(distance)
            if not near.all():
                radius, gap = distance[near].max(), distance[~near].min()
                self.nodes[at] = (vantage, radius, self._add(members[near]), gap, self._add(members[~near]))
        return at

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each vector's nearest point and the squared distance; ties go to the smaller number.

        Each vector goes through the tree on its own, always to the open node that
        may hold the nearest points.  It stops when that node, and so every other,
        is farther away than the best point so far.  A node just as far
        is still opened, since it may hold a tie.  Vectors at the same node are
        compared together.
        """
        number = np.full(len(vectors), len(self.points))
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        bound = np.full((len(vectors), len(self.nodes)), np.inf)
        bound[:, 0] = 0
        active = np.arange(len(vectors))
        while len(active):
            node = bound[active].argmin(1)
            least = bound[active, node]
            going = np.isfinite(least) & (least <= np.sqrt(best[active]))
            active, node, least = active[going], node[going], least[going]
            for at in np.unique(node):
                rows, low = active[node == at], least[node == at]
                bound[rows, at] = np.inf
                if len(self.nodes[at]) == 1:
                    (members,) = self.nodes[at]
                    squares = _squared_distances(vectors[rows], self.points[members])
                    place = squares.argmin(1)
                    square, found = squares[np.arange(len(rows)), place], members[place]
                    better = (square < best[rows]) | ((square == best[rows]) & (found < number[rows]))
                    best[rows[better]], number[rows[better]] = square[better], found[better]
                else:
                    vantage, radius, nearer, gap, farther = self.nodes[at]
                    distance = np.sqrt(_squared_distances(vectors[rows], vantage)[:, 0])
                    # Roots are rounded, so the bounds give way a little.
                    bound[rows, nearer] = np.maximum(low, distance - radius - 1e-9 * (distance + radius))
                    bound[rows, farther] = np.maximum(low, gap - distance - 1e-9 * (distance + gap))
        return number, best


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and vectors, some thousand at a time."""
    for batch in batches:
        for at in range(0, len(batch), ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            vectors = part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(len(part), width)
            if np.abs(vectors).max(initial=0) > LARGEST:
                raise ValueError(f"a component is larger than {LARGEST}; use a smaller scale")
            yield part.column(0), vectors


def nearest_centroids(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``id``, ``cluster`` and squared ``distance`` of each vector's nearest centroid (ties: the smaller number).

    ``vectors`` has ``id`` and ``vector``, whole numbers as many as a centroid has.
    """
    tree = vectors.sparkSession.sparkContext.broadcast(VantagePointTree(centroids))
    width = centroids.shape[1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, block in _blocks(batches, width):
            number, square = tree.value.nearest(block)
            columns = [ids, pa.array(number, pa.int32()), pa.array(square, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "cluster", "distance"])

    return vectors.select("id", "vector").mapInArrow(assign, "id long, cluster int, distance long")


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the mean of its nearest vectors, rounded down; one without vectors stays."""
    tree = vectors.sparkSession.sparkContext.broadcast(VantagePointTree(centroids))
    clusters, width = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each cluster that this task meets: its components' sums, then its number of vectors."""
        sums = np.zeros((clusters, width + 1), np.int64)
        for _, block in _blocks(batches, width):
            number, _ = tree.value.nearest(block)
            order = np.argsort(number, kind="stable")
            met, start = np.unique(number[order], return_index=True)
            sums[met, :width] += np.add.reduceat(block[order], start)
            sums[met, width] += np.diff(start, append=len(block))
        met = np.flatnonzero(sums[:, width])
        columns = [pa.array(met, pa.int32()), pa.array(sums[met].tolist(), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "sums"])

    parts = vectors.select("id", "vector").mapInArrow(add_up, "cluster int, sums array<long>")
    totals = parts.select("cluster", F.posexplode("sums")).groupBy("cluster", "pos").agg(F.sum("col").alias("total"))
    cluster, position, total = (column.to_numpy() for column in totals.toArrow().columns)
    sums = np.zeros((clusters, width + 1), np.int64)
    sums[cluster, position] = total
    met = sums[:, width] > 0
    moved = centroids.copy()
    moved[met] = sums[met, :width] // sums[met, width:]
    return moved


def cluster_vectors(vectors: DataFrame, centroids: np.ndarray, rounds: int = 3) -> tuple[DataFrame, np.ndarray]:
    """The clusters of ``vectors`` after ``rounds`` moves of the centroids, and the final centroids.

    ``vectors`` has ``id`` and ``vector``, an array of whole numbers.  Vectors
    whose length is not that of the centroids are left out.  The centroids are
    the only thing that the driver holds.  The first result is that of
    :func:`nearest_centroids`.  Rows count one by one, also if they repeat an id.
    Without centroids or vectors there are no rows.
    """
    vectors = vectors.where(F.size("vector") == centroids.shape[1])
    if not len(centroids):
        return vectors.selectExpr("id", "0 AS cluster", "0L AS distance").limit(0), centroids
    for _ in range(rounds):
        centroids = moved_centroids(vectors, centroids)
    return nearest_centroids(vectors, centroids), centroids


def embedding_clusters_at(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings of 64 components in 16 clusters, with the sum of distances in each and over all."""
    vectors = integer_vectors(read_table(spark, root, "embeddings"), scale=64).where(F.size("vector") == 64)
    chosen = vectors.orderBy(F.sha2(F.concat(F.lit("1:"), F.col("id").cast("string")), 256), "vector").limit(16)
    starts = np.array([row.vector for row in chosen.collect()], np.int64).reshape(-1, 64)
    assigned, centroids = cluster_vectors(vectors, starts)
    assigned = checkpointed(assigned)
    inertia = {row.cluster: row.inertia for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    clusters = spark.createDataFrame(
        [(cluster, own, sum(inertia.values()), digests[cluster]) for cluster, own in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return assigned.withColumnRenamed("id", "vec_id").join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
