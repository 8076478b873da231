"""Exact nearest vectors by inner product."""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kopek.sources.tables import read_table

FAN_IN = 64


def integer_vectors(vectors: DataFrame, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id`` and ``vector`` with each component x as floor(scale * x).

    Rows without an id or a vector, and vectors with null, NaN or infinite components, are left out.
    """
    usable = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return vectors.where(F.col(id_col).isNotNull() & usable).select(
        F.col(id_col).cast("long").alias("id"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"),
    )


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids (the first column) in ascending order and their vectors (the second) as rows."""
    ids = table.column(0).to_numpy()
    values = table.column(1).combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    order = np.argsort(ids, kind="stable")
    return ids[order], values[order]


def top_of_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple:
    """Each query's ``k`` best rows of one tile as arrays (query id, id, score).

    ``ids`` ascend, and ties go to the smaller id.  A query never finds itself.
    """
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    kind = np.float64 if bound < 2**53 else np.int64  # whole numbers are exact in either
    right = vectors.T.astype(kind)
    found = []
    step = max(1, (1 << 22) // max(1, len(ids)))
    for at in range(0, len(query_ids), step):
        own = query_ids[at : at + step]
        scores = queries[at : at + step].astype(kind) @ right
        other = own[:, None] != ids[None, :]
        scores[~other] = scores.min(initial=0) - 1
        last = max(0, len(ids) - k - 1)  # one more, as a query may meet itself
        least = np.partition(scores, last, axis=1)[:, last]
        row, column = np.nonzero((scores >= least[:, None]) & other)
        score = scores[row, column]
        order = np.lexsort((column, -score, row))
        row, column, score = row[order], column[order], score[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < k
        found.append((own[row[best]], ids[column[best]], score[best].astype(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*found))


def exact_top_k(
    queries: DataFrame, vectors: DataFrame, k: int = 10, tile_queries: int = 4096, tile_vectors: int = 8192
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, exactly.

    Both tables have ``id`` and ``vector`` (an array of whole numbers), ids being
    unique.  Queries and vectors are dealt into tiles; each pair of
    tiles is one matrix product that keeps its own best ``k`` per query, and the
    lists are merged in a tree, 64 tiles at a time.  Memory per task depends on
    the tile sizes alone, however many vectors are equal.

    Columns: ``query_id``, ``rank`` from 1, ``id``, ``score``.  Equal scores go to the
    smaller id, and the row with the query's own id is no candidate.  Vectors of
    different lengths never meet.  Fewer candidates than ``k`` give fewer rows,
    and no queries or vectors give none.
    """
    query_tiles = max(1, ceil(queries.count() / tile_queries))
    vector_tiles = max(1, ceil(vectors.count() / tile_vectors))

    def dealt(df: DataFrame, tiles: int, own: str, others: int, other: str) -> DataFrame:
        return df.select(
            F.col("id").alias(f"{own}_id"),
            F.col("vector").alias(f"{own}_vector"),
            F.size("vector").alias("length"),
            F.pmod(F.xxhash64("id"), F.lit(tiles)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other),
        )

    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        columns = ([], [], [])
        tile = 0
        if len(left) and len(right):
            tile = right["vector_tile"][0].as_py()
            if right["length"][0].as_py():
                columns = top_of_tile(*_matrix(left), *_matrix(right), k)
        query_id, found, score = (pa.array(c, pa.int64()) for c in columns)
        tiles = pa.array(np.full(len(query_id), tile), pa.int32())
        return pa.table([tiles, query_id, found, score], ["tile", "query_id", "id", "score"])

    cell = ["length", "query_tile", "vector_tile"]
    left = dealt(queries, query_tiles, "query_tile", vector_tiles, "vector_tile").groupBy(*cell)
    right = dealt(vectors, vector_tiles, "vector_tile", query_tiles, "query_tile").groupBy(*cell)
    lists = left.cogroup(right).applyInArrow(best, "tile int, query_id long, id long, score long")
    order = [F.desc("score"), F.asc("id")]
    while vector_tiles > FAN_IN:
        vector_tiles = ceil(vector_tiles / FAN_IN)
        lists = lists.withColumn("tile", F.floor(F.col("tile") / FAN_IN).cast("int"))
        merged = Window.partitionBy("tile", "query_id").orderBy(*order)
        lists = lists.withColumn("rank", F.row_number().over(merged)).where(F.col("rank") <= k).drop("rank")
    ranked = lists.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings_at(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = integer_vectors(read_table(spark, root, "embeddings"))
    return exact_top_k(vectors.where("id % 100 = 0"), vectors).withColumnRenamed("id", "vec_id")
