"""Deal documents into training shards of nearly equal bytes."""

from __future__ import annotations

import heapq
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kopek.operators.storage import checkpointed
from kopek.sources.tables import read_table

BUNDLES = 10_000
ROWS_PER_RUN = 50_000


def karmarkar_karp(loads: np.ndarray) -> np.ndarray:
    """The shard of each part of each row of ``loads``, with nearly equal sums.

    Each row splits some bytes into as many parts as there are shards.  The two
    splits with the largest spread are combined again and again, the largest
    part of one with the smallest of the other, until one split is left.
    """
    n, shards = loads.shape
    order = np.argsort(-loads, axis=1, kind="stable")
    splits = np.take_along_axis(loads, order, 1).tolist()
    heap = [(parts[-1] - parts[0], i) for i, parts in enumerate(splits)]
    heapq.heapify(heap)
    combined: list[tuple[int, int, list[int]]] = []
    while len(heap) > 1:
        _, a = heapq.heappop(heap)
        _, b = heapq.heappop(heap)
        sums = [x + y for x, y in zip(splits[a], reversed(splits[b]))]
        rank = sorted(range(shards), key=sums.__getitem__, reverse=True)
        parts = [sums[i] for i in rank]
        splits[a] = splits[b] = []
        heapq.heappush(heap, (parts[-1] - parts[0], len(splits)))
        splits.append(parts)
        combined.append((a, b, rank))
    # Go back from the last split to the first ones; place[i][j]: the shard of the j-th largest part of i.
    place: list = [None] * len(splits)
    if splits:
        place[-1] = list(range(shards))
    for i in range(len(combined) - 1, -1, -1):
        a, b, rank = combined[i]
        own = [0] * shards
        for part, shard in zip(rank, place[n + i]):
            own[part] = shard
        place[a], place[b], place[n + i] = own, own[::-1], None
    result = np.empty_like(order)
    np.put_along_axis(result, order, np.array(place[:n], order.dtype).reshape(n, shards), 1)
    return result


def _shards_of_items(items: DataFrame, shards: int) -> DataFrame:
    """``item`` and ``shard`` for rows of ``item`` and ``bytes``, which one task takes whole."""

    def deal(table: pa.Table) -> pa.Table:
        loads = np.zeros((len(table), shards), np.int64)
        loads[:, 0] = table["bytes"].to_numpy()
        return pa.table([table["item"], pa.array(karmarkar_karp(loads)[:, 0], pa.int32())], ["item", "shard"])

    return checkpointed(items.withColumn("all", F.lit(True)).groupBy("all").applyInArrow(deal, "item long, shard int"))


def balanced_shards(
    docs: DataFrame, shards: int, size: Column, group: Column, id_col: str = "doc_id"
) -> DataFrame:
    """``docs`` with the columns ``shard`` (from 0) and ``slot`` (its place there, gapless from 0).

    Rows with equal ``group`` values never part.  ``size`` is a row's bytes, and
    shards get nearly equal sums of it by Karmarkar-Karp differencing.  A group
    with more than one part in ``BUNDLES`` of all bytes is dealt alone, and there
    are fewer of those than that.  Smaller groups are first bundled by a hash,
    so one task deals at most twice ``BUNDLES`` items, however large the table.
    A group larger than a shard's share fills a shard of its own.

    Null groups are one group.  Rows that repeat an id get slots in any order.
    An empty table gives no rows.  Columns named ``shard`` or ``slot`` are replaced.
    """
    rows = docs.drop("shard", "slot").withColumn("_group", F.xxhash64(group)).withColumn("_bytes", size.cast("long"))
    groups = checkpointed(rows.groupBy("_group").agg(F.sum("_bytes").alias("bytes"), F.count("*").alias("rows")))
    total_bytes, total_rows = groups.agg(F.sum("bytes"), F.sum("rows")).first()
    bundle = F.pmod(F.xxhash64("_group"), F.lit(BUNDLES))
    item = F.when(F.col("bytes") > (total_bytes or 0) / BUNDLES, F.col("_group")).otherwise(bundle)
    items = groups.groupBy(item.alias("item")).agg(F.sum("bytes").alias("bytes"))
    dealt_items = _shards_of_items(items, shards)  # at most 2 * BUNDLES short rows
    alone = dealt_items.select(F.col("item").alias("_group"), F.col("shard").alias("_alone"))
    bundled = dealt_items.select(F.col("item").alias("_bundle"), F.col("shard").alias("_bundled"))
    dealt = (
        rows.withColumn("_bundle", bundle)
        .join(F.broadcast(alone), "_group", "left")
        .join(F.broadcast(bundled), "_bundle", "left")
        .withColumn("shard", F.coalesce("_alone", "_bundled"))
    )

    # Slots: short runs of rows are numbered on their own and start where the runs before them end.
    runs = max(1, ceil((total_rows or 0) / shards / ROWS_PER_RUN))
    dealt = dealt.withColumn("_run", F.pmod(F.xxhash64(id_col), F.lit(runs)))
    before = Window.partitionBy("shard").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy("shard", "_run")
        .count()
        .select("shard", "_run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    )
    place = F.row_number().over(Window.partitionBy("shard", "_run").orderBy(id_col)) - 1
    return (
        dealt.withColumn("_place", place)
        .join(starts, ["shard", "_run"])
        .withColumn("slot", F.col("_start") + F.col("_place"))
        .select(*docs.drop("shard", "slot").columns, "shard", "slot")
    )


def document_shards_at(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes; documents with equal texts stay together."""
    docs = read_table(spark, root, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32"),
        F.xxhash64("text", F.col("text").isNull()).alias("text_hash"),
    )
    return balanced_shards(docs, 24, F.col("size"), F.col("text_hash")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
