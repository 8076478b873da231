"""Tables that a stream publishes batch by batch.

``foreachBatch`` hands each micro-batch's rows to :func:`publish_batch`,
which writes them to ``<table>/batch_id=<n>``, replacing that folder.  A batch
replayed after a failure therefore rewrites the same folder instead of adding
rows twice.  :func:`current_rows` keeps, per key, the row of the latest batch
that touched it.

A long-lived stream leaves many small files.  :func:`compact` writes the rows of
the finished batches together to ``<table>/_compacted/up_to=<n>``; readers then
take these rows and the batches after ``n``.  It may run beside the stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kopek.operators.latest import top_per_key
from kopek.sources.files import finished_folders, hadoop_filesystem


def publish_batch(batch: DataFrame, batch_id: int, table: str) -> None:
    """Write one micro-batch's rows to its own folder of ``table``."""
    batch.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch_id={batch_id}")


def published_rows(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All published rows that still count: the columns of ``schema`` and ``batch_id``.

    Before the first batch has been published the result is empty.
    """
    schema = f"{schema}, batch_id bigint"
    fs, root = hadoop_filesystem(spark, table)
    if not fs.exists(root):
        return spark.createDataFrame([], schema)
    batches = spark.read.schema(schema).parquet(table)
    compacted = f"{table.rstrip('/')}/_compacted"
    finished = finished_folders(spark, compacted, "up_to")
    if not finished:
        return batches
    merged = spark.read.schema(schema).parquet(f"{compacted}/up_to={finished[-1]}")
    return merged.unionByName(batches.where(F.col("batch_id") > finished[-1]))


def current_rows(
    spark: SparkSession,
    table: str,
    keys: Sequence[str],
    columns: Sequence[str],
    schema: str,
) -> DataFrame:
    """The latest published row of every key; ``schema`` is the DDL of ``keys`` and ``columns``."""
    return top_per_key(published_rows(spark, table, schema), list(keys), [F.col("batch_id")], list(columns))


def compact(spark: SparkSession, table: str, schema: str, keys: Sequence[str] = ()) -> int | None:
    """Write the rows of all batches but the newest together; return the last batch among them.

    With ``keys`` only the latest row of every key is kept, as :func:`current_rows`
    needs, otherwise every row.  The newest batch stays apart, since the stream may
    still be writing or replaying it.  Returns None if there is nothing new to merge.

    A run that fails halfway changes nothing for readers.  No folder is deleted:
    once no reader is still at work on them, the batches up to the returned one and
    older folders in ``_compacted`` can go.
    """
    rows = published_rows(spark, table, schema)
    newest = rows.agg(F.max("batch_id")).first()[0]
    rows = rows.where(F.col("batch_id") < newest)
    last = rows.agg(F.max("batch_id")).first()[0]
    compacted = f"{table.rstrip('/')}/_compacted"
    if last is None or last in finished_folders(spark, compacted, "up_to"):
        return None
    if keys:
        columns = [c for c in rows.columns if c not in keys]
        rows = top_per_key(rows, list(keys), [F.col("batch_id")], columns)
    rows.hint("rebalance").write.mode("overwrite").parquet(f"{compacted}/up_to={last}")
    return last
