"""Packing of text files into a Parquet table as they land in a folder.

The binary file source streams new files (oldest first, tracked in its
checkpoint).  Each batch keeps the files the glob mask selects, decodes them
and writes them to ``<table>/batch_id=<n>``; a replayed batch rewrites its
own folder, so no file is packed twice.  Zero-byte files never reach a file
source, so tasks list the selected ones, and those not yet in the table are
packed too: with every batch of a stream that goes on, and with the first one
of a run that takes only the files there at its start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kopek.functions.text import decode_utf8
from kopek.sources.files import empty_files, qualified_folder, selection_regex
from kopek.streaming.arrivals import arriving_files
from kopek.streaming.changelog import compact, publish_batch, published_rows

_PACKED_SCHEMA = "filename string, content string"


def _pack_batch(spark: SparkSession, folder: str, mask: str, table: str, list_once: bool):
    root = qualified_folder(spark, folder)
    pattern = selection_regex(root, mask)
    listed = False

    def pack(batch: DataFrame, batch_id: int) -> None:
        nonlocal listed
        rows = batch.where(F.col("path").rlike(pattern)).select(
            F.col("path").alias("filename"), decode_utf8(F.col("content")).alias("content")
        )
        if not (listed and list_once):
            packed = published_rows(spark, table, _PACKED_SCHEMA).where(F.col("batch_id") < batch_id)
            empty = empty_files(spark, folder, mask).select("filename", F.lit("").alias("content"))
            rows = rows.unionByName(empty.join(packed, "filename", "left_anti"))
        publish_batch(rows, batch_id, table)
        listed = True

    return pack


def start_file_packing_stream(
    spark: SparkSession,
    folder: str,
    mask: str,
    table: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
    available_now: bool = True,
    max_file_age: str = "36500d",
) -> StreamingQuery:
    """Pack files that ``mask`` selects in ``folder`` into ``table`` as they arrive.

    ``max_files_per_trigger`` or ``max_bytes_per_trigger`` bounds a batch; for many
    small files the latter takes far fewer batches.

    A file is read whatever its age; Spark then remembers every file name it has
    seen.  A smaller ``max_file_age`` (before the newest file) bounds that memory
    but skips older files that arrive late.
    """
    files = arriving_files(
        spark,
        folder,
        max_files_per_trigger=max_files_per_trigger,
        max_bytes_per_trigger=max_bytes_per_trigger,
        max_file_age=max_file_age,
    )
    writer = (
        files.writeStream.foreachBatch(_pack_batch(spark, folder, mask, table, available_now))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def packed_table(spark: SparkSession, table: str) -> DataFrame:
    """``filename, content`` of everything packed so far (empty before the first batch)."""
    return published_rows(spark, table, _PACKED_SCHEMA).select("filename", "content")


def compact_packed_table(spark: SparkSession, table: str) -> int | None:
    """Write the files of all packed batches but the newest together, as :func:`kopek.streaming.changelog.compact` does."""
    return compact(spark, table, _PACKED_SCHEMA)
