"""Running tag counts over HTML pages arriving in a drop folder.

The file source picks up new ``*.html`` files (oldest first) and remembers
them in its checkpoint, so each file is counted once even across restarts.
Counts are a stateful streaming aggregate; each batch publishes the tags it
changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kopek.plans.tags import html_lines, tag_counts, tag_counts_markup, tag_filter, tag_tokens
from kopek.sources.files import qualified_folder
from kopek.streaming.arrivals import arriving_files
from kopek.streaming.changelog import compact, current_rows, publish_batch

_PUBLISHED_SCHEMA = "Tag string, Count bigint"


def start_tag_counts_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
    available_now: bool = True,
    mode: str = "line",
    max_file_age: str = "36500d",
) -> StreamingQuery:
    """Count tags of the HTML files landing under ``folder`` into ``table``.

    ``mode`` is ``"line"`` (the whitespace-run tokenizer) or ``"markup"``
    (every ``<...>`` tag), as in the batch job.

    ``max_files_per_trigger`` or ``max_bytes_per_trigger`` bounds a batch; for many
    small files the latter takes far fewer batches.

    A file is read whatever its age; Spark then remembers every file name it has
    seen.  A smaller ``max_file_age`` (before the newest file) bounds that memory
    but skips older files that arrive late.
    """
    arriving = arriving_files(
        spark,
        folder,
        max_files_per_trigger=max_files_per_trigger,
        max_bytes_per_trigger=max_bytes_per_trigger,
        max_file_age=max_file_age,
        path_glob="*.html",
    )
    files = arriving.select("path", F.col("content").alias("body"))
    lines = html_lines(files, qualified_folder(spark, folder))
    if mode == "line":
        counts = tag_counts(tag_filter(tag_tokens(lines)))
    elif mode == "markup":
        counts = tag_counts_markup(lines)
    else:
        raise ValueError(f"unknown mode {mode!r}; use 'line' or 'markup'")
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: publish_batch(batch, batch_id, table))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_tag_counts(spark: SparkSession, table: str) -> DataFrame:
    """``Tag, Count`` as last published."""
    return current_rows(spark, table, ["Tag"], ["Count"], _PUBLISHED_SCHEMA)


def compact_tag_counts(spark: SparkSession, table: str) -> int | None:
    """Merge the published batches but the newest, as :func:`kopek.streaming.changelog.compact` does."""
    return compact(spark, table, _PUBLISHED_SCHEMA, ["Tag"])
