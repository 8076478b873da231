"""Current balance per account, kept up to date as balance rows arrive.

The stream is aggregated per account with the same ``max`` over
``(undated, on_date, balance)`` that :func:`kopek.plans.bank.latest_balance`
uses, so the result does not depend on arrival order or batch sizes: a late
row changes an account only when it wins, and a repeated row changes
nothing.  The aggregate lives in Spark's state store and is checkpointed, so
a restarted query resumes without losing or repeating rows; each batch's
updated accounts are published with :mod:`kopek.streaming.changelog`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kopek.functions.money import to_money
from kopek.operators.latest import latest_value_order
from kopek.streaming.changelog import compact, current_rows, publish_batch

BALANCE_SCHEMA = (
    "account_id bigint, on_date date, balance_out_rub decimal(28,3), loaded_at timestamp"
)
_PUBLISHED_SCHEMA = "id bigint, balance_out_rub decimal(28,3)"


def latest_balance_updates(balances: DataFrame) -> DataFrame:
    """Streaming aggregate: per account, the winning ``(on_date, balance_out_rub)``."""
    order = latest_value_order("on_date", "balance_out_rub")
    columns = [F.col(c) if isinstance(c, str) else c for c in order]
    packed = F.struct(*[c.alias(f"_rank{i}") for i, c in enumerate(columns)])
    return balances.groupBy(F.col("account_id").alias("id")).agg(
        F.max(F.struct(packed.alias("rank"), F.col("on_date"), F.col("balance_out_rub"))).alias("top")
    ).select("id", "top.on_date", "top.balance_out_rub")


def start_latest_balance_stream(
    spark: SparkSession,
    source: str | DataFrame,
    table: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    max_file_age: str = "36500d",
) -> StreamingQuery:
    """Stream balance rows from ``source`` into the published ``table``.

    ``source`` is a folder of Parquet balance files, taken oldest first, or
    any streaming DataFrame with the balance columns (a message queue, say).
    ``available_now`` processes what is there and stops, otherwise the query
    keeps running on new input.

    A file is read whatever its age; Spark then remembers every file name it has
    seen.  A smaller ``max_file_age`` (before the newest file) bounds that memory
    but skips older files that arrive late.
    """
    if isinstance(source, DataFrame):
        rows = source
    else:
        reader = spark.readStream.schema(BALANCE_SCHEMA).option("maxFileAge", max_file_age)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        rows = reader.parquet(source)
    updates = latest_balance_updates(rows)
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: publish_batch(batch, batch_id, table))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_balances(spark: SparkSession, table: str) -> DataFrame:
    """``id, act_balance``: the published current balance, rounded to kopecks."""
    rows = current_rows(spark, table, ["id"], ["balance_out_rub"], _PUBLISHED_SCHEMA)
    return rows.select("id", to_money("balance_out_rub").alias("act_balance"))


def compact_balances(spark: SparkSession, table: str) -> int | None:
    """Merge the published batches but the newest, as :func:`kopek.streaming.changelog.compact` does."""
    return compact(spark, table, _PUBLISHED_SCHEMA, ["id"])
