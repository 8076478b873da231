"""Queries over the balance history: duplicates, ties, late loads, month ends.

All of them read ``balance_history`` once and aggregate before any join, so
the settlement account that holds a tenth of all rows is combined map-side
and never sorted or buffered whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kopek.functions.money import TOTAL, to_money
from kopek.functions.text import utc_date
from kopek.operators.latest import latest_dated_order, top_per_key
from kopek.plans.bank import DEFAULT_AS_OF, BankTables, latest_balance, latest_balance_as_of
from kopek.sinks import write_parquet

#: Month ends covered by the monthly ledger history.
FIRST_MONTH = dt.date(2019, 1, 1)
LAST_MONTH = dt.date(2024, 12, 1)
#: Days a balance row may arrive after its date before it counts as late.
DEFAULT_GRACE_DAYS = 3


def balance_dedup(t: BankTables) -> DataFrame:
    """Balance history with exact repeated rows (all four columns) collapsed."""
    return t.balances.select("account_id", "on_date", "balance_out_rub", "loaded_at").distinct()


def latest_balance_ties(t: BankTables) -> DataFrame:
    """Accounts whose latest place holds two or more different balances.

    The latest place is the undated one if the account has an undated row,
    else its greatest date.  ``distinct_values`` counts NULL as one value
    (grouping keeps NULL as a group of its own); ``winner`` is the largest
    non-NULL value, unrounded.
    """
    values = t.balances.select("account_id", "on_date", "balance_out_rub").distinct()
    per_date = values.groupBy("account_id", "on_date").agg(
        F.count(F.lit(1)).alias("distinct_values"), F.max("balance_out_rub").alias("winner")
    )
    latest = top_per_key(
        per_date,
        ["account_id"],
        [F.col("on_date").isNull(), F.col("on_date")],
        ["on_date", "distinct_values", "winner"],
    )
    return latest.where(F.col("distinct_values") >= 2).select(
        F.col("account_id").alias("id"), "on_date", "distinct_values", "winner"
    )


def late_balance_rows(t: BankTables, grace_days: int = DEFAULT_GRACE_DAYS) -> DataFrame:
    """Rows loaded after 00:00 UTC of the day ``grace_days + 1`` after their date.

    ``days_late`` is the number of days from ``on_date`` to the UTC date of
    ``loaded_at``.
    """
    deadline_micros = (F.unix_date("on_date") + F.lit(grace_days + 1)).cast("long") * F.lit(
        86_400_000_000
    )
    return t.balances.where(
        F.col("on_date").isNotNull() & (F.unix_micros("loaded_at") > deadline_micros)
    ).select(
        "account_id",
        "on_date",
        "balance_out_rub",
        "loaded_at",
        F.date_diff(utc_date(F.col("loaded_at")), F.col("on_date")).cast("int").alias("days_late"),
    )


def _month_index(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def _month_end(index: Column) -> Column:
    return F.last_day(F.make_date((index / 12).cast("int"), (index % 12 + 1).cast("int"), F.lit(1)))


def ledger_totals_month_end(
    t: BankTables, first_month: dt.date = FIRST_MONTH, last_month: dt.date = LAST_MONTH
) -> DataFrame:
    """Per month end and ledger: accounts with a balance by then and their total.

    An account's balance at month end M is its last dated row on or before
    M (ties to the larger value), rounded to kopecks.  Instead of pairing
    every account with every month end, each account's last row per month is
    found once and turned into change events: its value enters the ledger in
    that month and leaves when a later month replaces it.  A running sum over
    each ledger's change months (at most one per month) gives the totals,
    which then hold until the ledger's next change.
    """
    first = first_month.year * 12 + first_month.month - 1
    last = last_month.year * 12 + last_month.month - 1
    dated = t.balances.where(
        F.col("on_date").isNotNull() & (_month_index(F.col("on_date")) <= last)
    ).withColumn("month", F.greatest(_month_index(F.col("on_date")), F.lit(first)))
    per_month = top_per_key(
        dated, ["account_id", "month"], latest_dated_order("on_date", "balance_out_rub"),
        ["balance_out_rub"],
    )
    ledgers = t.accounts.where(F.col("ledger_account").isNotNull()).select(
        F.col("id").alias("account_id"), F.col("ledger_account").alias("ledger")
    )
    monthly = per_month.join(ledgers, "account_id", "inner").select(
        "account_id", "ledger", "month", to_money("balance_out_rub").alias("value")
    )
    by_account = Window.partitionBy("account_id").orderBy("month")
    spans = monthly.withColumn("until", F.lead("month").over(by_account)).withColumn(
        "opens", F.lag("month").over(by_account).isNull()
    )
    filled = F.col("value").isNotNull().cast("long")
    amount = F.coalesce(F.col("value"), F.lit(0).cast("decimal(25,2)"))
    events = spans.select(
        "ledger",
        F.explode(
            F.array(
                F.struct(
                    F.col("month").alias("month"),
                    amount.alias("amount"),
                    filled.alias("filled"),
                    F.col("opens").cast("long").alias("accounts"),
                ),
                F.struct(
                    F.col("until").alias("month"),
                    (-amount).alias("amount"),
                    (-filled).alias("filled"),
                    F.lit(0).cast("long").alias("accounts"),
                ),
            )
        ).alias("e"),
    ).where(F.col("e.month").isNotNull())
    changes = events.groupBy("ledger", F.col("e.month").alias("month")).agg(
        F.sum("e.amount").alias("amount"),
        F.sum("e.filled").alias("filled"),
        F.sum("e.accounts").alias("accounts"),
    )
    by_ledger = Window.partitionBy("ledger").orderBy("month")
    running = by_ledger.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    history = changes.select(
        "ledger",
        "month",
        F.sum("accounts").over(running).alias("accounts"),
        F.sum("filled").over(running).alias("filled"),
        F.sum("amount").over(running).alias("total"),
        F.lead("month").over(by_ledger).alias("next_change"),
    )
    # A ledger's totals hold from a change month until the month before the next.
    held = history.withColumn(
        "month",
        F.explode(
            F.sequence(
                F.col("month"), F.coalesce(F.col("next_change") - 1, F.lit(last))
            )
        ),
    )
    return held.where(F.col("accounts") > 0).select(
        _month_end(F.col("month")).alias("month_end"),
        "ledger",
        F.col("accounts").cast("long").alias("accounts"),
        F.when(F.col("filled") > 0, F.col("total")).cast(TOTAL).alias("total"),
    )


def late_rows_report_impact(t: BankTables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Accounts whose balance as of ``as_of`` changed after that report was made.

    The report for ``as_of`` is taken to run at 00:00 UTC the next day, so it
    saw the rows loaded before then.  For every account, its as-of balance
    from those rows (``sent_*``) is compared with the one from all rows
    (``current_*``); one row per account where the date or the balance
    differs, NULLs compared as values.  ``change`` is current minus sent.
    Both sides are one row per account, found with the same partial
    aggregate as the latest balance.
    """
    cutoff_micros = (F.unix_date(F.lit(as_of)) + 1).cast("long") * F.lit(86_400_000_000)
    sent_rows = t.balances.where(F.unix_micros("loaded_at") < cutoff_micros)
    sent = latest_balance_as_of(BankTables(t.customers, t.accounts, sent_rows), as_of)
    current = latest_balance_as_of(t, as_of)
    s = sent.select("id", F.col("on_date").alias("sent_on_date"), F.col("act_balance").alias("sent_balance"))
    c = current.select(
        "id", F.col("on_date").alias("current_on_date"), F.col("act_balance").alias("current_balance")
    )
    both = c.join(s, "id", "full_outer")
    differs = ~(
        F.col("sent_on_date").eqNullSafe(F.col("current_on_date"))
        & F.col("sent_balance").eqNullSafe(F.col("current_balance"))
    )
    return both.where(differs).select(
        "id",
        "sent_on_date",
        "sent_balance",
        "current_on_date",
        "current_balance",
        (F.col("current_balance") - F.col("sent_balance")).cast("decimal(26,2)").alias("change"),
    )


def ledger_balance_drift(t: BankTables) -> DataFrame:
    """Month-over-month change of each ledger's month-end total.

    One row per month end and ledger of :func:`ledger_totals_month_end`:
    ``total``, the previous month end's total (``previous``, NULL in the
    ledger's first month), ``change`` and ``change_ratio`` (change relative
    to the absolute previous total, NULL when that is zero or NULL).  The
    window runs over one ledger's months only.
    """
    history = ledger_totals_month_end(t)
    previous = F.lag("total").over(Window.partitionBy("ledger").orderBy("month_end"))
    change = F.col("total") - F.col("previous")
    return (
        history.withColumn("previous", previous)
        .withColumn("change", change.cast(TOTAL))
        .withColumn(
            "change_ratio",
            F.when(F.col("previous") != 0, F.col("change").cast("double") / F.abs(F.col("previous")).cast("double")),
        )
        .select("month_end", "ledger", "total", "previous", "change", "change_ratio")
    )


def balance_versions(balances: DataFrame) -> DataFrame:
    """Every balance as it was known over time, so that past reports can be made again.

    One row per account, date and longest span of time in which the known balance
    stayed the same: the largest of those loaded so far for that date, rounded to
    kopecks.  It was known from ``known_from`` until just before ``known_to`` (null:
    still).  Rows without a date are left out.  See :func:`balances_known_at`.
    """
    # One row per load before any window, so repeated rows cost nothing there.
    loads = (
        balances.where("on_date IS NOT NULL")
        .groupBy("account_id", "on_date", "loaded_at")
        .agg(F.max("balance_out_rub").alias("largest"))
    )
    by_load = Window.partitionBy("account_id", "on_date").orderBy("loaded_at")
    so_far = F.max("largest").over(by_load.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    known = loads.withColumn("balance", to_money(so_far))
    changed = (F.row_number().over(by_load) == 1) | ~F.lag("balance").over(by_load).eqNullSafe(F.col("balance"))
    return known.withColumn("changed", changed).where("changed").select(
        F.col("account_id").alias("id"),
        "on_date",
        "balance",
        F.col("loaded_at").alias("known_from"),
        F.lead("loaded_at").over(by_load).alias("known_to"),
    )


def balances_known_at(versions: DataFrame, moment: dt.datetime) -> DataFrame:
    """``id``, ``on_date`` and ``balance`` of the rows of :func:`balance_versions` that were known at ``moment``."""
    known = (F.col("known_from") <= F.lit(moment)) & (F.col("known_to").isNull() | (F.col("known_to") > F.lit(moment)))
    return versions.where(known).select("id", "on_date", "balance")


def write_balance_versions(balances: DataFrame, path: str, *, num_files: int | None = None) -> None:
    """Write the versions as a Parquet table, replacing what ``path`` held; by default each task writes a file."""
    write_parquet(balance_versions(balances), path, num_files=num_files)


def approx_balance_quantiles(t: BankTables, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of current balances per ledger.

    ``percentile_approx`` keeps a bounded quantile sketch per ledger and
    merges partial sketches across tasks, so a ledger with most accounts
    costs no more memory than a small one.  ``n`` is exact.
    """
    ledgers = t.accounts.where(F.col("ledger_account").isNotNull()).select(
        "id", F.col("ledger_account").alias("ledger")
    )
    rows = ledgers.join(latest_balance(t), "id", "inner").where(F.col("act_balance").isNotNull())
    q = F.percentile_approx(F.col("act_balance").cast("double"), [0.5, 0.9], accuracy)
    return rows.groupBy("ledger").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "ledger", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def balance_dedup_at(spark: SparkSession, root: str) -> DataFrame:
    return balance_dedup(BankTables.from_parquet(spark, root))


def latest_balance_ties_at(spark: SparkSession, root: str) -> DataFrame:
    return latest_balance_ties(BankTables.from_parquet(spark, root))


def late_balance_rows_at(spark: SparkSession, root: str) -> DataFrame:
    return late_balance_rows(BankTables.from_parquet(spark, root))


def ledger_totals_month_end_at(spark: SparkSession, root: str) -> DataFrame:
    return ledger_totals_month_end(BankTables.from_parquet(spark, root))


def late_rows_report_impact_at(spark: SparkSession, root: str) -> DataFrame:
    return late_rows_report_impact(BankTables.from_parquet(spark, root))


def ledger_balance_drift_at(spark: SparkSession, root: str) -> DataFrame:
    return ledger_balance_drift(BankTables.from_parquet(spark, root))


def approx_balance_quantiles_at(spark: SparkSession, root: str) -> DataFrame:
    return approx_balance_quantiles(BankTables.from_parquet(spark, root))
