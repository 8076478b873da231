"""Queries that follow each account's balance from day to day.

The balance of a day is the largest one dated on it, rounded to kopecks, and
holds until the account's next dated day.  Rows are combined per account and
day before any window, so an account has at most one row per calendar day
there, however many rows its history holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kopek.functions.money import MONEY, to_money
from kopek.operators.spread import spread
from kopek.plans.bank_history import FIRST_MONTH, LAST_MONTH
from kopek.sinks import write_parquet
from kopek.sources.tables import read_table

FIRST_DAY = dt.date(2023, 1, 1)
LAST_DAY = dt.date(2023, 12, 31)
SUM = "decimal(38,2)"


def end_of_day_balances(balances: DataFrame, last_day: dt.date | None = None) -> DataFrame:
    """``account_id, on_date, balance`` per account and dated day, up to ``last_day`` if given.

    Undated rows, missing balances and balances too large for money are left out.
    The rows are dealt by account, ready for windows over an account's days.
    """
    wanted = F.col("on_date") <= F.lit(last_day) if last_day else F.col("on_date").isNotNull()
    dated = balances.where(wanted).select("account_id", "on_date", to_money("balance_out_rub").alias("balance"))
    dated = spread(dated.where("balance IS NOT NULL"), "account_id", "on_date")
    return spread(dated.groupBy("account_id", "on_date").agg(F.max("balance").alias("balance")), "account_id")


def average_daily_balance(
    balances: DataFrame, first_day: dt.date = FIRST_DAY, last_day: dt.date = LAST_DAY
) -> DataFrame:
    """Each account's average end-of-day balance from ``first_day`` to ``last_day``, both included.

    ``days`` counts the days of the period on which the account has a balance,
    carried over from before the period if need be.  Interest and fees rest on
    this average.
    """
    following = F.lead("on_date").over(Window.partitionBy("account_id").orderBy("on_date"))
    until = F.coalesce(following, F.date_add(F.lit(last_day), 1))
    days = F.greatest(F.datediff(until, F.greatest("on_date", F.lit(first_day))), F.lit(0))
    held = end_of_day_balances(balances, last_day).withColumn("days", days).where("days > 0")
    totals = held.groupBy("account_id").agg(
        F.sum("days").cast("int").alias("days"), F.sum(F.col("balance") * F.col("days")).alias("total")
    )
    # These types keep eight places of the quotient, so rounding it again is safe.
    average = F.col("total").cast("decimal(30,2)") / F.col("days").cast("decimal(5,0)")
    return totals.select(F.col("account_id").alias("id"), "days", average.cast(MONEY).alias("average"))


def ledger_turnover(
    accounts: DataFrame,
    balances: DataFrame,
    first_month: dt.date = FIRST_MONTH,
    last_month: dt.date = LAST_MONTH,
) -> DataFrame:
    """Opening balance, inflow, outflow and closing balance of each ledger and month.

    A movement is the change of an account's balance from one dated day to the
    next, the first one counting from zero.  A ledger appears from the first
    month by whose end one of its accounts has a balance.
    """

    def index(date):
        return F.year(date) * 12 + F.month(date) - 1

    first, last = (month.year * 12 + month.month - 1 for month in (first_month, last_month))
    last_day = (last_month.replace(day=1) + dt.timedelta(days=31)).replace(day=1) - dt.timedelta(days=1)
    before = F.lag("balance").over(Window.partitionBy("account_id").orderBy("on_date"))
    movements = end_of_day_balances(balances, last_day).select(
        "account_id",
        # All earlier months only add to the first opening balance.
        F.greatest(index("on_date"), F.lit(first - 1)).alias("month"),
        (F.col("balance") - F.coalesce(before, F.lit(0).cast(MONEY))).alias("change"),
    )

    def monthly(rows: DataFrame, key: str) -> DataFrame:
        return rows.groupBy(key, "month").agg(F.sum("inflow").alias("inflow"), F.sum("outflow").alias("outflow"))

    none = F.lit(0).cast(MONEY)
    flows = movements.select(
        "account_id",
        "month",
        F.greatest("change", none).alias("inflow"),
        F.greatest(-F.col("change"), none).alias("outflow"),
    )
    ledgers = accounts.where("ledger_account IS NOT NULL").select(
        F.col("id").alias("account_id"), F.col("ledger_account").alias("ledger")
    )
    changes = monthly(monthly(flows, "account_id").join(ledgers, "account_id"), "ledger")

    by_ledger = Window.partitionBy("ledger").orderBy("month")
    running = by_ledger.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sheet = changes.select(
        "ledger",
        F.col("month").alias("changed"),
        "inflow",
        "outflow",
        F.sum(F.col("inflow").cast(SUM) - F.col("outflow").cast(SUM)).over(running).cast(SUM).alias("closing"),
        F.coalesce(F.lead("month").over(by_ledger) - 1, F.lit(last)).alias("until"),
    )
    sheet = sheet.withColumn("month", F.explode(F.sequence("changed", "until"))).where(F.col("month") >= first)

    def moved(column: str):
        """The month's sum, or zero in a month that only carries the balance on."""
        return F.when(F.col("month") == F.col("changed"), F.col(column)).otherwise(0).cast(SUM)

    return sheet.select(
        F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)).alias("month"),
        "ledger",
        (F.col("closing") - moved("inflow") + moved("outflow")).cast(SUM).alias("opening"),
        moved("inflow").alias("inflow"),
        moved("outflow").alias("outflow"),
        "closing",
    )


def write_ledger_turnover(accounts: DataFrame, balances: DataFrame, path: str, *, num_files: int = 1) -> None:
    """Write the turnover sheet as a Parquet table, replacing what ``path`` held."""
    write_parquet(ledger_turnover(accounts, balances), path, num_files=num_files)


def ledger_stable_funds(
    accounts: DataFrame, balances: DataFrame, first_year: int = FIRST_MONTH.year, last_year: int = LAST_MONTH.year
) -> DataFrame:
    """The lowest and highest total of each ledger in each year, and the first day with each.

    A ledger's total on a day is the sum of its accounts' balances, carried over
    from their last dated days.  The lowest one tells how much money stayed
    in the bank all year.  Totals only change on dated days, so each is
    looked at once for every year that it lasts into, not once a day.
    """
    before = F.lag("balance").over(Window.partitionBy("account_id").orderBy("on_date"))
    change = F.col("balance") - F.coalesce(before, F.lit(0).cast(MONEY))
    changes = end_of_day_balances(balances, dt.date(last_year, 12, 31)).withColumn("change", change)
    ledgers = accounts.where("ledger_account IS NOT NULL").select(
        F.col("id").alias("account_id"), F.col("ledger_account").alias("ledger")
    )
    daily = changes.join(ledgers, "account_id").groupBy("ledger", "on_date").agg(F.sum("change").cast(SUM).alias("change"))

    by_day = Window.partitionBy("ledger").orderBy("on_date")
    running = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.year(F.date_sub(F.lead("on_date").over(by_day), 1)), F.lit(last_year))
    totals = daily.select(
        "ledger",
        "on_date",
        F.sum("change").over(running).cast(SUM).alias("total"),
        F.greatest(F.year("on_date"), F.lit(first_year)).alias("since"),
        until.alias("until"),
    ).where("since <= until")
    yearly = totals.withColumn("year", F.explode(F.sequence("since", "until"))).select(
        "year", "ledger", "total", F.greatest("on_date", F.make_date("year", F.lit(1), F.lit(1))).alias("day")
    )
    lowest = F.min(F.struct("total", "day"))
    highest = F.min(F.struct((-F.col("total")).alias("minus_total"), "day"))
    return yearly.groupBy("year", "ledger").agg(lowest.alias("low"), highest.alias("high")).select(
        "year",
        "ledger",
        F.col("low.total").alias("lowest"),
        F.col("low.day").alias("lowest_on"),
        (-F.col("high.minus_total")).cast(SUM).alias("highest"),
        F.col("high.day").alias("highest_on"),
    )


def overdraft_spells(balances: DataFrame) -> DataFrame:
    """Every unbroken spell that an account spent below zero.

    A spell starts on its first dated day below zero and ends on the next dated
    day that is not (``ended_on`` and ``days`` are null while it goes on).
    ``lowest`` is its lowest balance and ``lowest_on`` the first day with it.
    """
    by_day = Window.partitionBy("account_id").orderBy("on_date")
    running = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = end_of_day_balances(balances).select(
        "account_id",
        "on_date",
        "balance",
        F.lead("on_date").over(by_day).alias("next_day"),
        # The days of a spell have the same number of other days before them.
        F.count_if(F.col("balance") >= 0).over(running).alias("others"),
    )
    spells = days.where("balance < 0").groupBy("account_id", "others").agg(
        F.min("on_date").alias("first_day"),
        F.max(F.struct("on_date", "next_day")).alias("last"),
        F.min(F.struct("balance", "on_date")).alias("low"),
    )
    return spells.select(
        F.col("account_id").alias("id"),
        "first_day",
        F.col("last.next_day").alias("ended_on"),
        F.datediff("last.next_day", "first_day").alias("days"),
        F.col("low.balance").alias("lowest"),
        F.col("low.on_date").alias("lowest_on"),
    )


def average_daily_balance_at(spark: SparkSession, root: str) -> DataFrame:
    return average_daily_balance(read_table(spark, root, "balance_history"))


def ledger_stable_funds_at(spark: SparkSession, root: str) -> DataFrame:
    return ledger_stable_funds(read_table(spark, root, "bank_accounts"), read_table(spark, root, "balance_history"))


def overdraft_spells_at(spark: SparkSession, root: str) -> DataFrame:
    return overdraft_spells(read_table(spark, root, "balance_history"))
