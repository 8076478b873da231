"""The balance report and the queries it is built from.

Inputs are four bank tables: customers ``(id, name)``, accounts ``(id,
customer_id, account_number, ledger_account)``, the append-only balance
history ``(account_id, on_date, balance_out_rub, loaded_at)`` and the
contract export lines ``(file_name, line_no, line)``.

The report has one row per customer account and same-name contract: the
contract join is on the person's full name only, so an account whose owner's
name has ``k`` contracts appears ``k`` times (once, with a NULL contract
number, when ``k`` is 0), and the ledger totals are summed over those
fanned-out rows.  ``count_once=True`` gives totals that count each account
once instead.

Scale notes.  The latest balance is a partial aggregate (see
:mod:`kopek.operators.latest`), so the settlement account that holds a tenth
of the history is combined map-side.  Ledger totals are aggregated and joined
back (see :mod:`kopek.operators.totals`) because one ledger groups most
accounts.  The only shuffles are on the join keys: customer id, name,
account id and ledger.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kopek.functions.money import TOTAL, to_money
from kopek.operators.joins import left_join_skew_tolerant
from kopek.operators.latest import latest_dated_order, latest_value_order, top_per_key
from kopek.operators.totals import group_totals
from kopek.sources.delimited import parse_contract_lines
from kopek.sources.sql_files import run_sql_file
from kopek.sources.tables import read_table

#: Default reporting date of the as-of report.
DEFAULT_AS_OF = dt.date(2023, 12, 31)
_SPREAD = 64

REPORT_COLUMNS = ["name", "CN", "account_number", "ledger", "id", "act_balance", "sum_balance"]


@dataclass(frozen=True)
class BankTables:
    """The four inputs of the balance report, as DataFrames."""

    customers: DataFrame
    accounts: DataFrame
    balances: DataFrame
    contract_lines: DataFrame | None = None
    parsed_contracts: DataFrame | None = None

    @classmethod
    def from_parquet(cls, spark: SparkSession, root: str) -> BankTables:
        """Read ``bank_customers``, ``bank_accounts``, ``balance_history`` and
        ``contract_lines`` from Parquet files in ``root``."""
        return cls(
            customers=read_table(spark, root, "bank_customers"),
            accounts=read_table(spark, root, "bank_accounts"),
            balances=read_table(spark, root, "balance_history"),
            contract_lines=read_table(spark, root, "contract_lines"),
        )

    @cached_property
    def contracts(self) -> DataFrame:
        """Typed contract rows (``file_name``, ``line_no``, the ten fields)."""
        if self.parsed_contracts is not None:
            return self.parsed_contracts
        if self.contract_lines is None:
            raise ValueError("no contract lines or parsed contracts were given")
        return parse_contract_lines(self.contract_lines)


# --------------------------------------------------------------------------
# Building blocks


def customer_accounts(
    t: BankTables, balances: DataFrame | None = None, contracts: DataFrame | None = None
) -> DataFrame:
    """Accounts whose ``customer_id`` is a customer's id, with the owner's name.

    Columns: name, account_number, ledger, id (the account id).  ``balances``
    (``id``, ``act_balance``) and ``contracts`` (``name``, ``contracts``) each add
    their second column, NULL without a match.  They are joined to the accounts
    and to the customers before these meet, so no account is shuffled by name
    and none carries its owner's name through the shuffle by account.
    """
    customers = t.customers.select(F.col("id").alias("_owner"), "name")
    accounts = t.accounts.select(
        "id",
        F.col("customer_id").alias("_owner"),
        "account_number",
        F.col("ledger_account").alias("ledger"),
    )
    columns = ["name", "account_number", "ledger", "id"]
    if balances is not None:
        accounts = accounts.join(balances, "id", "left")
        columns.append("act_balance")
    if contracts is not None:
        customers = customers.join(contracts, "name", "left")
        columns.append("contracts")
    return accounts.join(customers, "_owner", "inner").select(*columns)


def latest_balance_unrounded(balances: DataFrame) -> DataFrame:
    """Per account the balance of its latest row, unrounded: ``id, act_balance``.

    An undated row counts as the latest; among rows on the latest date the
    larger balance wins and NULL loses.  There is no fallback to older rows.
    """
    top = top_per_key(
        balances,
        ["account_id"],
        latest_value_order("on_date", "balance_out_rub"),
        ["balance_out_rub"],
    )
    return top.select(F.col("account_id").alias("id"), F.col("balance_out_rub").alias("act_balance"))


def latest_balance(t: BankTables) -> DataFrame:
    """Each account's current balance rounded to kopecks: ``id, act_balance``."""
    return latest_balance_unrounded(t.balances).select(
        "id", to_money("act_balance").alias("act_balance")
    )


def latest_balance_as_of(t: BankTables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each account's balance on its last dated row not after ``as_of``.

    Columns: id, on_date (the winning row's date), act_balance (rounded).
    Undated rows are ignored; ties on the date go to the larger balance.
    """
    dated = t.balances.where(F.col("on_date").isNotNull() & (F.col("on_date") <= F.lit(as_of)))
    top = top_per_key(
        dated,
        ["account_id"],
        latest_dated_order("on_date", "balance_out_rub"),
        ["on_date", "balance_out_rub"],
    )
    return top.select(
        F.col("account_id").alias("id"), "on_date", to_money("balance_out_rub").alias("act_balance")
    )


def balance_money_cast(t: BankTables) -> DataFrame:
    """Every balance row with ``money``, its amount rounded to kopecks."""
    return t.balances.select(
        "account_id", "on_date", "balance_out_rub", to_money("balance_out_rub").alias("money")
    )


def contract_names(t: BankTables) -> DataFrame:
    """``(name, CN)`` of every contract row that has a name."""
    return t.contracts.where(F.col("name").isNotNull()).select("name", "CN")


def contracts_by_name(t: BankTables) -> DataFrame:
    """Customer accounts left-joined with contract rows on the exact full name.

    Columns: name, account_number, ledger, id, CN.  Each account appears once
    per matching contract row, or once with a NULL CN.  The join is written so
    that a name with a large share of all contracts can be split over tasks.
    """
    joined = left_join_skew_tolerant(customer_accounts(t), contract_names(t), "name")
    return joined.select("name", "account_number", "ledger", "id", "CN")


def accounts_with_latest_balance(t: BankTables) -> DataFrame:
    """Each customer account with its rounded latest balance (NULL without history)."""
    return customer_accounts(t).join(latest_balance(t), "id", "left").select(
        "id", "name", "account_number", "ledger", "act_balance"
    )


def contract_counts(t: BankTables) -> DataFrame:
    """``(name, contracts)``: contract rows per exact name."""
    return contract_names(t).groupBy("name").agg(F.count(F.lit(1)).alias("contracts"))


def _counted_accounts(t: BankTables, balances: DataFrame | None = None) -> DataFrame:
    """Customer accounts with ``act_balance`` and ``contracts``, the contract rows of their owner's name (NULL: none)."""
    latest = latest_balance(t) if balances is None else balances
    return customer_accounts(t, latest.select("id", "act_balance"), contract_counts(t))


def _fanned_out(accounts: DataFrame, contracts: DataFrame) -> DataFrame:
    """``accounts`` once per row of ``contracts`` with their name, or once with NULLs if ``contracts`` is NULL.

    This is one inner join, so adaptive execution can split a name with many
    accounts or contracts over tasks.  Accounts without a contract meet
    ``_SPREAD`` empty rows made for them, instead of being read a second time.
    """
    slot = F.when(F.col("contracts").isNull(), F.pmod(F.hash("id"), F.lit(_SPREAD))).otherwise(-1)
    accounts = accounts.withColumn("_slot", slot).drop("contracts")
    payload = [c for c in contracts.columns if c != "name"]
    empty = contracts.sparkSession.range(_SPREAD).select(
        F.lit("").alias("_name"),
        F.col("id").cast("int").alias("_spread"),
        *[F.lit(None).cast(contracts.schema[c].dataType).alias(c) for c in payload],
    )
    rows = contracts.select(F.col("name").alias("_name"), F.lit(-1).alias("_spread"), *payload)
    # The key is made from the name in the join, so the name is not shuffled twice.
    name = F.when(F.col("_slot") < 0, F.col("name")).otherwise("")
    matches = (name == F.col("_name")) & (F.col("_slot") == F.col("_spread"))
    return accounts.join(rows.unionByName(empty), matches).drop("_slot", "_name", "_spread")


def fanned_out_rows(
    t: BankTables, balances: DataFrame | None = None, totals: DataFrame | None = None
) -> DataFrame:
    """Contract-fanned customer accounts with their ``act_balance``.

    ``totals`` (``ledger``, ``sum_balance``) adds each ledger's total.  The balance is
    attached to each account before the fan-out, and the total is broadcast to the
    fanned-out rows, so the many rows of a busy name or ledger are never shuffled by
    account or ledger, and no total is shuffled with an account.
    """
    rows = _fanned_out(_counted_accounts(t, balances), contract_names(t))
    if totals is None:
        return rows
    totals = totals.select(F.col("ledger").alias("_ledger"), "sum_balance")
    # A bank has few ledgers.  Joined by ledger, most accounts would meet in one task.
    return rows.join(F.broadcast(totals), F.col("ledger").eqNullSafe(F.col("_ledger"))).drop("_ledger")


def fanned_out_ledger_totals(t: BankTables, balances: DataFrame | None = None) -> DataFrame:
    """Per ledger (NULL included), the sum of ``act_balance`` over the fanned-out rows.

    An account appears ``max(k, 1)`` times in the fan-out, ``k`` being the
    number of contract rows with its owner's exact name, so the total is
    computed from one row per customer account weighted by that count,
    never from the fanned-out rows themselves.  NULL balances are skipped
    and a ledger without any balance totals NULL.
    """
    weighted = _counted_accounts(t, balances)
    weight = F.greatest(F.coalesce(F.col("contracts"), F.lit(0)), F.lit(1)).cast("decimal(10,0)")
    return group_totals(weighted, ["ledger"], F.col("act_balance") * weight, "sum_balance").select(
        "ledger", F.col("sum_balance").cast(TOTAL).alias("sum_balance")
    )


def ledger_total_window(t: BankTables) -> DataFrame:
    """Fanned-out rows with their ledger's total; NULL ledgers form one group.

    Columns: ledger, id, CN, act_balance, sum_balance.
    """
    return fanned_out_rows(t, totals=fanned_out_ledger_totals(t)).select("ledger", "id", "CN", "act_balance", "sum_balance")


def ledger_totals(t: BankTables) -> DataFrame:
    """Total of the fanned-out rows' balances per ledger, NULL ledger included."""
    return fanned_out_ledger_totals(t)


def ledger_totals_count_once(t: BankTables, balances: DataFrame | None = None) -> DataFrame:
    """Per non-NULL ledger, the total of its customer accounts' balances, each once."""
    latest = latest_balance(t) if balances is None else balances
    rows = (
        customer_accounts(t)
        .where(F.col("ledger").isNotNull())
        .select("id", "ledger")
        .join(latest.select("id", "act_balance"), "id", "left")
    )
    return group_totals(rows, ["ledger"], "act_balance", "sum_balance").select(
        "ledger", F.col("sum_balance").cast(TOTAL)
    )


# --------------------------------------------------------------------------
# The report


def balance_report(
    t: BankTables,
    *,
    count_once: bool = False,
    as_of: dt.date | None = None,
) -> DataFrame:
    """The report rows: name, CN, account_number, ledger, id, act_balance, sum_balance.

    Rows with a NULL ledger are left out.  ``sum_balance`` sums the
    fanned-out rows of the ledger, or each customer account once when
    ``count_once`` is true.  With ``as_of`` the balances are those on that
    reporting date instead of the latest ones.
    """
    latest = latest_balance(t) if as_of is None else latest_balance_as_of(t, as_of)
    latest = latest.select("id", "act_balance")
    if count_once:
        totals = ledger_totals_count_once(t, latest)
    else:
        totals = fanned_out_ledger_totals(t, latest).where(F.col("ledger").isNotNull())
    rows = fanned_out_rows(t, latest, totals).where(F.col("ledger").isNotNull())
    return rows.select(
        "name",
        "CN",
        "account_number",
        "ledger",
        "id",
        "act_balance",
        F.col("sum_balance").cast(TOTAL).alias("sum_balance"),
    )


def report_totals_by_branch(t: BankTables) -> DataFrame:
    """Per contract branch: the report rows it accounts for and their balance total.

    A report row takes the branch of the contract row it was fanned out
    with; rows without a contract form the NULL branch.  Columns: branch,
    report_rows, total (sum of act_balance, NULLs skipped, NULL when none).
    """
    accounts = _counted_accounts(t).where(F.col("ledger").isNotNull())
    branches = t.contracts.where(F.col("name").isNotNull()).select("name", "branch")
    rows = _fanned_out(accounts, branches)
    return rows.groupBy("branch").agg(
        F.count(F.lit(1)).alias("report_rows"), F.sum("act_balance").cast(TOTAL).alias("total")
    )


def customer_latest_totals(t: BankTables) -> DataFrame:
    """Per customer owning accounts: id, name, accounts, total of current balances."""
    owned = t.accounts.select(F.col("id").alias("account"), F.col("customer_id").alias("id"))
    rows = (
        t.customers.select("id", "name")
        .join(owned, "id", "inner")
        .join(latest_balance(t).withColumnRenamed("id", "account"), "account", "left")
    )
    return rows.groupBy("id", "name").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("act_balance").cast(TOTAL).alias("total")
    )


# --------------------------------------------------------------------------
# Entry points over a folder of Parquet tables


def customer_accounts_at(spark: SparkSession, root: str) -> DataFrame:
    return customer_accounts(BankTables.from_parquet(spark, root))


def latest_balance_at(spark: SparkSession, root: str) -> DataFrame:
    return latest_balance(BankTables.from_parquet(spark, root))


def latest_balance_as_of_at(spark: SparkSession, root: str) -> DataFrame:
    return latest_balance_as_of(BankTables.from_parquet(spark, root))


def balance_money_cast_at(spark: SparkSession, root: str) -> DataFrame:
    return balance_money_cast(BankTables.from_parquet(spark, root))


def contracts_csv_scan_at(spark: SparkSession, root: str) -> DataFrame:
    return BankTables.from_parquet(spark, root).contracts


def contracts_by_name_at(spark: SparkSession, root: str) -> DataFrame:
    return contracts_by_name(BankTables.from_parquet(spark, root))


def accounts_with_latest_balance_at(spark: SparkSession, root: str) -> DataFrame:
    return accounts_with_latest_balance(BankTables.from_parquet(spark, root))


def ledger_total_window_at(spark: SparkSession, root: str) -> DataFrame:
    return ledger_total_window(BankTables.from_parquet(spark, root))


def ledger_totals_at(spark: SparkSession, root: str) -> DataFrame:
    return ledger_totals(BankTables.from_parquet(spark, root))


def ledger_totals_count_once_at(spark: SparkSession, root: str) -> DataFrame:
    return ledger_totals_count_once(BankTables.from_parquet(spark, root))


def balance_report_at(spark: SparkSession, root: str) -> DataFrame:
    return balance_report(BankTables.from_parquet(spark, root))


def balance_report_count_once_at(spark: SparkSession, root: str) -> DataFrame:
    return balance_report(BankTables.from_parquet(spark, root), count_once=True)


def balance_report_as_of_at(spark: SparkSession, root: str) -> DataFrame:
    return balance_report(BankTables.from_parquet(spark, root), as_of=DEFAULT_AS_OF)


def report_totals_by_branch_at(spark: SparkSession, root: str) -> DataFrame:
    return report_totals_by_branch(BankTables.from_parquet(spark, root))


def customer_latest_totals_at(spark: SparkSession, root: str) -> DataFrame:
    return customer_latest_totals(BankTables.from_parquet(spark, root))


# --------------------------------------------------------------------------
# Queries kept as stored SQL text (``kopek/sql``)


def customer_accounts_sql(t: BankTables) -> DataFrame:
    """Customer accounts from the stored ``customer_accounts.sql``, sorted by name."""
    spark = t.customers.sparkSession
    return run_sql_file(spark, "customer_accounts", customers=t.customers, accounts=t.accounts)


def latest_balance_sql(t: BankTables) -> DataFrame:
    """Unrounded latest balance per account from the stored ``latest_balance.sql``."""
    return run_sql_file(t.balances.sparkSession, "latest_balance", balance=t.balances)


def customer_accounts_sql_at(spark: SparkSession, root: str) -> DataFrame:
    return customer_accounts_sql(BankTables.from_parquet(spark, root))


def latest_balance_sql_at(spark: SparkSession, root: str) -> DataFrame:
    return latest_balance_sql(BankTables.from_parquet(spark, root))
