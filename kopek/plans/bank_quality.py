"""Data-quality views of the bank inputs: what the report drops, repeats or mismatches.

Each query explains one way the name-based report can surprise a reader:
namesakes that share contracts, contracts no customer receives, repeated
export lines, accounts lost for want of a customer, ledger or balance, and
the fan-out that inflates ledger totals.  ``contract_line_validation``
quarantines export lines that break the ten-field layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kopek.functions.parsing import (
    contract_field_count,
    is_blank_line,
    parse_day_first_date,
    parse_plain_number,
)
from kopek.functions.text import fold_person_name
from kopek.plans.bank import BankTables, contract_names, customer_accounts
from kopek.sources.delimited import parse_contract_lines, split_contract_fields
from kopek.sources.tables import read_table


def namesake_customers(t: BankTables) -> DataFrame:
    """Names (exact strings) held by two or more customers, with their count."""
    return (
        t.customers.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("customers"))
        .where(F.col("customers") >= 2)
    )


def unmatched_contracts(t: BankTables) -> DataFrame:
    """Contract rows whose name is NULL or equals no customer's name exactly."""
    names = t.customers.where(F.col("name").isNotNull()).select("name").distinct()
    return t.contracts.join(names, "name", "left_anti").select("file_name", "line_no", "name", "CN")


def contract_name_near_matches(t: BankTables) -> DataFrame:
    """Unmatched contract rows that match a customer once names are folded.

    One row per such contract row and customer: file_name, line_no, the
    contract's name and CN, and the customer's id and stored name.  These
    are the contracts the report loses to case, spacing, ``ё``/``е``,
    decomposed ``й`` or Latin look-alike letters, and can be corrected.
    """
    unmatched = unmatched_contracts(t).where(F.col("name").isNotNull())
    customers = t.customers.where(F.col("name").isNotNull()).select(
        F.col("id").alias("customer_id"),
        F.col("name").alias("customer_name"),
        fold_person_name(F.col("name")).alias("_key"),
    )
    return (
        unmatched.withColumn("_key", fold_person_name(F.col("name")))
        .join(customers, "_key", "inner")
        .select("file_name", "line_no", "name", "CN", "customer_id", "customer_name")
    )


def duplicate_contract_lines(t: BankTables) -> DataFrame:
    """Line texts that occur in two or more contract line rows, with the count."""
    return (
        t.contract_lines.groupBy("line")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def accounts_without_customer(t: BankTables) -> DataFrame:
    """Accounts whose customer_id is NULL or names no customer."""
    owners = t.customers.select(F.col("id").alias("customer_id"))
    return t.accounts.join(owners, "customer_id", "left_anti").select(
        "id", "customer_id", "account_number", "ledger_account"
    )


def accounts_without_ledger(t: BankTables) -> DataFrame:
    """Customer accounts with a NULL ledger, which the report leaves out."""
    return customer_accounts(t).where(F.col("ledger").isNull()).select(
        "id", "name", "account_number"
    )


def accounts_without_balance(t: BankTables) -> DataFrame:
    """Customer accounts that never occur in the balance history.

    The history's account ids are deduplicated first (a partial aggregate),
    so the account holding a large share of the history is one row on the
    anti join's right side, which adaptive execution could not split.
    """
    seen = t.balances.select(F.col("account_id").alias("id")).distinct()
    return customer_accounts(t).join(seen, "id", "left_anti").select(
        "id", "name", "account_number", "ledger"
    )


def contract_fanout(t: BankTables) -> DataFrame:
    """Per customer account: same-name contract rows and the report rows it yields."""
    counts = contract_names(t).groupBy("name").agg(F.count(F.lit(1)).alias("contracts"))
    return (
        customer_accounts(t)
        .join(counts, "name", "left")
        .select(
            "id",
            "name",
            F.coalesce(F.col("contracts"), F.lit(0).cast("long")).alias("contracts"),
        )
        .withColumn("report_rows", F.greatest(F.col("contracts"), F.lit(1).cast("long")))
    )


def contract_line_validation(t: BankTables) -> DataFrame:
    """One row per contract line and problem: fields, name, cn, date or amount.

    Lines are skipped and split as in the typed scan, so the quarantine and
    the scan always agree on what a line holds.
    """
    lines = t.contract_lines.where(~is_blank_line(F.col("line")))
    f = split_contract_fields(F.col("line"))
    parsed = lines.select("file_name", "line_no", "line", f.alias("f"))

    def bad_date(name: str):
        field = F.col(f"f.{name}")
        return field.isNotNull() & parse_day_first_date(field).isNull()

    amount = F.col("f.col9")
    problems = F.array(
        F.when(contract_field_count(F.col("line")) != 10, F.lit("fields")),
        F.when(F.col("f.name").isNull(), F.lit("name")),
        F.when(F.col("f.CN").isNull(), F.lit("cn")),
        F.when(bad_date("birth_date") | bad_date("open_date") | bad_date("close_date"), F.lit("date")),
        F.when(amount.isNotNull() & parse_plain_number(amount).isNull(), F.lit("amount")),
    )
    return parsed.select(
        "file_name", "line_no", "line", F.explode(problems).alias("problem")
    ).where(F.col("problem").isNotNull())


def contract_date_anomalies(exports: DataFrame) -> DataFrame:
    """Rows of dated contract exports whose parsed dates contradict each other.

    One row per line and problem: ``closed_before_opened`` when
    close_date is earlier than open_date, ``opened_before_birth`` when
    open_date is earlier than birth_date.  Rows whose dates did not parse
    are left to :func:`contract_line_validation`.
    """
    problems = F.array(
        F.when(F.col("close_date") < F.col("open_date"), F.lit("closed_before_opened")),
        F.when(F.col("open_date") < F.col("birth_date"), F.lit("opened_before_birth")),
    )
    return (
        parse_contract_lines(exports, "exported_on").select(
            "file_name", "line_no", "exported_on", "name", "CN", "birth_date", "open_date", "close_date",
            F.explode(problems).alias("problem"),
        )
        .where(F.col("problem").isNotNull())
    )


def write_quarantine(t: BankTables, path: str) -> None:
    """Write the rejected contract lines with their problems to a Parquet table.

    The table at ``path`` is replaced; the typed contract scan is not
    affected, so good fields of a rejected line still reach the report.
    """
    contract_line_validation(t).write.mode("overwrite").parquet(path)


def contract_date_anomalies_at(spark: SparkSession, root: str) -> DataFrame:
    return contract_date_anomalies(read_table(spark, root, "contract_exports"))


def namesake_customers_at(spark: SparkSession, root: str) -> DataFrame:
    return namesake_customers(BankTables.from_parquet(spark, root))


def unmatched_contracts_at(spark: SparkSession, root: str) -> DataFrame:
    return unmatched_contracts(BankTables.from_parquet(spark, root))


def contract_name_near_matches_at(spark: SparkSession, root: str) -> DataFrame:
    return contract_name_near_matches(BankTables.from_parquet(spark, root))


def duplicate_contract_lines_at(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_contract_lines(BankTables.from_parquet(spark, root))


def accounts_without_customer_at(spark: SparkSession, root: str) -> DataFrame:
    return accounts_without_customer(BankTables.from_parquet(spark, root))


def accounts_without_ledger_at(spark: SparkSession, root: str) -> DataFrame:
    return accounts_without_ledger(BankTables.from_parquet(spark, root))


def accounts_without_balance_at(spark: SparkSession, root: str) -> DataFrame:
    return accounts_without_balance(BankTables.from_parquet(spark, root))


def contract_fanout_at(spark: SparkSession, root: str) -> DataFrame:
    return contract_fanout(BankTables.from_parquet(spark, root))


def contract_line_validation_at(spark: SparkSession, root: str) -> DataFrame:
    return contract_line_validation(BankTables.from_parquet(spark, root))
