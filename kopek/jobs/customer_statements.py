"""The statement job: one text document per customer with their accounts and current balances.

The caller's formatter lays a statement out.  It gets the customer's name and
an iterator over the accounts in order, so the accounts of a customer are
never gathered in memory, however many they own.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kopek.jobs._args import require
from kopek.jobs.balance_report import BankDatabase
from kopek.plans.bank import BankTables, latest_balance
from kopek.sinks import write_sorted_text

# As in the record renderer, executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


STATEMENTS_AT_ONCE = 256


class Account(NamedTuple):
    """An account in a statement, its balance written with two places; None if unknown."""

    account_number: str | None
    act_balance: str | None


#: Makes a statement from a customer's name and accounts.
Formatter = Callable[[str | None, Iterator[Account]], str]


def standard_statement(name: str | None, accounts: Iterator[Account]) -> str:
    """A line with the name, then two lines for each account, in the wording of the balance report."""

    def text(value: str | None) -> str:
        return "null" if value is None else value

    lines = [f"ФИО: {text(name)}\n"]
    for account in accounts:
        lines.append(f"Лицевой счет клиента: {text(account.account_number)}\n")
        lines.append(f"Актуальный баланс по лицевому счету: {text(account.act_balance)}\n")
    return "".join(lines)


def customer_statements(tables: BankTables, formatter: Formatter = standard_statement) -> DataFrame:
    """``id`` and ``statement`` of every customer who owns an account.

    Accounts come by number (none first), then by id.  Those without a ledger or a
    balance are listed too.
    """
    owners = tables.customers.select("id", "name")
    accounts = tables.accounts.select(F.col("id").alias("account"), F.col("customer_id").alias("id"), "account_number")
    balances = latest_balance(tables).select(F.col("id").alias("account"), F.col("act_balance").cast("string"))
    rows = accounts.join(balances, "account", "left").join(owners, "id")
    order = [F.asc("id"), F.asc_nulls_first("account_number"), F.asc("account")]
    ordered = rows.repartition("id").sortWithinPartitions(*order).select("id", "name", "account_number", "act_balance")

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
        statements = (
            (customer, formatter(name, (Account(*row[2:]) for row in owned)))
            for (customer, name), owned in groupby(fields, key=itemgetter(0, 1))
        )
        while some := list(islice(statements, STATEMENTS_AT_ONCE)):
            ids, texts = zip(*some)
            yield pa.RecordBatch.from_pydict({"id": ids, "statement": texts})

    return ordered.mapInArrow(render, "id long, statement string")


def run_customer_statements(
    spark: SparkSession,
    *,
    bank: BankDatabase | None,
    output_path: str | None,
    formatter: Formatter = standard_statement,
    num_files: int = 1,
) -> None:
    """Write all statements as text in the order of the customer ids, replacing ``output_path``."""
    require(bank=bank, output_path=output_path)
    customers, accounts, balances = bank.read(spark)
    statements = customer_statements(BankTables(customers, accounts, balances), formatter)
    write_sorted_text(statements, output_path, [F.col("id")], column="statement", num_files=num_files)
