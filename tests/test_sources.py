"""Readers: line numbering across file blocks, masks, SQL files."""

from __future__ import annotations

import os

import pytest

from kopek.functions.text import glob_to_regex
from kopek.sources.sql_files import run_sql_file


@pytest.mark.parametrize(
    "mask,name,matches",
    [
        ("*.txt", "a.txt", True),
        ("*.txt", "a.TXT", False),
        ("*.txt", "dir/a.txt", False),
        ("note_?.log", "note_1.log", True),
        ("note_?.log", "note_12.log", False),
        ("[ab]*.txt", "b1.txt", True),
        ("[!ab]*.txt", "b1.txt", False),
        ("*.{txt,log}", "x.log", True),
        ("s p+q%.txt", "s p+q%.txt", True),
    ],
)
def test_glob_masks(mask, name, matches):
    import re

    assert bool(re.match(glob_to_regex(mask), name)) is matches


def test_stored_sql_joins_accounts_to_their_owners(spark):
    """Made-up rows: one account without an owner, one of an unknown owner."""
    customers = spark.createDataFrame([(1, "Б"), (2, "А"), (3, "В")], "id long, name string")
    accounts = spark.createDataFrame(
        [(10, 1, "n10", "L1"), (11, 2, "n11", None), (12, None, "n12", "L1"), (13, 9, "n13", "L1"), (14, 1, None, "L2")],
        "id long, customer_id long, account_number string, ledger_account string",
    )
    rows = run_sql_file(spark, "customer_accounts", customers=customers, accounts=accounts)
    assert rows.columns == ["name", "account_number", "ledger", "id"]
    found = [tuple(row) for row in rows.collect()]
    assert [row[0] for row in found] == ["А", "Б", "Б"]
    assert set(found) == {("А", "n11", None, 11), ("Б", "n10", "L1", 10), ("Б", None, "L2", 14)}


def test_stored_sql_keeps_the_latest_balance(spark):
    rows = [(2, "2024-01-01", 5), (1, "2024-01-01", 7), (1, "2024-02-01", None), (1, "2024-02-01", 3), (2, None, None)]
    balance = spark.createDataFrame(rows, "account_id long, on_date string, balance_out_rub int")
    found = run_sql_file(spark, "latest_balance", balance=balance.selectExpr("account_id", "date(on_date) on_date", "balance_out_rub"))
    assert [tuple(row) for row in found.collect()] == [(1, 3), (2, None)]
