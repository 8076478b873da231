"""Balances as they were known over time, against SQL and past reports."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kopek.operators.latest import top_per_key
from kopek.plans.bank import BankTables, latest_balance_as_of
from kopek.plans.bank_history import balance_versions, balances_known_at, write_balance_versions
from tests.conftest import table_root
from tests.oracle import assert_same_rows, check_sql

MOMENT = dt.datetime(2023, 3, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_versions_reproduce_a_past_report(spark, tables, scratch_dir):
    """Cutting the versions back to a moment gives what a report over the rows loaded by then gave."""
    root = table_root(tables)
    t = BankTables.from_parquet(spark, root)
    for _ in range(2):  # the second run replaces the first
        write_balance_versions(t.balances, scratch_dir + "/versions")
    versions = spark.read.parquet(scratch_dir + "/versions")
    assert assert_same_rows(versions, root, check_sql("balance_versions"))

    as_of = dt.date(2022, 12, 31)
    then = replace(t, balances=t.balances.where(F.col("loaded_at") <= F.lit(MOMENT)))
    known = balances_known_at(versions, MOMENT).where(F.col("on_date") <= F.lit(as_of))
    known = top_per_key(known, ["id"], [F.col("on_date")], ["on_date", "balance"])
    assert sorted(known.collect()) == sorted(latest_balance_as_of(then, as_of).collect())


def test_a_version_lasts_while_the_known_balance_stays(spark):
    """Made-up loads of one day: missing, then 5, a smaller and an equal one, then one too large for money."""
    amounts = [None, None, "5", "4", "5.001", "9999999999999999999999999.999"]
    loaded = [dt.datetime(2023, 1, n, tzinfo=dt.timezone.utc) for n in range(1, 7)]
    rows = [(1, dt.date(2023, 1, 1), amount and Decimal(amount), at) for amount, at in zip(amounts, loaded)]
    rows.append((1, None, Decimal(7), loaded[0]))
    schema = "account_id long, on_date date, balance_out_rub decimal(28,3), loaded_at timestamp"
    found = balance_versions(spark.createDataFrame(rows * 2, schema).repartition(3)).orderBy("known_from").collect()
    spans = [(r.balance, r.known_from.day, r.known_to and r.known_to.day) for r in found]
    assert spans == [(None, 1, 3), (Decimal(5), 3, 6), (None, 6, None)]
