"""Average daily balances and ledger turnover against day-by-day SQL and made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from kopek.plans import daily_balances
from kopek.sources.tables import read_table
from tests.conftest import table_root
from tests.oracle import assert_same_rows, check_sql


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_average_daily_balance(spark, tables):
    root = table_root(tables)
    assert assert_same_rows(
        daily_balances.average_daily_balance_at(spark, root), root, check_sql("average_daily_balance")
    )


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_ledger_turnover(spark, tables, scratch_dir):
    root = table_root(tables)
    accounts, balances = (read_table(spark, root, name) for name in ("bank_accounts", "balance_history"))
    for _ in range(2):  # the second run replaces the first
        daily_balances.write_ledger_turnover(accounts, balances, scratch_dir + "/sheet")
    assert assert_same_rows(spark.read.parquet(scratch_dir + "/sheet"), root, check_sql("ledger_turnover"))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["overdraft_spells", "ledger_stable_funds"])
def test_day_by_day_queries(spark, tables, name):
    root = table_root(tables)
    assert assert_same_rows(getattr(daily_balances, f"{name}_at")(spark, root), root, check_sql(name))


def balances_of(spark, rows):
    """Made-up balances from (account, day of 2023, amount); each row comes twice."""
    days = [(i, day and dt.date(2023, 1, 1) + dt.timedelta(day - 1), amount and Decimal(amount)) for i, day, amount in rows]
    return spark.createDataFrame(days * 2, "account_id long, on_date date, balance_out_rub decimal(28,3)").repartition(3)


def test_spells_end_on_the_next_day_that_is_not_below_zero(spark):
    """-0.004 rounds to 0, a day's largest balance counts, and rows without date or amount don't."""
    rows = [(1, 1, "-5"), (1, 3, "-9"), (1, 4, "-9"), (1, 6, "-0.004"), (1, 7, "-0.005"), (1, 8, None), (1, None, "7")]
    rows += [(2, 1, "-5"), (2, 1, "5"), (3, 2, "-1"), (3, 5, "1"), (3, 9, "-2")]
    found = {(r.id, r.first_day.day, r.ended_on and r.ended_on.day, r.days, r.lowest, r.lowest_on.day)
             for r in daily_balances.overdraft_spells(balances_of(spark, rows)).collect()}
    assert found == {
        (1, 1, 6, 5, Decimal(-9), 3),
        (1, 7, None, None, Decimal("-0.01"), 7),
        (3, 2, 5, 3, Decimal(-1), 2),
        (3, 9, None, None, Decimal(-2), 9),
    }
    assert daily_balances.overdraft_spells(balances_of(spark, [(1, None, None)])).count() == 0


def test_stable_funds_carry_over_the_years(spark):
    """Two accounts of one ledger; the total of 2022 lasts into 2023 and 2024 has no dated day."""
    accounts = spark.createDataFrame([(1, "A"), (2, "A"), (3, None)], "id long, ledger_account string")
    balances = balances_of(spark, [(1, -30, "10"), (2, 40, "-4"), (1, 50, "12"), (2, 60, "0"), (3, 1, "99"), (9, 1, "99")])
    found = daily_balances.ledger_stable_funds(accounts, balances, 2022, 2024).orderBy("year").collect()
    start = dt.date(2023, 1, 1)
    day = {n: start + dt.timedelta(n - 1) for n in (-30, 40, 60)}
    assert [tuple(row) for row in found] == [
        (2022, "A", 10, day[-30], 10, day[-30]),
        (2023, "A", 6, day[40], 12, day[60]),
        (2024, "A", 12, dt.date(2024, 1, 1), 12, dt.date(2024, 1, 1)),
    ]
    later = daily_balances.ledger_stable_funds(accounts, balances, 2024, 2024).collect()
    assert [tuple(row) for row in later] == [tuple(found[-1])]


def test_average_rounds_halves_away_from_zero(spark):
    rows = [(1, dt.date(2022, 5, 1), Decimal("-0.01")), (1, dt.date(2023, 1, 2), Decimal("0")), (2, None, Decimal(5))]
    balances = spark.createDataFrame(rows, "account_id long, on_date date, balance_out_rub decimal(28,3)")
    average = daily_balances.average_daily_balance(balances, dt.date(2023, 1, 1), dt.date(2023, 1, 2))
    assert [tuple(row) for row in average.collect()] == [(1, 2, Decimal("-0.01"))]
