"""Balance report queries against DuckDB over the test tables."""

from __future__ import annotations

import pytest

from kopek.plans import bank
from tests.conftest import table_root
from tests.oracle import assert_same_rows, check_sql

QUERIES = {
    "customer_accounts": bank.customer_accounts_at,
    "latest_balance": bank.latest_balance_at,
    "latest_balance_as_of": bank.latest_balance_as_of_at,
    "balance_money_cast": bank.balance_money_cast_at,
    "contracts_csv_scan": bank.contracts_csv_scan_at,
    "contracts_by_name": bank.contracts_by_name_at,
    "accounts_with_latest_balance": bank.accounts_with_latest_balance_at,
    "ledger_total_window": bank.ledger_total_window_at,
    "ledger_totals": bank.ledger_totals_at,
    "ledger_totals_count_once": bank.ledger_totals_count_once_at,
    "balance_report": bank.balance_report_at,
    "balance_report_as_of": bank.balance_report_as_of_at,
    "balance_report_count_once": bank.balance_report_count_once_at,
    "customer_latest_totals": bank.customer_latest_totals_at,
    "report_totals_by_branch": bank.report_totals_by_branch_at,
}


@pytest.mark.parametrize("name", ["customer_accounts_sql", "latest_balance_sql"])
def test_stored_sql_queries(spark, name):
    root = table_root("sf0.01")
    df = getattr(bank, f"{name}_at")(spark, root)
    assert_same_rows(df, root, check_sql(name))
    rows = df.collect()
    key = "name" if name.startswith("customer") else "id"
    values = [r[key] for r in rows if r[key] is not None]
    assert values == sorted(values)
