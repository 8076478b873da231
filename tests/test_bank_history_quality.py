"""History and data-quality queries against DuckDB, plus the quantile bound."""

from __future__ import annotations

import math

import duckdb
import pytest

from kopek.plans import bank_history, bank_quality
from tests.conftest import table_root
from tests.oracle import check_sql

QUERIES = {
    "balance_dedup": bank_history.balance_dedup_at,
    "latest_balance_ties": bank_history.latest_balance_ties_at,
    "late_balance_rows": bank_history.late_balance_rows_at,
    "ledger_totals_month_end": bank_history.ledger_totals_month_end_at,
    "ledger_balance_drift": bank_history.ledger_balance_drift_at,
    "late_rows_report_impact": bank_history.late_rows_report_impact_at,
    "namesake_customers": bank_quality.namesake_customers_at,
    "unmatched_contracts": bank_quality.unmatched_contracts_at,
    "duplicate_contract_lines": bank_quality.duplicate_contract_lines_at,
    "accounts_without_customer": bank_quality.accounts_without_customer_at,
    "accounts_without_ledger": bank_quality.accounts_without_ledger_at,
    "accounts_without_balance": bank_quality.accounts_without_balance_at,
    "contract_fanout": bank_quality.contract_fanout_at,
    "contract_line_validation": bank_quality.contract_line_validation_at,
    "contract_name_near_matches": bank_quality.contract_name_near_matches_at,
}


# Every non-NULL customer name is unique in the two smaller table sets, so
# namesakes are checked on the larger one.
CASES = [
    (n, s)
    for n in sorted(QUERIES)
    for s in ("sf0.01", "odd")
    if n not in ("namesake_customers", "contract_name_near_matches")
]
CASES.append(("namesake_customers", "sf0.1"))
CASES.append(("contract_name_near_matches", "sf0.1"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_balance_quantiles_within_rank_bound(spark, scale):
    root = table_root(scale)
    got = {r.ledger: r for r in bank_history.approx_balance_quantiles_at(spark, root).collect()}
    latest = check_sql("latest_balance")
    con = duckdb.connect()
    for table in ("bank_accounts", "balance_history"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    rows = con.execute(
        f"WITH l AS ({latest}) SELECT a.ledger_account, list(CAST(l.act_balance AS DOUBLE) ORDER BY l.act_balance) "
        "FROM bank_accounts a JOIN l ON l.id = a.id "
        "WHERE a.ledger_account IS NOT NULL AND l.act_balance IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert set(got) == {r[0] for r in rows}
    for ledger, values in rows:
        n = len(values)
        assert got[ledger].n == n
        for q, p in ((0.5, got[ledger].p50), (0.9, got[ledger].p90)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == p]
            assert positions, (ledger, p)
            assert min(abs(i - target) for i in positions) <= 0.01 * n + 1e-9


def _fold(name: str) -> str:
    import re

    table = str.maketrans("ABCEHKMOPTXYaceopxy", "АВСЕНКМОРТХУасеорху")
    key = name.translate(table).lower().replace("\u0438\u0306", "\u0439").replace("ё", "е")
    return re.sub(r"\s+", " ", key).strip()


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_contract_name_near_matches_by_brute_force(spark, scale):
    import pyarrow.parquet as pq

    root = table_root(scale)
    customers = pq.read_table(f"{root}/bank_customers.parquet").to_pylist()
    exact = {c["name"] for c in customers if c["name"] is not None}
    by_key: dict[str, list] = {}
    for c in customers:
        if c["name"] is not None:
            by_key.setdefault(_fold(c["name"]), []).append(c)
    contracts = bank_quality.BankTables.from_parquet(spark, root).contracts.select(
        "file_name", "line_no", "name", "CN"
    ).collect()
    want = sorted(
        (k.file_name, k.line_no, k.name, k.CN, c["id"], c["name"])
        for k in contracts
        if k.name is not None and k.name not in exact
        for c in by_key.get(_fold(k.name), [])
    )
    got = sorted(tuple(r) for r in bank_quality.contract_name_near_matches_at(spark, root).collect())
    assert got == want
    assert len(got) > 0
