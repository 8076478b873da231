"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from importlib import resources

import duckdb

TABLES = [
    "bank_customers",
    "bank_accounts",
    "balance_history",
    "contract_lines",
    "contract_exports",
    "web_files",
]


def check_sql(name: str, package: str = "kopek.plans") -> str:
    """The DuckDB check SQL stored beside a query's code."""
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def normalize(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.10g}")
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value.to_integral_value() else value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def as_multiset(rows) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in rows)


def assert_same_rows(df, root: str, sql: str) -> int:
    """Assert the DataFrame equals the SQL result as a multiset; return row count."""
    names, expected = duckdb_rows(root, sql)
    assert [n.lower() for n in df.columns] == [n.lower() for n in names], (df.columns, names)
    got = as_multiset(tuple(r) for r in df.collect())
    want = as_multiset(expected)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(f"rows differ; missing {missing}; unexpected {extra}")
    return sum(want.values())
