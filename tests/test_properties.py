"""Property tests: core operators against brute force on generated rows."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kopek.plans.bank import latest_balance_unrounded
from kopek.plans.tags import tag_filter, tag_tokens

SETTINGS = settings(
    max_examples=25, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck)
)

dates = st.one_of(st.none(), st.dates(min_value=dt.date(2019, 1, 1), max_value=dt.date(2019, 1, 5)))
amounts = st.one_of(st.none(), st.integers(-5, 5).map(lambda i: Decimal(i) / 2))
balance_rows = st.lists(st.tuples(st.integers(1, 6), dates, amounts), min_size=1, max_size=40)


def _winner(rows):
    """The latest row by brute force: undated first, then later date, then larger value."""
    def rank(row):
        _, day, value = row
        return (day is None, day or dt.date.min, value is not None, value or Decimal(0))

    best = {}
    for row in rows:
        if row[0] not in best or rank(row) > rank(best[row[0]]):
            best[row[0]] = row
    return {k: r[2] for k, r in best.items()}


@SETTINGS
@given(balance_rows)
def test_latest_balance_matches_brute_force(spark, rows):
    df = spark.createDataFrame(
        rows, "account_id long, on_date date, balance_out_rub decimal(28,3)"
    )
    got = {r.id: r.act_balance for r in latest_balance_unrounded(df).collect()}
    want = _winner(rows)
    assert got.keys() == want.keys()
    for key, value in want.items():
        assert (got[key] is None and value is None) or got[key] == value


# ASCII text, where Java's and Python's \s and '.' agree (no line separators).
line_text = st.text(alphabet=st.sampled_from(list("<>/ab \tx=\"1")), max_size=30)


@SETTINGS
@given(st.lists(line_text, min_size=1, max_size=20))
def test_tokenizer_matches_regex_split(spark, lines):
    df = spark.createDataFrame(
        [("p.html", i + 1, line) for i, line in enumerate(lines)],
        "path string, line_no long, line string",
    )
    got = sorted((r.line_no, r.pos, r.piece) for r in tag_filter(tag_tokens(df)).collect())
    want = []
    for i, line in enumerate(lines):
        pieces = [p for p in re.split(r"\s.*?\s", line) if p]
        want += [
            (i + 1, pos + 1, p)
            for pos, p in enumerate(pieces)
            if len(p) >= 2 and p.startswith("<") and p.endswith(">")
        ]
    assert got == sorted(want)


field_text = st.text(alphabet=st.sampled_from(list("аб c;\"\\x")), max_size=6)


def _render(field: str) -> str:
    """Write a field as an export would: quoted, with escapes, when it needs it."""
    if any(ch in field for ch in ';"\\') or field.startswith(" "):
        return '"' + field.replace("\\", "\\\\").replace('"', '\\"') + '"'
    return field


@SETTINGS
@given(st.lists(st.lists(field_text, min_size=1, max_size=12), min_size=1, max_size=15))
def test_contract_fields_round_trip(spark, rows):
    from pyspark.sql import functions as F

    from kopek.functions.parsing import CONTRACT_COLUMNS, contract_field_count
    from kopek.sources.delimited import split_contract_fields

    lines = [";".join(_render(f) for f in fields) for fields in rows]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    parsed = df.select(
        "i", contract_field_count(F.col("line")).alias("n"), split_contract_fields(F.col("line")).alias("f")
    ).collect()
    for row in parsed:
        fields = rows[row.i]
        if lines[row.i].strip(" ") == "":
            continue
        assert row.n == len(fields)
        for k, name in enumerate(CONTRACT_COLUMNS):
            want = fields[k] if k < len(fields) and fields[k] != "" else None
            assert row.f[name] == want, (lines[row.i], name)
