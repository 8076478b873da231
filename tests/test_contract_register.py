"""Contract histories and holders against SQL, plain Python and made-up exports."""

from __future__ import annotations

import datetime as dt

import pytest

from kopek.operators.components import connected_components
from kopek.plans import contract_register
from kopek.sources.delimited import parse_contract_lines
from kopek.sources.tables import read_table
from tests.conftest import table_root
from tests.oracle import assert_same_rows, check_sql

EXPORT = "file_name string, exported_on date, line_no int, line string"
DAYS = [dt.date(2024, month, 1) for month in (1, 2, 3, 4)]


def exports_of(spark, rows):
    """Made-up export lines from (day, file, line number, name, inn, passport, CN)."""
    lines = [(f, DAYS[day], no, f"{name};;{inn};{passport};;{cn};;;;") for day, f, no, name, inn, passport, cn in rows]
    return spark.createDataFrame(lines, EXPORT).repartition(3)


def test_a_contract_that_returns_gets_a_new_period(spark):
    """One contract is missing once, one changes its name and back, one is listed twice in an export."""
    rows = [(day, "a", 1, "Я", "1", "", "gone") for day in (0, 2, 3)]
    rows += [(day, "a", 2, name, "1", "", "renamed") for day, name in enumerate("АББА")]
    rows += [(0, "a", 9, "old", "", "", "twice"), (0, "b", 3, "new", "", "", "twice"), (1, "b", 3, "new", "", "", "twice")]
    rows += [(0, "a", 4, "no number", "", "", "")]
    history = contract_register.contract_history(exports_of(spark, rows))
    found = {(r.CN, r.name, r.valid_from, r.valid_to) for r in history.collect()}
    assert found == {
        ("gone", "Я", DAYS[0], DAYS[1]),
        ("gone", "Я", DAYS[2], None),
        ("renamed", "А", DAYS[0], DAYS[1]),
        ("renamed", "Б", DAYS[1], DAYS[3]),
        ("renamed", "А", DAYS[3], None),
        ("twice", "new", DAYS[0], DAYS[2]),
    }


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_contract_flow(spark, tables, scratch_dir):
    root = table_root(tables)
    exports = read_table(spark, root, "contract_exports")
    for _ in range(2):  # the second run replaces the first
        contract_register.write_contract_flow(exports, scratch_dir + "/flow")
    flow = spark.read.parquet(scratch_dir + "/flow")
    assert assert_same_rows(flow, root, check_sql("contract_flow"))
    rows = flow.collect()
    assert all(r.opening + r.added + r.moved_in - r.moved_out - r.gone == r.closing for r in rows)


def test_flow_of_closed_moved_and_missing_contracts(spark):
    """Contracts move from a branch to none, close on the day of an export, and are missing once."""
    rows = [(0, "moves", "A", ""), (1, "moves", "", ""), (2, "moves", "", "")]
    rows += [(0, "closes", "A", ""), (1, "closes", "A", "01.02.2024"), (2, "closes", "A", "01.02.2024")]
    rows += [(0, "skips", "B", "02.03.2024"), (2, "skips", "B", "02.03.2024")]
    lines = [("f", DAYS[day], no, f"x;;;;{branch};{cn};;{closed};;") for no, (day, cn, branch, closed) in enumerate(rows)]
    flow = contract_register.contract_flow(spark.createDataFrame(lines, EXPORT).repartition(3))
    assert {(DAYS.index(row.exported_on), *row[1:]) for row in flow.collect()} == {
        (1, "A", 2, 0, 0, 1, 1, 0),
        (1, None, 0, 0, 1, 0, 0, 1),
        (1, "B", 1, 0, 0, 0, 1, 0),
        (2, None, 1, 0, 0, 0, 0, 1),
        (2, "B", 0, 1, 0, 0, 0, 1),
    }


def plain_holders(rows) -> set[tuple]:
    """Groups by merging sets, one row at a time."""
    group = {row.CN: {row.CN} for row in rows}
    first: dict = {}
    for row in rows:
        for key in (("inn", row.inn), ("passport", row.passport)):
            if key[1] is not None:
                other = group[first.setdefault(key, row.CN)]
                if other is not group[row.CN]:
                    other |= group[row.CN]
                    group.update(dict.fromkeys(other, other))
    return {(cn, min(members), len(members)) for cn, members in group.items()}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_contract_holders(spark, tables):
    root = table_root(tables)
    rows = parse_contract_lines(read_table(spark, root, "contract_exports")).where("CN IS NOT NULL").collect()
    found = [tuple(row) for row in contract_register.contract_holders_at(spark, root).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_holders(rows)


def test_chains_and_common_identifiers(spark):
    """200 contracts linked in a chain, by inn and passport in turn; 3000 that share one passport; one alone.

    A passport never links to an equal inn.
    """
    chain = [(0, "a", i, "x", f"i{i // 2}", f"p{(i + 1) // 2}", f"chain{i:03}") for i in range(200)]
    common = [(i % 4, "b", i, "x", "", "shared", f"many{i:04}") for i in range(3000)]
    alone = [(0, "c", 1, "x", "shared", "", "alone")]
    holders = contract_register.contract_holders(exports_of(spark, chain + common + alone))
    groups = {(row.holder, row.contracts) for row in holders.collect()}
    assert groups == {("chain000", 200), ("many0000", 3000), ("alone", 1)}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 500), (None, 3)], "a long, b long")
    assert {tuple(row) for row in connected_components(links).collect()} == {(i, 0) for i in range(201)} - {(0, 0)}
