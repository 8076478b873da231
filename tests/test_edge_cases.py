"""Hand-made rows that pin down the report's and readers' exact semantics."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal as D

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from kopek.jobs.file_packing import run_file_packing
from kopek.jobs.tag_frequency import run_tag_frequency
from kopek.plans import bank
from kopek.sources import files
from kopek.sources.delimited import parse_contract_lines
from kopek.sources.files import read_whole_files, decode_whole_files

# Made-up bank rows: two customers named Ada, an account without a customer,
# one with a NULL ledger, tied and undated balances, a half-kopeck value.
CUSTOMERS = [(1, "Ada"), (2, "Bo"), (3, "Cy"), (4, "Ada"), (5, "Di")]
ACCOUNTS = [
    (10, 1, "A10", "L1"),
    (11, 2, "A11", "L1"),
    (12, 3, "A12", "L2"),
    (13, 3, "A13", None),
    (14, 4, "A14", "L3"),
    (15, 99, "A15", "L1"),
    (16, 2, "A16", "L1"),
]
BALANCES = [
    (10, "2021-01-01", "1"),
    (10, "2021-02-01", "100.005"),
    (11, "2021-02-01", "20"),
    (11, "2021-02-01", "30"),
    (12, "2021-01-01", "4"),
    (12, "2021-02-01", None),
    (13, "2021-01-01", "5"),
    (14, None, "7"),
    (14, "2021-03-01", "9"),
    (15, "2021-01-01", "1000"),
]
CONTRACTS = ["Ada;01.01.1980;;;;C1", "Ada;01.01.1980;;;;C2", "Cy;;;;;C3", "Zed;;;;;C9"]

EXPECTED_REPORT = [
    ("Ada", "C1", "A10", "L1", 10, D("100.01"), D("230.02")),
    ("Ada", "C2", "A10", "L1", 10, D("100.01"), D("230.02")),
    ("Ada", "C1", "A14", "L3", 14, D("7.00"), D("14.00")),
    ("Ada", "C2", "A14", "L3", 14, D("7.00"), D("14.00")),
    ("Bo", None, "A11", "L1", 11, D("30.00"), D("230.02")),
    ("Bo", None, "A16", "L1", 16, None, D("230.02")),
    ("Cy", "C3", "A12", "L2", 12, None, None),
]


@pytest.fixture()
def tables(spark):
    balances = spark.createDataFrame(BALANCES, "account_id long, on_date string, v string").select(
        "account_id",
        F.to_date("on_date").alias("on_date"),
        F.col("v").cast("decimal(28,3)").alias("balance_out_rub"),
        F.lit(dt.datetime(2021, 6, 1)).cast("timestamp").alias("loaded_at"),
    )
    lines = spark.createDataFrame(
        [("c.csv", i + 1, line) for i, line in enumerate(CONTRACTS)],
        "file_name string, line_no int, line string",
    )
    return bank.BankTables(
        customers=spark.createDataFrame(CUSTOMERS, "id long, name string"),
        accounts=spark.createDataFrame(
            ACCOUNTS, "id long, customer_id long, account_number string, ledger_account string"
        ),
        balances=balances,
        contract_lines=lines,
    )


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple("" if v is None else str(v) for v in r))


def test_report_rows(tables):
    got = [tuple(r) for r in bank.balance_report(tables).collect()]
    assert _sorted(got) == _sorted(EXPECTED_REPORT)


def test_report_of_repeated_and_missing_keys(spark):
    # Made-up rows: a customer and an account loaded twice, missing ids and names, an empty name.
    report = bank.balance_report(
        bank.BankTables(
            customers=spark.createDataFrame(
                [(1, "Ann"), (1, "Ann"), (2, None), (None, "Bo"), (3, "")], "id long, name string"
            ),
            accounts=spark.createDataFrame(
                [
                    (10, 1, "a", "L1"),
                    (10, 1, "a", "L1"),
                    (None, 1, "b", "L1"),
                    (11, 2, "c", "L1"),
                    (12, None, "d", "L1"),
                    (13, 3, "e", "L2"),
                    (14, 3, "f", None),
                ],
                "id long, customer_id long, account_number string, ledger_account string",
            ),
            balances=spark.createDataFrame(
                [(i, dt.date(2021, 1, 1), D(v)) for i, v in [(10, 5), (None, 6), (11, 7), (12, 8), (13, 1), (14, 9)]],
                "account_id long, on_date date, balance_out_rub decimal(28,3)",
            ),
            parsed_contracts=spark.createDataFrame(
                [("Ann", "C1"), ("Ann", None), (None, "C2"), ("", "C3")], "name string, CN string"
            ),
        )
    )
    expected = [("Ann", cn, "a", "L1", 10, D("5.00"), D("47.00")) for cn in ("C1", None)] * 4
    expected += [("Ann", cn, "b", "L1", None, None, D("47.00")) for cn in ("C1", None)] * 2
    expected += [(None, None, "c", "L1", 11, D("7.00"), D("47.00")), ("", "C3", "e", "L2", 13, D("1.00"), D("1.00"))]
    assert _sorted([tuple(r) for r in report.collect()]) == _sorted(expected)


def test_report_count_once(tables):
    totals = {r.ledger: r.sum_balance for r in bank.balance_report(tables, count_once=True).collect()}
    assert totals == {"L1": D("130.01"), "L3": D("7.00"), "L2": None}


def test_latest_balance_rules(tables):
    got = {r.id: r.act_balance for r in bank.latest_balance(tables).collect()}
    assert got == {10: D("100.01"), 11: D("30.00"), 12: None, 13: D("5.00"), 14: D("7.00"), 15: D("1000.00")}


def test_money_rounding_and_overflow(spark):
    values = ["1.005", "-1.005", "2.004", "9999999999999999999999999.999", None]
    df = spark.createDataFrame([(v,) for v in values], "v string").select(
        F.col("v").cast("decimal(28,3)").alias("balance_out_rub")
    )
    from kopek.functions.money import to_money

    got = [r[0] for r in df.select(to_money("balance_out_rub")).collect()]
    assert got == [D("1.01"), D("-1.01"), D("2.00"), None, None]


# Made-up CSV lines covering each permissive-parsing rule.
CSV_CASES = [
    ("ok;05.03.2020;;;;;;;1.5", ("ok", dt.date(2020, 3, 5), 1.5)),
    ("bad;2020-03-05;;;;;;;2", ("bad", None, 2.0)),
    ("feb;31.02.2020;;;;;;;3", ("feb", None, 3.0)),
    ("shortdate;5.3.2020;;;;;;;4", ("shortdate", None, 4.0)),
    ("comma;05.03.2020;;;;;;;1,5", ("comma", dt.date(2020, 3, 5), None)),
    ("short", ("short", None, None)),
    ("long;05.03.2020;;;;;;;6;x;y;z", ("long", dt.date(2020, 3, 5), 6.0)),
    (";;", (None, None, None)),
]


def test_contract_csv_rules(spark):
    lines = spark.createDataFrame(
        [("f", i + 1, line) for i, (line, _) in enumerate(CSV_CASES)] + [("f", 99, "  \t")],
        "file_name string, line_no int, line string",
    )
    got = {
        r.line_no: (r.name, r.birth_date, r.col9)
        for r in parse_contract_lines(lines).collect()
    }
    assert got == {i + 1: want for i, (_, want) in enumerate(CSV_CASES)}


def test_quoted_contract_field(spark):
    lines = spark.createDataFrame(
        [("f", 1, 'N;;;;;CN;;;;"a;b \\"q\\""')], "file_name string, line_no int, line string"
    )
    row = parse_contract_lines(lines).first()
    assert (row.CN, row.col10) == ("CN", 'a;b "q"')


def _write(path: str, data: bytes) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


@pytest.fixture()
def drop(scratch_dir):
    # Made-up drop folder: CRLF text, an empty file, awkward names, invalid
    # UTF-8, a byte-order mark, a directory named like a .txt file, hidden
    # and unmatched files.
    root = os.path.join(scratch_dir, "in=dir")
    files = {
        "a.txt": b"l1\r\nl2\n",
        "empty.txt": b"",
        "s p+q%.txt": b"sp",
        "bad.txt": b"\xff\xfeA",
        "bom.txt": b"\xef\xbb\xbfB",
        "sub.txt/c.log": b"c",
        "_h.txt": b"h",
        ".d.txt": b"d",
        "z.log": b"z",
        "deep/e.txt": b"e",
        "up.TXT": b"u",
    }
    for name, data in files.items():
        _write(os.path.join(root, name), data)
    return root


def test_whole_files_by_mask(spark, drop):
    rows = decode_whole_files(read_whole_files(spark, drop, "*.txt")).collect()
    got = {r.filename.rsplit("in=dir/", 1)[1]: r.content for r in rows}
    assert got == {
        "a.txt": "l1\r\nl2\n",
        "empty.txt": "",
        "s p+q%.txt": "sp",
        "bad.txt": "��A",
        "bom.txt": "﻿B",
        "sub.txt/c.log": "c",
    }
    nonempty = read_whole_files(spark, drop, "*.txt", keep_empty=False).collect()
    assert len(nonempty) == 5
    with pytest.raises(FileNotFoundError):
        read_whole_files(spark, drop, "*.csv")


def test_packing_job_writes_one_snappy_file(spark, drop, scratch_dir):
    out = os.path.join(scratch_dir, "packed")
    run_file_packing(spark, input_path=drop, mask="*.txt", output_path=out)
    parts = glob.glob(os.path.join(out, "part-*.parquet"))
    assert len(parts) == 1
    meta = pq.ParquetFile(parts[0]).metadata
    assert meta.row_group(0).column(0).compression == "SNAPPY"
    table = pq.read_table(parts[0])
    assert table.column_names == ["filename", "content"]
    assert table.num_rows == 6
    assert all(name.startswith("file:") for name in table.column("filename").to_pylist())


def test_tag_job_appends_one_file_per_run(spark, scratch_dir):
    # Made-up page: an even indent keeps a tag, an odd one hides it.
    page = os.path.join(scratch_dir, "www", "site=a", "p.html")
    _write(page, b'<ul>\n  <li>\n <b>\n<a x="1,2">\n')
    out = os.path.join(scratch_dir, "tags")
    for _ in range(2):
        run_tag_frequency(spark, input_path=os.path.join(scratch_dir, "www"), output_path=out)
    parts = sorted(glob.glob(os.path.join(out, "part-*.csv")))
    assert len(parts) == 2
    for part in parts:
        lines = open(part, encoding="utf-8").read().splitlines()
        assert lines[0] == "Tag,Count"
        assert sorted(lines[1:]) == sorted(['<ul>,1', '<li>,1', '"<a x=\\"1,2\\">",1'])


def test_tag_job_markup_mode(spark, scratch_dir):
    # Made-up page where the line tokenizer misses tags that markup mode finds.
    _write(os.path.join(scratch_dir, "www", "p.html"), b"<p><b>x</b></p>\n <i>\n<>\n")
    from kopek.jobs.tag_frequency import count_tags_in_folder

    got = {r.Tag: r.Count for r in count_tags_in_folder(spark, os.path.join(scratch_dir, "www"), mode="markup").collect()}
    assert got == {"<p>": 1, "<b>": 1, "</b>": 1, "</p>": 1, "<i>": 1}
    line = {r.Tag: r.Count for r in count_tags_in_folder(spark, os.path.join(scratch_dir, "www")).collect()}
    assert line == {"<p><b>x</b></p>": 1, "<>": 1}


def test_packing_rerun_gives_the_same_table(spark, drop, scratch_dir):
    out = os.path.join(scratch_dir, "packed")
    tables = []
    for _ in range(2):
        run_file_packing(spark, input_path=drop, mask="*.txt", output_path=out)
        tables.append(sorted(tuple(r) for r in spark.read.parquet(out).collect()))
    assert tables[0] == tables[1] and len(tables[0]) == 6
    with pytest.raises(ValueError):
        run_file_packing(spark, input_path=drop, mask=None, output_path=out)


def test_mask_with_only_empty_files(spark, drop):
    from kopek.sources.files import read_whole_files

    rows = read_whole_files(spark, drop, "empty.*").collect()
    assert [(r.length, bytes(r.body)) for r in rows] == [(0, b"")]
    with pytest.raises(FileNotFoundError):
        read_whole_files(spark, drop, "empty.*", keep_empty=False)


def test_empty_files_are_listed_by_tasks(spark, drop, monkeypatch):
    _write(os.path.join(drop, "sub.txt", "e é%.log"), b"")
    _write(os.path.join(drop, "sub.txt", "_hidden.log"), b"")
    _write(os.path.join(drop, "deep", "unselected"), b"")

    def empty():
        return {(r.filename, r.modified_at) for r in files.empty_files(spark, drop, "*.txt").collect()}

    in_tasks = empty()
    assert {name.rsplit("in=dir/", 1)[1] for name, _ in in_tasks} == {"empty.txt", "sub.txt/e é%.log"}
    # Where tasks can't open the location, the driver's listing finds the same.
    monkeypatch.setattr(files, "tasks_can_open", lambda _: False)
    assert empty() == in_tasks
    assert files.empty_files(spark, drop + "-missing").count() == 0
