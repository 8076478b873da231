"""Inputs that must not be lost or stop a job: hidden parent folders, old files, very long lines."""

from __future__ import annotations

import os

import pytest

from kopek.jobs.tag_frequency import count_tags_in_folder
from kopek.operators.snapshots import LatestBalanceStore
from kopek.functions.parsing import contract_field_count
from kopek.sources.delimited import parse_contract_lines
from kopek.streaming.tag_counts import current_tag_counts, start_tag_counts_stream

PAGE = "<p>\n<b>\n"


def write(path: str, text: str, modified: int | None = None) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as file:
        file.write(text)
    if modified is not None:
        os.utime(path, (modified, modified))


@pytest.mark.parametrize("parent", ["pages", ".cache/pages", "_in/pages"])
@pytest.mark.parametrize("splittable", [False, True])
def test_hidden_names_count_only_below_the_input_folder(spark, scratch_dir, parent, splittable):
    folder = f"{scratch_dir}/{parent}"
    write(f"{folder}/site=a/one.html", PAGE)
    write(f"{folder}/_hidden/two.html", PAGE)
    write(f"{folder}/.three.html", PAGE)
    counts = count_tags_in_folder(spark, folder, splittable=splittable)
    assert dict(counts.collect()) == {"<p>": 1, "<b>": 1}


def test_stream_reads_files_older_than_the_newest_one(spark, scratch_dir):
    folder, table, checkpoint = (f"{scratch_dir}/{name}" for name in (".in", "table", "checkpoint"))
    for name, modified in (("new", 1_700_000_000), ("old", 1_600_000_000)):
        write(f"{folder}/{name}.html", PAGE, modified)
        start_tag_counts_stream(spark, folder, table, checkpoint).awaitTermination()
    assert dict(current_tag_counts(spark, table).collect()) == {"<p>": 2, "<b>": 2}


def test_very_long_contract_lines(spark):
    comment = "a;" * 500_000
    lines = [
        ("f", 1, f'Name;01.02.2000;1;2;3;CN1;01.02.2020;;5;"{comment}"'),
        ("f", 2, "Name;01.02.2000;1;2;3;CN2;01.02.2020;;5;last" + ";" * 30_000),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    rows = {row.CN: row.col10 for row in parse_contract_lines(df).collect()}
    assert rows == {"CN1": comment, "CN2": "last"}
    assert [row[0] for row in df.orderBy("line_no").select(contract_field_count(df.line)).collect()] == [10, 30_010]


def test_a_second_snapshot_replaces_merged_rows(spark, scratch_dir):
    def load(amount):
        return spark.sql(f"SELECT 1L account_id, DATE'2021-01-01' on_date, {amount}.000BD balance_out_rub")

    store = LatestBalanceStore(spark, f"{scratch_dir}/store")
    for write_version, amount in ((store.write_snapshot, 5), (store.merge, 9), (store.write_snapshot, 7)):
        write_version(load(amount))
    assert [float(row.act_balance) for row in store.current().collect()] == [7.0]
