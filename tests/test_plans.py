"""Physical plans keep the work in the JVM, pruned, pushed down and combined map-side."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re
from decimal import Decimal

import pytest

from kopek.operators.latest import latest_dated_order, latest_value_order, top_per_key
from kopek.plans import bank, bank_history, tags
from tests.conftest import table_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF")


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def read_schemas(text: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<.*>)", text)


def test_report_stays_in_the_jvm_and_prunes_columns(spark):
    text = plan_text(bank.balance_report_at(spark, table_root("sf0.01")))
    assert not any(node in text for node in PYTHON_NODES)
    schemas = read_schemas(text)
    assert "struct<line:string>" in schemas
    assert not any("loaded_at" in s for s in schemas)


def test_latest_balance_combines_before_the_shuffle(spark):
    text = plan_text(bank.latest_balance_at(spark, table_root("sf0.01")))
    tree = text.split("\n\n")[0].splitlines()
    nodes = [line.strip(" :+-") for line in tree]
    exchange = next(i for i, n in enumerate(nodes) if n.startswith("Exchange"))
    assert any("Aggregate" in n for n in nodes[:exchange])
    assert any("Aggregate" in n for n in nodes[exchange + 1 :])
    assert "partial_max" in text
    assert not any(n.startswith("Window") for n in nodes)


@pytest.mark.parametrize("order", [latest_value_order, latest_dated_order])
def test_ranked_columns_are_shuffled_once(spark, order):
    rows = spark.createDataFrame(
        [
            (1, dt.date(2021, 1, 2), Decimal("5"), "a"),
            (1, dt.date(2021, 1, 2), Decimal("7"), "b"),
            (1, dt.date(2021, 1, 2), None, "c"),
            (1, dt.date(2021, 1, 1), Decimal("9"), "d"),
            (2, dt.date(2021, 1, 1), None, None),
            (None, dt.date(2021, 1, 1), Decimal("1"), "e"),
        ]
        * 2,
        "id long, on_date date, value decimal(28,3), note string",
    )
    top = top_per_key(rows, ["id"], order("on_date", "value"), ["value", "note", "on_date"])
    packed = re.search(r"partial_max\((.*)\)", plan_text(top)).group(1)
    assert len(re.findall(r"\bvalue#", packed)) == 1
    assert {tuple(row) for row in top.collect()} == {
        (1, Decimal("7"), "b", dt.date(2021, 1, 2)),
        (2, None, None, dt.date(2021, 1, 1)),
        (None, Decimal("1"), "e", dt.date(2021, 1, 1)),
    }
    assert top.count() == 3


def test_as_of_filter_reaches_the_scan(spark):
    text = plan_text(bank.latest_balance_as_of_at(spark, table_root("sf0.01")))
    pushed = re.findall(r"PushedFilters: \[(.*)\]", text)
    assert any("LessThanOrEqual(on_date" in p for p in pushed)


def test_tag_counts_stay_in_the_jvm(spark):
    text = plan_text(tags.tag_counts_at(spark, table_root("sf0.01")))
    assert not any(node in text for node in PYTHON_NODES)
    assert "partial_count" in text


def test_month_end_history_has_no_cartesian_product(spark):
    text = plan_text(bank_history.ledger_totals_month_end_at(spark, table_root("sf0.01")))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


@pytest.fixture()
def report_exchanges(spark):
    """Key and columns of every hash exchange of the report when no table is small enough to be broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(bank.balance_report_at(spark, table_root("sf0.01")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    found = re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\((\w+)", text)
    return [(key, set(re.findall(r"(\w+)#", columns))) for columns, key in found]


def test_report_accounts_meet_names_last(report_exchanges):
    """No account is shuffled by name before the fan-out, nor with a name by account."""
    by_account = set().union(*[columns for key, columns in report_exchanges if key == "id"])
    by_name = set().union(*[columns for key, columns in report_exchanges if key == "name"])
    assert "ledger" in by_account and "name" not in by_account
    assert "name" in by_name and "ledger" not in by_name


def test_fan_out_shuffles_names_once_and_no_totals(report_exchanges):
    fan_out = [columns for _, columns in report_exchanges if {"name", "account_number"} <= columns]
    assert fan_out == [{"name", "account_number", "ledger", "id", "act_balance", "_slot"}]


def test_report_reads_its_inputs_at_most_twice(spark):
    report = bank.balance_report_at(spark, table_root("sf0.01"))
    next(report.toLocalIterator())
    executed = report._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    for table, times in {"bank_customers": 2, "bank_accounts": 2, "contract_lines": 2, "balance_history": 1}.items():
        assert 1 <= len(re.findall(f"FileScan parquet.*{table}", executed)) <= times


@pytest.mark.parametrize("fan_out", ["contracts_by_name", "fanned_out_rows"])
def test_hot_name_is_split_across_tasks(spark, fan_out):
    """A name holding most contracts is split by adaptive execution."""
    from pyspark.sql import functions as F

    from kopek.plans.bank import BankTables

    # Made-up bank: one organisation name carries almost all contract rows.
    customers = spark.range(0, 2000).select(
        F.col("id"), F.when(F.col("id") < 3, "Org").otherwise(F.format_string("P%d", "id")).alias("name")
    )
    accounts = spark.range(0, 4000).select(
        F.col("id"), (F.col("id") % 2000).alias("customer_id"),
        F.format_string("A%d", "id").alias("account_number"), F.lit("40817").alias("ledger_account"),
    )
    lines = spark.range(0, 60000).select(
        F.lit("f").alias("file_name"), F.col("id").cast("int").alias("line_no"),
        F.when(F.col("id") % 50 == 0, F.format_string("P%d;;;;;C%d", F.col("id") % 2000, "id"))
        .otherwise(F.format_string("Org;;;;;C%d", "id")).alias("line"),
    )
    balances = spark.range(0, 4000).select(
        F.col("id").alias("account_id"), F.lit("2021-01-01").cast("date").alias("on_date"),
        F.lit(1).cast("decimal(28,3)").alias("balance_out_rub"),
    )
    t = BankTables(customers=customers, accounts=accounts, balances=balances, contract_lines=lines)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        df = getattr(bank, fan_out)(t)
        rows = df.count()
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    # 6 Org accounts x 58800 Org contracts, plus the other accounts' rows.
    assert rows > 6 * 58000
    assert "skew=true" in plan or "isSkewJoin=true" in plan


def test_tag_job_plan_stays_in_the_jvm(spark, scratch_dir):
    import os

    from kopek.jobs.tag_frequency import count_tags_in_folder

    # Made-up page so the job has a file to plan over.
    os.makedirs(os.path.join(scratch_dir, "www"))
    with open(os.path.join(scratch_dir, "www", "p.html"), "wb") as fh:
        fh.write(b"<ul>\n")
    for splittable in (False, True):
        text = plan_text(count_tags_in_folder(spark, os.path.join(scratch_dir, "www"), splittable=splittable))
        assert not any(node in text for node in PYTHON_NODES)
        assert "partial_count" in text


def test_ledger_totals_are_broadcast_to_the_accounts(spark):
    # Joined by ledger, most accounts of a large bank would meet in one task.
    tables = bank.BankTables(
        customers=spark.createDataFrame([(1, "Ann")], "id long, name string"),
        accounts=spark.createDataFrame(
            [(1, 1, "a", "40817"), (2, 1, "b", "40817")],
            "id long, customer_id long, account_number string, ledger_account string",
        ),
        balances=spark.createDataFrame(
            [(1, dt.date(2021, 1, 1), Decimal("2")), (2, dt.date(2021, 1, 1), Decimal("3"))],
            "account_id long, on_date date, balance_out_rub decimal(28,3)",
        ),
        parsed_contracts=spark.createDataFrame([("Ann", "C1")], "name string, CN string"),
    )
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        report = bank.balance_report(tables)
        plan = plan_text(report, "simple")
        rows = report.select("id", "sum_balance").collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    joins = [line for line in plan.splitlines() if "Join" in line and "ledger" in line.partition("Join")[2]]
    assert joins and all("BroadcastHashJoin" in line for line in joins)
    assert sorted(tuple(row) for row in rows) == [(1, Decimal("5.00")), (2, Decimal("5.00"))]
