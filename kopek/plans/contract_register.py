"""What successive full exports of the contract register tell about contracts and their holders.

An export lists the contracts known on its day, one line each, with the ten
fields of :mod:`kopek.sources.delimited` and the day in ``exported_on``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kopek.functions.parsing import CONTRACT_COLUMNS
from kopek.operators.components import connected_components, linked_by_shared_keys
from kopek.operators.latest import top_per_key
from kopek.operators.storage import checkpointed
from kopek.sinks import write_parquet
from kopek.sources.delimited import parse_contract_lines
from kopek.sources.tables import read_table

STATE = [name for name in CONTRACT_COLUMNS if name != "CN"]


def contract_states(exports: DataFrame) -> DataFrame:
    """The state of every contract in every export: ``exported_on``, ``CN`` and the nine other fields.

    A contract that an export lists more than once has the state of its last line there.
    """
    rows = parse_contract_lines(exports, "exported_on").where("CN IS NOT NULL")
    return top_per_key(rows, ["CN", "exported_on"], [F.col("file_name"), F.col("line_no")], STATE)


def _export_days(exports: DataFrame) -> DataFrame:
    """``exported_on``, its number ``_export`` from 1 and the ``_next`` day with an export.

    One short row per day with an export: a century of them is under a megabyte.
    """
    by_day = Window.orderBy("exported_on")
    days = exports.where("exported_on IS NOT NULL").select("exported_on").distinct()
    return days.select(
        "exported_on", F.row_number().over(by_day).alias("_export"), F.lead("exported_on").over(by_day).alias("_next")
    )


def contract_history(exports: DataFrame) -> DataFrame:
    """Every state of a contract and how long it held, one row per period.

    A period is a longest run of successive exports with the contract in one
    state.  It is valid from the first of them until the first export that shows
    another state or lacks the contract, or still (``valid_to`` null) if the
    newest export belongs to it.  A contract that comes back gets a new period, also in its old
    state, so the periods of a contract never overlap.
    """
    days = F.broadcast(_export_days(exports))
    states = contract_states(exports).join(days, "exported_on").withColumn("_state", F.struct(*STATE))

    by_export = Window.partitionBy("CN").orderBy("_export")
    goes_on = (F.lag("_export").over(by_export) == F.col("_export") - 1) & F.lag("_state").over(by_export).eqNullSafe(
        F.col("_state")
    )
    starts = states.withColumn("_start", F.when(goes_on, None).otherwise(F.col("exported_on")))
    periods = starts.withColumn("valid_from", F.last("_start", ignorenulls=True).over(by_export))
    ends = periods.groupBy("CN", "valid_from").agg(F.max(F.struct("_export", "_next", "_state")).alias("last"))
    return ends.select(
        "CN", *[F.col(f"last._state.{name}").alias(name) for name in STATE], "valid_from", F.col("last._next").alias("valid_to")
    )


def write_contract_history(exports: DataFrame, path: str, *, num_files: int = 1) -> None:
    """Write the history as a Parquet table, replacing what ``path`` held."""
    write_parquet(contract_history(exports), path, num_files=num_files)


def contract_flow(exports: DataFrame) -> DataFrame:
    """How the open contracts of each branch changed from one export to the next.

    A branch holds a contract if the export names the branch and no closing date
    up to its day.  One row per export but the oldest, and branch that holds a
    contract then or did in the export before: ``opening``, the contracts held before;
    ``added`` from no branch; ``moved_in`` from another branch; ``moved_out`` to
    another branch; ``gone``, held by no branch any more; and ``closing``, those held now.
    Contracts without a branch count as those of a null branch.
    """
    by_export = Window.partitionBy("CN").orderBy("_export")
    place = F.struct("_export", "branch")
    held = (
        contract_states(exports)
        .where("close_date IS NULL OR close_date > exported_on")
        .join(F.broadcast(_export_days(exports)), "exported_on")
        .withColumn("_before", F.lag(place).over(by_export))
        .withColumn("_after", F.lead(place).over(by_export))
    )

    def side(day: Column, is_before: bool, other: str, distance: int) -> Column:
        """The contract as its branch sees it on ``day``, with what is known of the export on the other side."""
        return F.struct(
            day.alias("exported_on"),
            "branch",
            F.lit(is_before).alias("before"),
            F.coalesce(F.col(f"{other}._export") == F.col("_export") + distance, F.lit(False)).alias("in_both"),
            F.col(f"{other}.branch").eqNullSafe(F.col("branch")).alias("same"),
        )

    now = side(F.when(F.col("_export") > 1, F.col("exported_on")), False, "_before", -1)
    then = side(F.col("_next"), True, "_after", 1)
    return (
        held.select(F.inline(F.array(now, then)))
        .where("exported_on IS NOT NULL")
        .groupBy("exported_on", "branch")
        .agg(
            F.expr("count_if(before)").alias("opening"),
            F.expr("count_if(NOT before AND NOT in_both)").alias("added"),
            F.expr("count_if(NOT before AND in_both AND NOT same)").alias("moved_in"),
            F.expr("count_if(before AND in_both AND NOT same)").alias("moved_out"),
            F.expr("count_if(before AND NOT in_both)").alias("gone"),
            F.expr("count_if(NOT before)").alias("closing"),
        )
    )


def write_contract_flow(exports: DataFrame, path: str, *, num_files: int = 1) -> None:
    """Write the flow sheet as a Parquet table, replacing what ``path`` held."""
    write_parquet(contract_flow(exports), path, num_files=num_files)


def contract_holders(exports: DataFrame) -> DataFrame:
    """Which contracts belong to the same person: ``CN``, ``holder`` and ``contracts``.

    Contracts that ever showed the same tax number or the same passport belong
    together, and so does what they reach through others.  Names play no part:
    namesakes stay apart, and a holder with a new surname and passport is known by the
    tax number.  ``holder`` is the smallest contract number of the group and
    ``contracts`` the number of its contracts.
    """
    seen = parse_contract_lines(exports).where("CN IS NOT NULL").select("CN", "inn", "passport").distinct()
    seen = checkpointed(seen)
    links = linked_by_shared_keys(seen, "CN", "inn").union(linked_by_shared_keys(seen, "CN", "passport"))
    roots = connected_components(links).withColumnRenamed("node", "CN")
    held = checkpointed(
        seen.select("CN").distinct().join(roots, "CN", "left").select("CN", F.coalesce("root", "CN").alias("holder"))
    )
    sizes = checkpointed(held.groupBy("holder").agg(F.count("*").alias("contracts")))
    return held.join(sizes, "holder").select("CN", "holder", "contracts")


def contract_holders_at(spark: SparkSession, root: str) -> DataFrame:
    return contract_holders(read_table(spark, root, "contract_exports"))
