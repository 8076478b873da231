"""A stored latest-balance table maintained by merging new loads.

The store keeps, per account, the winning unrounded row ``(on_date,
balance_out_rub)``.  A merge unions the stored rows with the newly loaded
ones and takes the winner per account again (a partial aggregate, like the
full computation), so a stored row is replaced only when a new row wins and
repeating a merge changes nothing.  Every merge writes a new numbered
version next to the previous one instead of overwriting the folder it reads.

A merge reads only the new loads from the history, plus the stored table,
which has one row per account; that table is rewritten each time, so merges
cost in proportion to the number of accounts, not the length of the history.
A version counts only once its write has committed (``_SUCCESS``), so a
merge that failed halfway is ignored and simply redone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kopek.functions.money import to_money
from kopek.operators.latest import latest_value_order, top_per_key
from kopek.sources.files import finished_folders


class LatestBalanceStore:
    """Versioned Parquet table of latest balances at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[int]:
        return finished_folders(self.spark, self.path, "version")

    def superseded(self, keep: int = 2) -> list[str]:
        """Folders of all versions but the last ``keep``, which a clean-up of the storage may delete."""
        if keep < 1:
            raise ValueError("at least the current version must be kept")
        return [f"{self.path}/version={version}" for version in self.versions()[:-keep]]

    def _write(self, rows: DataFrame, version: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/version={version}")

    def stored(self) -> DataFrame:
        """The latest version's rows: ``account_id, on_date, balance_out_rub``."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"no snapshot written at {self.path}")
        return self.spark.read.parquet(f"{self.path}/version={versions[-1]}")

    @staticmethod
    def winners(rows: DataFrame) -> DataFrame:
        return top_per_key(
            rows.select("account_id", "on_date", "balance_out_rub"),
            ["account_id"],
            latest_value_order("on_date", "balance_out_rub"),
            ["on_date", "balance_out_rub"],
        )

    def write_snapshot(self, balances: DataFrame) -> int:
        """Write a new version from balance rows alone; returns its number."""
        version = max(self.versions(), default=-1) + 1
        self._write(self.winners(balances), version)
        return version

    def merge(self, new_rows: DataFrame) -> int:
        """Merge newly loaded balance rows into a new version; returns its number."""
        version = self.versions()[-1] + 1
        merged = self.winners(self.stored().unionByName(
            new_rows.select("account_id", "on_date", "balance_out_rub")
        ))
        self._write(merged, version)
        return version

    def current(self) -> DataFrame:
        """``id, act_balance`` of the latest version, rounded to kopecks."""
        return self.stored().select(
            F.col("account_id").alias("id"), to_money("balance_out_rub").alias("act_balance")
        )
