"""SQL kept as stored text files inside the package (``kopek/sql``).

A stored query names its inputs as ``{placeholders}``; each is bound to a
DataFrame through ``spark.sql``'s parameter substitution, so no global view
is registered and the query is planned by Catalyst like any other.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession


def load_sql(name: str) -> str:
    """The text of the stored query ``<name>.sql``."""
    return resources.files("kopek.sql").joinpath(f"{name}.sql").read_text(encoding="utf-8")


def run_sql_file(spark: SparkSession, name: str, **inputs: DataFrame) -> DataFrame:
    """Run the stored query ``name`` with its placeholders bound to ``inputs``."""
    return spark.sql(load_sql(name), **inputs)
