"""Contract export files: ``;``-separated lines with ten positional fields.

The files are read as numbered text lines and every line is parsed with
Spark's CSV parser (``from_csv``) against the fixed ten-column schema, so a
line keeps its file name and line number and a bad field never drops its
row.  The same parser serves lines that already sit in a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kopek.functions.parsing import (
    CONTRACT_COLUMNS,
    first_ten_fields,
    is_blank_line,
    parse_day_first_date,
    parse_plain_number,
)
from kopek.sources.lines import read_lines, read_numbered_lines

#: Options of the contract exports: ';' separator, no header, '"' quotes
#: with '\' escaping inside them.
CONTRACT_CSV_OPTIONS = {"sep": ";", "quote": '"', "escape": "\\", "mode": "PERMISSIVE"}

_RAW_SCHEMA = ", ".join(f"`{name}` string" for name in CONTRACT_COLUMNS)
_DATES = ("birth_date", "open_date", "close_date")


def split_contract_fields(line: F.Column) -> F.Column:
    """The ten fields of a line as a struct of strings (empty field: NULL)."""
    return F.from_csv(first_ten_fields(line), F.lit(_RAW_SCHEMA), CONTRACT_CSV_OPTIONS)


def parse_contract_lines(lines: DataFrame, *kept: str) -> DataFrame:
    """Typed contract rows from ``(file_name, line_no, line)`` rows.

    Blank lines are skipped.  Dates must be real ``dd.MM.yyyy`` dates and
    ``col9`` a plain number; anything else in those fields becomes NULL.
    Further columns of ``lines`` named in ``kept`` follow the line number.
    """
    raw = lines.where(~is_blank_line(F.col("line"))).select(
        "file_name", "line_no", *kept, split_contract_fields(F.col("line")).alias("f")
    )
    typed = []
    for name in CONTRACT_COLUMNS:
        field = F.col(f"f.{name}")
        if name in _DATES:
            field = parse_day_first_date(field)
        elif name == "col9":
            field = parse_plain_number(field)
        typed.append(field.alias(name))
    return raw.select("file_name", "line_no", *kept, *typed)


def read_contract_files(
    spark: SparkSession, path: str | list[str], *, line_numbers: bool = True
) -> DataFrame:
    """Read contract export files (a folder, glob or list) as typed rows.

    Numbering lines costs a small aggregate and a join; a caller that needs
    only the fields (the report) passes ``line_numbers=False`` and gets a
    single scan with ``line_no`` NULL.
    """
    if line_numbers:
        lines = read_numbered_lines(spark, path).select(
            F.col("path").alias("file_name"), F.col("line_no").cast("int").alias("line_no"), "line"
        )
    else:
        lines = read_lines(spark, path).select(
            F.col("path").alias("file_name"), F.lit(None).cast("int").alias("line_no"), "line"
        )
    return parse_contract_lines(lines)
