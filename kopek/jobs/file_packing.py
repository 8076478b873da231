"""The file packing job.

Turns the files a glob mask selects in the input folder into one
Snappy-compressed Parquet table with one row per file: ``filename`` (the full
location with its scheme) and ``content`` (the text, invalid UTF-8 replaced
by U+FFFD).  Zero-byte files are kept as empty text.  The output folder is
replaced, so a rerun gives the same table.  This is a small-file tool: each
file becomes one row and must fit in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kopek.jobs._args import require
from kopek.sinks import preview, write_parquet
from kopek.sources.files import decode_whole_files, read_whole_files


def packed_files(
    spark: SparkSession, input_path: str, mask: str = "*.txt", *, keep_empty: bool = True
) -> DataFrame:
    """``(filename, content)`` for the files ``mask`` selects in ``input_path``."""
    files = decode_whole_files(read_whole_files(spark, input_path, mask, keep_empty=keep_empty))
    return files.select("filename", "content")


def run_file_packing(
    spark: SparkSession,
    *,
    input_path: str | None,
    mask: str | None,
    output_path: str | None,
    num_files: int = 1,
    keep_empty: bool = True,
    preview_rows: int = 0,
) -> None:
    """Pack the selected files into Parquet at ``output_path``.

    With ``preview_rows`` that many written rows and the schema are printed.
    """
    require(input_path=input_path, mask=mask, output_path=output_path)
    write_parquet(packed_files(spark, input_path, mask, keep_empty=keep_empty), output_path,
                  num_files=num_files)
    if preview_rows:
        preview(read_packed(spark, output_path), preview_rows)


def read_packed(spark: SparkSession, output_path: str) -> DataFrame:
    """Read a packed table back."""
    return spark.read.parquet(output_path).select("filename", F.col("content"))
