"""The word index job.

Reads the table that the file packing job wrote and lists which files hold a
word and how often, so that a file can be found by its words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kopek.jobs._args import require
from kopek.jobs.file_packing import read_packed
from kopek.operators.spread import spread
from kopek.sinks import preview, write_parquet

# Letters and combining marks of any script.
WORD = r"[\p{L}\p{M}]+"


def word_index(packed: DataFrame) -> DataFrame:
    """``word``, ``filename`` and ``count`` for every word of the packed files and file that holds it.

    A word is a longest run of letters and combining marks in lower case; any
    other character separates words.  Nothing else is changed, so ``е`` and ``ё``
    differ, and so do composed and decomposed letters.  The files are dealt over
    many tasks first, since a packed table may be a single file.
    """
    words = spread(packed, "filename").select("filename", F.explode(F.regexp_extract_all("content", F.lit(WORD), F.lit(0))).alias("word"))
    return words.groupBy(F.lower("word").alias("word"), "filename").agg(F.count("*").alias("count"))


def run_word_index(
    spark: SparkSession,
    *,
    packed_path: str | None,
    output_path: str | None,
    num_files: int = 1,
    preview_rows: int = 0,
) -> None:
    """Write the index of the packed table at ``packed_path`` as Parquet, replacing ``output_path``.

    The rows are sorted by word, so a reader that looks for one skips most of the table.
    With ``preview_rows`` that many written rows and the schema are printed.
    """
    require(packed_path=packed_path, output_path=output_path)
    write_parquet(word_index(read_packed(spark, packed_path)), output_path, num_files=num_files, order=["word", "filename"])
    if preview_rows:
        preview(spark.read.parquet(output_path), preview_rows)
