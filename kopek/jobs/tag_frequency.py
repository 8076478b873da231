"""The tag frequency job.

Reads every HTML file under the input folder, cuts each line with the
project's tokenizer, counts the tag-shaped tokens and appends the counts as
CSV with a ``Tag,Count`` header.  Every run adds one new file to the output
folder and never merges with earlier runs.  The count is an aggregate with
a map-side combine; only the (small) result is gathered into one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kopek.jobs._args import require
from kopek.plans.tags import html_lines, tag_counts, tag_counts_markup, tag_filter, tag_tokens
from kopek.sinks import append_csv, preview
from kopek.functions.text import decode_utf8
from kopek.sources.files import qualified_folder, read_html_files
from kopek.sources.lines import read_lines, read_numbered_lines


def html_lines_in_folder(
    spark: SparkSession, input_path: str, *, splittable: bool = False, numbered: bool = True
) -> DataFrame:
    """``(path, line_no, line)`` of the HTML files under ``input_path``.

    By default each page is read whole and cut into lines in its own row,
    which needs no shuffle.  ``splittable=True`` reads through Spark's text
    source instead, so a very large file is split over many tasks; lines are
    then numbered with a small per-block table, a byte-order mark is dropped
    from each file's first line, and invalid UTF-8 is replaced per line.
    ``numbered=False`` leaves ``line_no`` NULL there and reads the files once.
    """
    if not splittable:
        files = read_html_files(spark, input_path).select(F.col("filename").alias("path"), "body")
        return html_lines(files, qualified_folder(spark, input_path))
    if not numbered:
        lines = read_lines(spark, input_path, path_glob="*.html")
        text = decode_utf8(F.col("line").cast("binary"))
        return lines.select("path", F.lit(None).cast("long").alias("line_no"), text.alias("line"))
    lines = read_numbered_lines(spark, input_path, path_glob="*.html")
    text = decode_utf8(F.col("line").cast("binary"))
    first = F.col("line_no") == 1
    return lines.select(
        "path",
        "line_no",
        F.when(first, F.regexp_replace(text, r"\A\x{FEFF}", "")).otherwise(text).alias("line"),
    )


def count_tags_in_folder(
    spark: SparkSession, input_path: str, *, mode: str = "line", splittable: bool = False
) -> DataFrame:
    """``(Tag, Count)`` over the HTML files under ``input_path``.

    ``mode="line"`` uses the whitespace-run tokenizer; ``mode="markup"``
    counts every ``<...>`` tag instead.  ``splittable`` is passed to
    :func:`html_lines_in_folder`.
    """
    lines = html_lines_in_folder(spark, input_path, splittable=splittable, numbered=False)
    if mode == "line":
        return tag_counts(tag_filter(tag_tokens(lines)))
    if mode == "markup":
        return tag_counts_markup(lines)
    raise ValueError(f"unknown mode {mode!r}; use 'line' or 'markup'")


def run_tag_frequency(
    spark: SparkSession,
    *,
    input_path: str | None,
    output_path: str | None,
    mode: str = "line",
    num_files: int = 1,
    splittable: bool = False,
    preview_rows: int = 0,
) -> None:
    """Count tags under ``input_path`` and append the counts to ``output_path``.

    With ``preview_rows`` that many counts and the schema are printed; this
    counts a second time.
    """
    require(input_path=input_path, output_path=output_path)
    counts = count_tags_in_folder(spark, input_path, mode=mode, splittable=splittable)
    append_csv(counts, output_path, num_files=num_files)
    if preview_rows:
        preview(counts, preview_rows)
