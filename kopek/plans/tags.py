"""Tag frequency over HTML pages.

The tokenizer is line based and deliberately simple: a line is cut at the
delimiter ``\\s.*?\\s`` (a whitespace character, the shortest run of text up
to the next whitespace character, and that character) and a piece counts as
a tag when it starts with ``<`` and ends with ``>``.  So an even indent
vanishes while an odd one hides the tag after it, ``<b>x</b>`` is one token,
and case and attributes are part of the key.  ``markup`` mode instead counts
every ``<...>`` tag of a line.

Inputs are files as ``(path, body)`` rows: the ``web_files`` table, or
Spark's ``binaryFile`` reader over a folder.  Every step is a built-in
expression or an aggregate with a map-side combine; per-file checks use
array functions on the file's own row and need no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kopek.functions.text import (
    decode_utf8,
    is_tag_shaped,
    markup_tags,
    split_lines,
    tag_pieces,
)
from kopek.sinks import preview
from kopek.sources.files import below
from kopek.sources.tables import read_table

#: Rows shown by the console preview.
PREVIEW_ROWS = 20
#: Size of the top-tags report.
DEFAULT_TOP = 20
#: Share of all tag occurrences a tag must reach to be reported, after the
#: sketch's error is allowed for.
HEAVY_HITTER_SHARE = 0.0075
#: More tags than can reach that share.
HEAVY_HITTERS = 200
#: Tags that the sketch tracks at once.
HEAVY_HITTER_COUNTERS = 10_000


def html_files(files: DataFrame, folder: str = "") -> DataFrame:
    """Rows whose path ends in ``.html`` and has no hidden (``_``/``.``) segment below ``folder``.

    ``folder`` is the full location of the input folder if the paths are full
    ones; its own name and those above it may be hidden.
    """
    inside = below(folder, "path") if folder else F.col("path")
    return files.where(F.col("path").endswith(".html") & ~inside.rlike(r"(^|/)[_.]"))


def html_lines(files: DataFrame, folder: str = "") -> DataFrame:
    """``(path, line_no, line)`` for every line of every HTML file; ``folder`` as in :func:`html_files`."""
    text = split_lines(decode_utf8(F.col("body")))
    return html_files(files, folder).select("path", F.posexplode(text).alias("i", "line")).select(
        "path", (F.col("i") + 1).cast("long").alias("line_no"), "line"
    )


def tag_tokens(lines: DataFrame) -> DataFrame:
    """``(path, line_no, pos, piece)`` for the non-empty pieces of each line."""
    return lines.select(
        "path", "line_no", F.posexplode(tag_pieces(F.col("line"))).alias("i", "piece")
    ).select("path", "line_no", (F.col("i") + 1).cast("int").alias("pos"), "piece")


def tag_filter(tokens: DataFrame) -> DataFrame:
    """The tag-shaped pieces."""
    return tokens.where(is_tag_shaped(F.col("piece")))


def tag_counts(tags: DataFrame) -> DataFrame:
    """``(Tag, Count)``: occurrences of each exact tag text."""
    return tags.groupBy(F.col("piece").alias("Tag")).agg(F.count(F.lit(1)).alias("Count"))


def tag_counts_markup(lines: DataFrame) -> DataFrame:
    """``(Tag, Count)`` over every ``<...>`` tag of every line (markup mode)."""
    found = lines.select(F.explode(markup_tags(F.col("line"))).alias("Tag"))
    return found.groupBy("Tag").agg(F.count(F.lit(1)).alias("Count"))


def site_of(path: F.Column) -> F.Column:
    """The text after ``site=`` up to the next ``/``; NULL without such a segment."""
    return F.when(
        path.rlike(r"(^|/)site="), F.regexp_extract(path, r"(?:^|/)site=([^/]*)", 1)
    )


def tag_counts_by_site(tags: DataFrame) -> DataFrame:
    """``(site, Tag, Count)``; summing over sites gives the overall counts."""
    return tags.groupBy(site_of(F.col("path")).alias("site"), F.col("piece").alias("Tag")).agg(
        F.count(F.lit(1)).alias("Count")
    )


def top_tags(counts: DataFrame, k: int = DEFAULT_TOP) -> DataFrame:
    """The ``k`` most frequent tags, ties by tag text; ``rank`` is 1-based.

    ``orderBy(...).limit(k)`` runs as a per-task top-k merged once, so only
    ``k`` rows per task move.
    """
    order = [F.col("Count").desc(), F.col("Tag").asc()]
    top = counts.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("rank").cast("int"), "Tag", "Count")


def pages_without_tags(files: DataFrame) -> DataFrame:
    """HTML files none of whose lines yields a tag, with their line count."""
    lines = split_lines(decode_utf8(F.col("body")))
    has_tag = F.exists(lines, lambda line: F.exists(tag_pieces(line), is_tag_shaped))
    return html_files(files).where(~has_tag).select(
        "path", F.size(lines).cast("long").alias("lines")
    )


def approx_distinct_tags(tags: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of the number of distinct tags (``distinct_tags``)."""
    return tags.agg(F.approx_count_distinct("piece", rsd).cast("double").alias("distinct_tags"))


def approx_top_tags(tags: DataFrame) -> DataFrame:
    """Heavy-hitter tags with estimated counts, in one pass of bounded memory.

    A sketch of frequent items and the number of all occurrences come from the
    same aggregate.  Tags whose estimate reaches ``HEAVY_HITTER_SHARE`` of all
    occurrences are returned; fewer than ``HEAVY_HITTERS`` tags can.
    """
    frequent = F.expr(f"approx_top_k(piece, {HEAVY_HITTERS}, {HEAVY_HITTER_COUNTERS})")
    found = tags.agg(frequent.alias("frequent"), F.count("piece").alias("total"))
    return (
        found.select("total", F.inline("frequent").alias("Tag", "est_count"))
        .where(F.col("Tag").isNotNull() & (F.col("est_count") >= HEAVY_HITTER_SHARE * F.col("total")))
        .select("Tag", F.col("est_count").cast("double").alias("est_count"))
    )


# --------------------------------------------------------------------------
# Entry points over the ``web_files`` table in a folder


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "web_files").select("path", "body")


def _tags(spark: SparkSession, root: str) -> DataFrame:
    return tag_filter(tag_tokens(html_lines(_files(spark, root))))


def tag_tokens_at(spark: SparkSession, root: str) -> DataFrame:
    return tag_tokens(html_lines(_files(spark, root)))


def tag_filter_at(spark: SparkSession, root: str) -> DataFrame:
    return _tags(spark, root)


def tag_counts_at(spark: SparkSession, root: str) -> DataFrame:
    return tag_counts(_tags(spark, root))


def tag_counts_markup_at(spark: SparkSession, root: str) -> DataFrame:
    return tag_counts_markup(html_lines(_files(spark, root)))


def tag_counts_by_site_at(spark: SparkSession, root: str) -> DataFrame:
    return tag_counts_by_site(_tags(spark, root))


def top_tags_at(spark: SparkSession, root: str) -> DataFrame:
    return top_tags(tag_counts(_tags(spark, root)))


def tag_counts_preview_at(spark: SparkSession, root: str) -> DataFrame:
    return preview(tag_counts(_tags(spark, root)))


def pages_without_tags_at(spark: SparkSession, root: str) -> DataFrame:
    return pages_without_tags(_files(spark, root))


def approx_distinct_tags_at(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_tags(_tags(spark, root))


def approx_top_tags_at(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_tags(_tags(spark, root))
