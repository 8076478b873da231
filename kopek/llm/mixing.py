"""Mix the sources of a corpus to target weights, with column expressions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kopek.operators.storage import stored
from kopek.sources.tables import read_table

SPACE = r"\x20\x09-\x0D"
ADDED = ("source_size", "target", "repeats", "extra", "taken")


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")


def _fill_level(sources: DataFrame, share: float, max_epochs: float) -> float:
    """The size per unit of weight at which all capped targets together make ``share`` of all sizes.

    Sources that reach their cap are held there and the others share what is
    left by weight, until no further source is above its cap.
    """
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level, unheld = 0.0, None
    while True:
        below = F.col("weight") * F.lit(level) < cap
        held, weight, n = sources.agg(
            F.sum(F.when(~below, cap)), F.sum(F.when(below, F.col("weight"))), F.count_if(below)
        ).first()
        if n == unheld or not weight:
            return level
        level, unheld = (share * total - (held or 0)) / weight, n


def mix_sources(
    docs: DataFrame,
    weight: Column,
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    size_col: str = "size",
) -> DataFrame:
    """``docs`` with how much of each document a mix of the sources takes.

    The mix holds ``share`` times the size of all documents.  ``weight`` gives each
    source's part of it, as an expression over the columns ``source``, ``place``
    (its place from 0 by code point, null last) and ``source_size``.  No source
    is taken more than ``max_epochs`` times; what it can't give is shared by the
    others in proportion to their weights.

    Added columns: ``source_size``; ``target``, the size wanted from the source;
    ``repeats``, how often the document is taken whole; ``extra``, the size taken
    of it once more; and ``taken``, their sum.  Documents are chosen for the last,
    incomplete repetition in the order of a hash of ``seed`` and id until the target is
    met, so only one document of a source is cut, and reruns agree.
    :func:`mixed_texts` gives the texts of the mix.

    Null sizes count as 0, and the null source is one like any other.  Repeated
    rows count one by one.  An empty table gives no rows.  Columns named like the
    added ones are replaced.
    """
    docs = docs.drop(*ADDED)
    # The first 12 bits of the hash deal each source into parts small enough to be sorted.
    place = F.xxhash64(F.lit(seed), F.col(id_col))
    rows = docs.select(
        F.struct("*").alias("doc"),
        F.col(source_col).alias("source"),
        F.coalesce(F.col(size_col), F.lit(0)).cast("long").alias("size"),
        place.alias("place"),
        F.shiftrightunsigned(place, 52).cast("int").alias("part"),
    )
    parts = stored(rows.groupBy("source", "part").agg(F.sum("size").alias("part_size")), "mix-parts")
    by_name = Window.orderBy(F.asc_nulls_last("source"))  # one short row per source
    sources = (
        parts.groupBy("source")
        .agg(F.sum("part_size").alias("source_size"))
        .withColumn("place", F.row_number().over(by_name) - 1)
        .select("source", "source_size", weight.cast("double").alias("weight"))
    )
    sources = stored(sources, "mix-sources")
    level = _fill_level(sources, share, max_epochs)

    target = F.least(F.col("weight") * F.lit(level), F.col("source_size") * F.lit(float(max_epochs)))
    targets = sources.select(F.col("source").alias("of"), "source_size", target.alias("target")).withColumn(
        "repeats", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    )
    # The part in which the last repetition ends, and what it still takes there.
    before = F.sum("part_size").over(Window.partitionBy("source").orderBy("part")) - F.col("part_size")
    room = F.round("target").cast("long") - F.col("repeats") * F.col("source_size") - before
    ends = (
        parts.join(targets, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("room", room)
        .groupBy("of", "source_size", "target", "repeats")
        .agg(F.max(F.when(F.col("room") > 0, F.struct("part", "room"))).alias("end"))
        .select("of", "source_size", "target", "repeats", F.coalesce("end.part", F.lit(-1)).alias("end"), "end.room")
    )
    planned = rows.join(stored(ends, "mix-targets"), F.col("source").eqNullSafe(F.col("of")))

    in_order = Window.partitionBy("source").orderBy("place", F.col(f"doc.`{id_col}`"), "size")
    earlier = F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    last = planned.where("part = end").withColumn(
        "extra", F.greatest(F.least(F.col("size"), F.col("room") - earlier), F.lit(0))
    )
    others = planned.where("part <> end").withColumn("extra", F.when(F.col("part") < F.col("end"), F.col("size")).otherwise(0))
    taken = F.col("repeats") * F.col("size") + F.col("extra")
    return others.unionByName(last).select(
        "doc.*", "source_size", "target", F.col("repeats").cast("int").alias("repeats"), "extra", taken.alias("taken")
    )


def mixed_texts(mixed: DataFrame, text_col: str = "text") -> DataFrame:
    """One row for each time that a document of :func:`mix_sources`, sized in words, is in the mix.

    A document that is taken in part keeps its first ``extra`` words, with the white space between them.
    """
    words = F.regexp_extract_all(F.col(text_col), F.lit(f"[{SPACE}]*[^{SPACE}]+"), F.lit(0))
    cut = F.array_join(F.slice(words, F.lit(1), F.col("extra").cast("int")), "")
    part = F.when(F.col("extra") > 0, F.array(cut)).otherwise(F.array().cast("array<string>"))
    texts = F.concat(F.array_repeat(F.col(text_col), F.col("repeats")), part)
    kept = [F.col(f"`{name}`") for name in mixed.columns if name not in (text_col, *ADDED)]
    return mixed.select(*kept, F.explode(texts).alias(text_col))


def document_mix_at(spark: SparkSession, root: str) -> DataFrame:
    """The words taken of every document when the sources weigh 3, 1, 2 in turn."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    weight = F.get(F.array(F.lit(3), F.lit(1), F.lit(2)), F.col("place") % 3)
    return mix_sources(stored(docs, "mix-sizes"), weight).drop("source")
