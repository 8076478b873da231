"""Find passages that documents share with benchmark items, with DataFrame operations alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kopek.llm.id_maps import split_by_ids
from kopek.llm.spans import match_spans
from kopek.operators.storage import checkpointed
from kopek.sources.tables import read_table

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PLACES = 1 << 30  # more than the words of the longest string
BROADCAST_ROWS = 200_000  # short rows; about 10 MB


def words(text: Column) -> Column:
    """The runs of digits, lower-cased ASCII letters and non-ASCII characters of a text; none if it is null."""
    parts = F.split(F.translate(text, UPPER, UPPER.lower()), SEPARATORS)
    return F.coalesce(F.array_remove(parts, ""), F.array().cast("array<string>"))


def _if_small(df: DataFrame, rows: int) -> DataFrame:
    """``df`` to be broadcast if it has few enough ``rows``."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def _neighbours(values: str, distance: int, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element combined with the one ``distance`` places on; the last ones, which have none, are left out."""
    size = F.greatest(F.size(values) - distance, F.lit(0))
    return F.zip_with(F.slice(values, F.lit(1), size), F.slice(values, F.lit(1 + distance), size), combine)


def winnowed(texts: DataFrame, window: int, *keys: str) -> DataFrame:
    """Fingerprints that two texts must share if they share ``window`` consecutive words.

    Of every window, the smallest hash of some neighbouring words is kept with
    its place (the leftmost on a tie), once for all windows that agree on it.
    Equal windows choose equal hashes at the same distance from their start.

    ``texts`` has the column ``words`` beside ``keys``.  Columns: ``keys``, ``print``,
    ``place`` and, on one row of each text alone, ``n_words``.  A text without a full
    window has that one row, without a fingerprint.
    """
    rows = texts.select(*keys, F.transform("words", lambda word: F.xxhash64(word)).alias("v"))
    rows = rows.select(*keys, F.size("v").alias("size"), "v")

    def step(rows: DataFrame, distance: int, combine: Callable[[Column, Column], Column]) -> DataFrame:
        return rows.select(*keys, "size", _neighbours("v", distance, combine).alias("v"))

    def joined(size: int) -> Callable[[Column, Column], Column]:
        return lambda a, b: a.bitwiseXOR(F.shiftleft(b, 7 * size))

    # Hashes of 1, 2, 4... neighbouring words, up to half a window, with their place in the last bits.
    size = 1
    while 4 * size <= window:
        rows = step(rows, size, joined(size))
        size *= 2
    placed = F.transform("v", lambda value, i: value.bitwiseAND(F.lit(-PLACES)).bitwiseOR(i.cast("long")))
    rows = rows.select(*keys, "size", placed.alias("v"))
    # The smallest of 1, 2, 4... neighbours, and of a whole window from two overlapping runs.
    grams, run = window - size + 1, 1
    while run < grams:
        distance = min(run, grams - run)
        rows = step(rows, distance, lambda a, b: F.least(a, b))
        run += distance
    rows = rows.select(*keys, "size", F.posexplode_outer(F.array_distinct("v")).alias("at", "smallest"))
    return rows.select(
        *keys,
        F.col("smallest").bitwiseAND(F.lit(-PLACES)).alias("print"),
        F.col("smallest").bitwiseAND(F.lit(PLACES - 1)).cast("int").alias("place"),
        F.when(F.coalesce("at", F.lit(0)) == 0, F.col("size")).alias("n_words"),
    )


def _short_matches(texts: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Documents that hold all words of an item shorter than a window: ``doc``, ``item`` and ``shift``."""
    short = items.where((F.size("words") > 0) & (F.size("words") < window))
    matches = None
    for (size,) in short.select(F.size("words")).distinct().collect():  # fewer sizes than a window has words
        whole = short.where(F.size("words") == size).select("item", F.xxhash64("words").alias("print"))
        starts = F.slice("words", 1, F.size("words") - size + 1)
        grams = F.transform(starts, lambda _, i: F.xxhash64(F.slice("words", i + 1, size)))
        grams = texts.where(F.size("words") >= size).select("doc", F.posexplode(grams).alias("shift", "print"))
        found = grams.join(_if_small(whole, whole.count()), "print").select("doc", "item", "shift")
        matches = found if matches is None else matches.union(found)
    return matches


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """How much of each document occurs in benchmark items.

    A document word is hit if it lies in ``window`` consecutive words that also
    occur in an item, or in all words of a shorter item.  Winnowed fingerprints of
    both sides are joined to find where a document and an item may line up; there
    the words themselves are compared, as far as the match extends.

    Columns: ``id_col``, ``n_words``, ``n_hit``, ``items`` (sorted ids, as strings, of the
    items found) and ``passages`` (structs of first word, end and item).

    Null and blank texts have no words and are never hit; neither are items
    without words.  Items without an id are searched but not listed.  Rows that
    repeat an id, or have none, are taken together as one document.  Either table may be
    empty.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc"), words(F.col(text_col)).alias("words"))
    items = checkpointed(
        benchmark.select(
            F.monotonically_increasing_id().alias("item"),
            F.col(item_id_col).cast("string").alias("item_id"),
            words(F.col(item_text_col)).alias("words"),
        )
    )
    prints = checkpointed(winnowed(items, window, "item").where(F.col("print").isNotNull()))
    prints = _if_small(prints.select("print", "item", F.col("place").alias("item_place")), prints.count())
    found = (
        winnowed(texts, window, "doc")
        .join(prints, "print", "left")
        .where(F.col("item").isNotNull() | F.col("n_words").isNotNull())
        .select("doc", "n_words", "item", (F.col("place") - F.col("item_place")).alias("shift"))
    )
    short = _short_matches(texts, items, window)
    if short is not None:
        found = found.union(short.select("doc", F.lit(None).cast("int"), "item", "shift"))
    pair = F.when(F.col("item").isNotNull(), F.struct("item", "shift"))
    found = checkpointed(found.groupBy("doc").agg(F.max("n_words").alias("n_words"), F.collect_set(pair).alias("pairs")))

    suspects = found.where(F.size("pairs") > 0).select(F.col("doc").alias("suspect"), "pairs")
    near, _ = split_by_ids(texts, "doc", suspects.select("suspect"))
    pairs = (
        near.join(suspects, F.col("doc").eqNullSafe(F.col("suspect")))
        .select("doc", "words", F.explode("pairs").alias("pair"))
        .select("doc", "words", "pair.*")
        .join(items.select("item", "item_id", F.col("words").alias("item_words")), "item")
    )
    passages = pairs.select("doc", "item_id", F.explode(_equal_runs(window)).alias("run")).select(
        "doc", F.struct(F.col("run.start").alias("start"), F.col("run.end").alias("end"), "item_id").alias("passage")
    )
    passages = passages.groupBy(F.col("doc").alias("hit")).agg(F.array_sort(F.collect_set("passage")).alias("passages"))
    none = F.array().cast(passages.schema["passages"].dataType)
    return (
        found.join(passages, F.col("doc").eqNullSafe(F.col("hit")), "left")
        .withColumn("passages", F.coalesce("passages", none))
        .select(
            F.col("doc").alias(id_col),
            F.col("n_words").cast("long").alias("n_words"),
            _covered("passages").alias("n_hit"),
            F.array_sort(F.array_compact(F.array_distinct("passages.item_id"))).alias("items"),
            "passages",
        )
    )


def _equal_runs(window: int) -> Column:
    """Where ``words`` equals ``item_words``, moved by ``shift``, for at least a window or a whole short item."""
    start = F.greatest("shift", F.lit(0))
    item_start = F.greatest(-F.col("shift"), F.lit(0))
    length = F.least(F.size("words") - start, F.size("item_words") - item_start)
    length = F.greatest(length, F.lit(0))
    equal = F.zip_with(
        F.slice("words", start + 1, length),
        F.slice("item_words", item_start + 1, length),
        lambda a, b: F.when(a == b, "1").otherwise("0"),
    )
    signs = F.array_join(equal, "")
    whole = F.array(F.struct(F.lit(0).alias("start"), length.alias("end"), signs.alias("value")))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    short = F.when(signs == F.repeat(F.lit("1"), F.size("item_words")), whole).otherwise(none)
    runs = F.when(F.size("item_words") < window, short).otherwise(match_spans(signs, f"1{{{window},}}"))
    return F.transform(runs, lambda run: F.struct((run["start"] + start).alias("start"), (run["end"] + start).alias("end")))


def _covered(passages: str) -> Column:
    """The number of words in any of the passages, which are sorted by their start."""

    def add(state: Column, passage: Column) -> Column:
        new = F.greatest(passage["end"] - F.greatest(passage["start"], state["end"]), F.lit(0))
        return F.struct(F.greatest(state["end"], passage["end"]).alias("end"), (state["n"] + new).alias("n"))

    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(passages, start, add, lambda state: state["n"])


def without_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without those that share a passage with a benchmark item.

    ``options`` go to :func:`contamination`.  Rows without an id stay.
    """
    hit = checkpointed(contamination(docs, benchmark, id_col=id_col, **options).where("n_hit > 0").select(id_col))
    suspects, clean = split_by_ids(docs, id_col, hit)
    return clean.union(suspects.join(hit, id_col, "left_anti").select(docs.columns))


def contaminated_documents_at(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that occur in benchmark items, and those items."""
    found = contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
