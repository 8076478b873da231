"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kopek.operators.components import connected_components
from kopek.operators.storage import checkpointed
from kopek.sources.tables import read_table

LOWER_CASE = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
BITS = 64
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int, seed: int) -> int:
    """The SimHash of one UTF-8 text.

    ASCII letters are lower-cased and words are runs without ASCII white space.
    Bit i is set if it is set in more than half of the XXH64 hashes of all
    shingles.  A text shorter than a shingle is one shingle; no words give 0.
    """
    words = text.translate(LOWER_CASE).split()
    if not words:
        return 0
    joined = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    size = min(shingle_words, len(words))
    starts = np.append(0, spaces + 1)[: len(words) - size + 1]
    ends = np.append(spaces, len(joined))[size - 1 :]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        part = slice(at, at + SHINGLES_AT_ONCE)
        hashes = [digest(joined[i:j], seed) for i, j in zip(starts[part].tolist(), ends[part].tolist())]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def simhash_fingerprints(
    docs: DataFrame, shingle_words: int = 4, seed: int = 42, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Id and 64-bit fingerprint (as a signed long) of every whole text; a null text has no words."""
    schema = T.StructType(
        [T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("fingerprint", T.LongType())]
    )

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (text.as_buffer() for text in batch.column(1).cast(pa.binary()))
            values = [0 if t is None else fingerprint(t.to_pybytes(), shingle_words, seed) for t in texts]
            values = pa.array(np.array(values, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), values], schema.names)

    return docs.select(id_col, text_col).mapInArrow(hashed, schema)


def _block_masks(max_distance: int, blocks: int) -> list[int]:
    """One mask for each choice of ``blocks - max_distance`` blocks of the fingerprint."""
    cuts = [BITS * i // blocks for i in range(blocks + 1)]
    block = [((1 << (end - start)) - 1) << start for start, end in zip(cuts, cuts[1:])]
    return [sum(chosen) for chosen in combinations(block, blocks - max_distance)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _long_array(values: list[int]) -> str:
    return f"from_json('{[_signed(v) for v in values]}', 'array<bigint>')"


def _groups_within(prints: np.ndarray, max_distance: int) -> np.ndarray:
    """For each fingerprint the first one it reaches over links among them."""
    first = np.arange(len(prints))
    left = first.copy()
    while len(left):
        start, left = left[0], left[1:]
        reached = np.array([start])
        while len(reached) and len(left):
            near = np.zeros(len(left), bool)
            for value in prints[reached]:
                near |= np.bitwise_count(prints[left] ^ value) <= max_distance
            reached, left = left[near], left[~near]
            first[reached] = start
    return first


def _links_in_blocks(members: DataFrame, max_distance: int) -> DataFrame:
    """Verified links that connect what is linked inside each block; at most one per member."""

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 2), np.int64)
        for batch in batches:
            rows = np.column_stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
            held = np.concatenate([held, rows])
            complete = np.searchsorted(held[:, 0], held[-1, 0]) if len(held) else 0
            yield linked(held[:complete])
            held = held[complete:]
        yield linked(held)

    def linked(rows: np.ndarray) -> pa.RecordBatch:
        a, b = [], []
        cuts = np.flatnonzero(np.diff(rows[:, 0])) + 1
        for prints in np.split(rows[:, 1], cuts):
            first = _groups_within(prints.view(np.uint64), max_distance)
            other = first != np.arange(len(prints))
            a.append(prints[other])
            b.append(prints[first[other]])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in (a, b)], ["a", "b"])

    ordered = members.repartition("block").sortWithinPartitions("block", "fingerprint")
    return ordered.select("block", "fingerprint").mapInArrow(verified, "a long, b long")


def _links_by_midpoint(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links that connect everything within ``max_distance``, in linear time for any crowd.

    Two fingerprints are that close exactly if some value lies within half the
    distance (rounded up) of one and half (rounded down) of the other.  All that
    meet in such a value are linked to the smallest of its inner ones.
    """
    near, far = max_distance // 2, (max_distance + 1) // 2
    changes = [sum(1 << bit for bit in bits) for n in range(far + 1) for bits in combinations(range(BITS), n)]
    points = prints.select("fingerprint", F.explode(F.expr(_long_array(changes))).alias("change")).select(
        "fingerprint",
        F.col("fingerprint").bitwiseXOR(F.col("change")).alias("point"),
        (F.bit_count("change") <= near).alias("inner"),
    )
    hubs = points.where("inner").groupBy("point").agg(F.min("fingerprint").alias("hub"), F.count("*").alias("n"))
    return (
        points.join(hubs, "point").where("fingerprint <> hub").select(F.col("fingerprint").alias("a"), F.col("hub").alias("b"))
    ).distinct()


def fingerprint_links(
    prints: DataFrame, max_distance: int = 4, blocks: int | None = None, crowd: int = 4096
) -> DataFrame:
    """Links ``a``-``b`` that connect all distinct ``fingerprint`` values within ``max_distance`` bits.

    The bits are split into ``blocks`` blocks.  Two fingerprints that differ in
    at most ``max_distance`` bits agree on the other blocks, so all are joined on
    every choice of that many blocks, and the real distance decides.
    The default of three blocks more than the distance suits up to some
    hundred million fingerprints; more blocks give smaller groups and more keys.

    Only links that keep groups together are returned, not all pairs.  Blocks
    shared by more than ``crowd`` fingerprints are linked through midpoints
    instead, with the same result.
    """
    blocks = blocks or max_distance + 3
    masks = F.expr(_long_array(_block_masks(max_distance, blocks)))
    members = prints.select("fingerprint", F.explode(masks).alias("mask")).select(
        "fingerprint", F.xxhash64("mask", F.col("mask").bitwiseAND(F.col("fingerprint"))).alias("block")
    )
    shared = checkpointed(members.groupBy("block").count().where("count > 1"))
    links = _links_in_blocks(members.join(shared.where(F.col("count") <= crowd), "block"), max_distance)
    crowded = shared.where(F.col("count") > crowd)
    if not crowded.isEmpty():
        crowded = members.join(crowded, "block").select("fingerprint").distinct()
        links = links.union(_links_by_midpoint(crowded, max_distance))
    return links


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The near-duplicate group of every document: its id, fingerprint and ``component_id``.

    Documents are linked if their fingerprints differ in at most
    ``max_distance`` bits; a group is all that links reach, named by its smallest id.
    Equal fingerprints are handled once, however many documents share one.

    Null and blank texts have fingerprint 0 and form a group like any other.
    Repeated rows stay repeated.  Null ids never name a group unless it has no
    other ids.  An empty table gives no rows; other columns are ignored.
    """
    prints = checkpointed(simhash_fingerprints(docs, shingle_words, seed, id_col, text_col))
    distinct = checkpointed(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")))
    roots = connected_components(fingerprint_links(distinct, max_distance))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    # Stored before the join, so that Spark can split a large group over tasks.
    groups = checkpointed(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")))
    named = rooted.join(groups, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the smallest id.

    ``options`` go to :func:`near_duplicate_groups`.  Rows count one by one: of rows
    that repeat an id and text one stays, and an id with two different texts can
    stay for either.  A row without an id stays only if its group has no ids.
    """
    # The rows are stored with their keys, because keys made anew could differ.
    key = F.struct(F.col(id_col).isNull(), F.col(id_col), F.monotonically_increasing_id().alias("key"))
    rows = checkpointed(docs.select("*", key.alias("_row")))
    groups = near_duplicate_groups(rows, id_col="_row", text_col=text_col, **options)
    copies = groups.where("_row <> component_id").select(F.col("_row.key").alias("_copy"))
    return rows.join(copies, F.col("_row.key") == F.col("_copy"), "left_anti").select(docs.columns)


def near_duplicates_at(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
