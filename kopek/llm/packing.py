"""Pack tokenized documents into training sequences of one length."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kopek.llm.encoding import text_encoder
from kopek.sources.tables import read_table


class OpenWindows:
    """Windows that still have room, found by best fit.

    A segment tree over the remaining capacities counts the open windows below
    each node, so the tightest window that a piece fits into takes one walk up
    and one down.
    """

    def __init__(self, length: int):
        self._leaves = 1 << length.bit_length()
        self._open = [0] * (2 * self._leaves)
        self._windows: list[list[int]] = [[] for _ in range(length + 1)]

    def _count(self, capacity: int, change: int) -> None:
        node = self._leaves + capacity
        while node:
            self._open[node] += change
            node //= 2

    def add(self, window: int, capacity: int) -> None:
        self._windows[capacity].append(window)
        self._count(capacity, 1)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the window with the least room for ``size``, with its capacity."""
        node = self._leaves + size
        while not self._open[node]:
            while node % 2:  # a right child: nothing larger below its parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._open[2 * node] else 2 * node + 1
        capacity = node - self._leaves
        self._count(capacity, -1)
        return self._windows[capacity].pop(), capacity


def best_fit_decreasing(sizes: list[int], length: int) -> tuple[list[tuple[int, int]], int]:
    """Place pieces of ``sizes`` (at most ``length`` each) into windows of ``length``.

    Returns each piece's window and offset there, and the number of windows.
    """
    places = [(0, 0)] * len(sizes)
    windows, n = OpenWindows(length), 0
    for piece in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        found = windows.take_tightest(sizes[piece])
        if found is None:
            found, n = (n, length), n + 1
        window, capacity = found
        places[piece] = (window, length - capacity)
        if capacity > sizes[piece]:
            windows.add(window, capacity - sizes[piece])
    return places, n


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    length: int = 1024,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    pieces_at_once: int = 10_000,
) -> DataFrame:
    """Training sequences of at most ``length`` tokens, one row per piece of a document.

    Each text is encoded whole and followed by ``end_id``.  A document is cut
    into full windows first; the rests of many documents share windows by best
    fit decreasing.  Each task packs its own rests, ``pieces_at_once`` at a time,
    so no data moves between tasks and memory stays bounded.

    Columns: ``id_col``; ``start`` and ``length`` of the piece in its document;
    ``token_bytes`` (the ids as little-endian unsigned 32-bit integers);
    ``doc_tokens`` (the document's length); ``sequence_id`` (unique, not
    consecutive) and ``offset`` of the piece in that sequence.  Pad each
    sequence behind its last piece.

    A null text is packed like an empty one, as a single end token.  Repeated
    rows are packed each, an empty table gives no rows, and other columns of
    ``docs`` are ignored.
    """
    id_type = docs.schema[id_col].dataType
    schema = T.StructType(
        [T.StructField(id_col, id_type)]
        + [T.StructField(name, T.LongType()) for name in ("start", "length")]
        + [T.StructField("token_bytes", T.BinaryType())]
        + [T.StructField(name, T.LongType()) for name in ("doc_tokens", "sequence_id", "offset")]
    )
    names = schema.names

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        next_sequence = TaskContext.get().partitionId() << 33
        full: list[tuple] = []
        rests: list[tuple] = []

        def placed() -> Iterator[pa.RecordBatch]:
            nonlocal next_sequence, rests
            places, used = best_fit_decreasing([rest[2] for rest in rests], length)
            rows = sorted(
                ((*rest, next_sequence + window, offset) for rest, (window, offset) in zip(rests, places)),
                key=lambda row: row[-2:],
            )
            next_sequence, rests = next_sequence + used, []
            yield from as_batches(rows)

        def as_batches(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
            for at in range(0, len(rows), 2000):
                columns = list(zip(*rows[at : at + 2000]))
                arrays = [pa.array(columns[0], id_arrow), *(pa.array(c) for c in columns[1:])]
                yield pa.RecordBatch.from_arrays(arrays, names)

        for batch in batches:
            id_arrow = batch.schema.field(0).type
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encoder.encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                total = len(ids)
                for start in range(0, total, length):
                    piece = ids[start : start + length]
                    row = (key, start, len(piece), piece.tobytes(), total)
                    if len(piece) == length:
                        full.append((*row, next_sequence, 0))
                        next_sequence += 1
                    else:
                        rests.append(row)
                    if len(full) == 2000:
                        yield from as_batches(full)
                        full.clear()
                if len(rests) >= pieces_at_once:
                    yield from placed()
        yield from as_batches(full)
        yield from placed()

    return docs.select(id_col, text_col).mapInArrow(pack, schema)


def packed_documents_at(spark: SparkSession, root: str) -> DataFrame:
    """Every document packed into 1024-token sequences, with a checksum of each piece's ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_documents(read_table(spark, root, "documents"), tokenizer)
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_bytes").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
