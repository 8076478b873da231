"""Token ids of documents in binary record files, with an index for shuffled reads.

A record file holds one frame per document, in the style of length-delimited
record files::

    payload length   unsigned 64-bit
    its checksum     unsigned 32-bit
    payload          document id (signed 64-bit), then the token ids
    its checksum     unsigned 32-bit

All numbers are little-endian.  Token ids take 16 bits if the whole vocabulary
fits, else 32.  A checksum is the CRC-32 of the bytes, rotated right by 15 bits
plus a constant, so that checksums of data that itself holds checksums stay
meaningful.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kopek.llm.encoding import text_encoder
from kopek.operators.storage import new_folder
from kopek.sources.tables import read_table
from kopek.sources.task_files import task_file_system

MASK = 0xA282EAD8
INDEX_SCHEMA = (
    "doc_id long, file_no long, byte_offset long, n_bytes long, id_bytes int, first_token long, n_tokens long"
)


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + MASK) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join(
        [length, struct.pack("<I", masked_checksum(length)), payload, struct.pack("<I", masked_checksum(payload))]
    )


def unframe(data: bytes) -> bytes:
    """The payload of one whole frame; raises ValueError if any byte of it changed."""
    length, check = struct.unpack_from("<QI", data)
    payload = data[12:-4]
    if check != masked_checksum(data[:8]) or length != len(payload):
        raise ValueError("damaged record length")
    if struct.unpack("<I", data[-4:])[0] != masked_checksum(payload):
        raise ValueError("damaged record")
    return payload


def _record_file(path: str, file_no: int) -> str:
    return f"{path}/records/part-{file_no:06d}.tokens"


def write_token_records(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write the token ids of every whole text to record files in ``folder``; return their index.

    Documents are sorted by id over all files, null ids first.  Each text is
    encoded whole and followed by ``end_id``; a null text counts as empty.
    Repeated rows give repeated records, and an empty table gives an empty index.
    ``folder`` must be new and writable from every executor, by a path or a URI
    that pyarrow opens.  Tasks write under a temporary name and rename, so a
    repeated or killed task leaves no broken record file.

    The index is a Parquet table in ``folder/index``: id, file, position and
    size of the frame, bytes per token id, first token within the file and
    number of tokens.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        kind = "<u2" if encoder.vocabulary_size <= 1 << 16 and end_id < 1 << 16 else "<u4"
        width = np.dtype(kind).itemsize
        file_no = TaskContext.get().partitionId()
        files, path = task_file_system(folder)
        files.create_dir(f"{path}/records", recursive=True)
        unfinished = f"{path}/records/.{uuid.uuid4().hex}"
        position = first_token = 0
        with files.open_output_stream(unfinished) as out:
            for batch in batches:
                index = []
                for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids = np.append(encoder.encode(text.as_py() or ""), end_id).astype(kind)
                    data = frame(struct.pack("<q", -1 if key is None else key) + ids.tobytes())
                    out.write(data)
                    index.append((key, file_no, position, len(data), width, first_token, len(ids)))
                    position += len(data)
                    first_token += len(ids)
                if index:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*index), index_types)], index_names
                    )
        files.move(unfinished, _record_file(path, file_no))

    index_names = [column.split()[0] for column in INDEX_SCHEMA.split(", ")]
    index_types = [pa.int32() if column.endswith(" int") else pa.int64() for column in INDEX_SCHEMA.split(", ")]
    (
        rows.repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write, INDEX_SCHEMA)
        .write.parquet(f"{folder.rstrip('/')}/index")
    )
    return docs.sparkSession.read.parquet(f"{folder.rstrip('/')}/index")


def read_token_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that the rows of ``index`` name, in their order.

    Pass the whole index, a part of it or a shuffled one.  Each frame is read
    at its position and checked.  Columns: ``doc_id`` as stored in the record,
    ``token_bytes`` (ids as little-endian unsigned 32-bit integers), and the
    index columns ``file_no`` and ``first_token``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = task_file_system(folder)
        opened, source = None, None
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000).to_pydict()
                keys, tokens = [], []
                for file_no, offset, size, width in zip(
                    rows["file_no"], rows["byte_offset"], rows["n_bytes"], rows["id_bytes"]
                ):
                    if file_no != opened:
                        if source is not None:
                            source.close()
                        opened, source = file_no, files.open_input_file(_record_file(path, file_no))
                    payload = unframe(source.read_at(size, offset))
                    keys.append(struct.unpack_from("<q", payload)[0])
                    tokens.append(np.frombuffer(payload, f"<u{width}", offset=8).astype("<u4").tobytes())
                keys = [None if key is None else stored for key, stored in zip(rows["doc_id"], keys)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys, pa.int64()),
                        pa.array(tokens, pa.binary()),
                        pa.array(rows["file_no"], pa.int64()),
                        pa.array(rows["first_token"], pa.int64()),
                    ],
                    ["doc_id", "token_bytes", "file_no", "first_token"],
                )

    return index.mapInArrow(read, "doc_id long, token_bytes binary, file_no long, first_token long")


def stored_tokens_at(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token records, read the files back and describe each record.

    ``start`` is the number of tokens of all documents with smaller ids.
    """
    folder = new_folder(spark, "token-records")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    index = write_token_records(read_table(spark, root, "documents"), folder, tokenizer)
    # One row per file, so this window stays small.
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    files = (
        index.groupBy("file_no")
        .agg(F.sum("n_tokens").alias("tokens"))
        .select("file_no", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("file_start"))
    )
    records = read_token_records(index, folder).select(
        "doc_id",
        "file_no",
        "first_token",
        (F.octet_length("token_bytes") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_bytes").alias("ids_crc32"),
    )
    return records.join(files, "file_no").select(
        "doc_id", (F.col("file_start") + F.col("first_token")).alias("start"), "n_tokens", "ids_crc32"
    )
