"""Packing, token records and token counts against the tokenizer libraries themselves."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kopek.llm import packing, token_counts, token_records
from kopek.llm.encoding import text_encoder
from tests.conftest import table_root
from tests.llm.conftest import AWKWARD, vocabulary

BYTE_BPE, PIECES = vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")
TOKENIZER = Tokenizer.from_file(BYTE_BPE)


def ids_of(text: str | None, end: int) -> list[int]:
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, end]


@settings(max_examples=200, derandomize=True, deadline=None)
@given(st.text() | st.text("ab  '\n\t.1é²\x1c\x85\xa0\u2003\u3000_s") | st.text("<|endoftext> "))
def test_encoder_gives_the_ids_of_the_tokenizers_library(text):
    assert [*text_encoder(BYTE_BPE).encode(text), 0] == ids_of(text, 0)


def test_encoder_takes_long_white_space():
    assert len(text_encoder(BYTE_BPE).encode(" " * 300_000)) > 0


@settings(max_examples=200, derandomize=True, deadline=None)
@given(st.text() | st.text("ab ▁é\n<s>12"))
def test_counter_agrees_with_sentencepiece(text):
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    assert token_counts.token_counter(PIECES).count(text) == len(model.encode(text))


def test_counts_of_awkward_rows(awkward, no_docs):
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    rows = token_counts.with_token_counts(awkward, PIECES).select("text", "n_tokens").collect()
    assert len(rows) == len(AWKWARD)
    assert all(row.n_tokens == len(model.encode(row.text or "")) for row in rows)
    assert token_counts.with_token_counts(no_docs, PIECES).count() == 0


@settings(max_examples=200, derandomize=True, deadline=None)
@given(st.lists(st.integers(1, 64), max_size=60))
def test_best_fit_decreasing_matches_a_plain_search(sizes):
    places, n = packing.best_fit_decreasing(sizes, 64)
    rooms: list[int] = []
    for size in sorted(sizes, reverse=True):
        fitting = [room for room in rooms if room >= size]
        if fitting:
            rooms.remove(min(fitting))
            rooms.append(min(fitting) - size)
        else:
            rooms.append(64 - size)
    used = defaultdict(list)
    for (window, offset), size in zip(places, sizes):
        used[window].append((offset, size))
    assert n == len(rooms) == len(used)
    assert sorted(64 - sum(size for _, size in pieces) for pieces in used.values()) == sorted(rooms)
    for pieces in used.values():
        at = 0
        for offset, size in sorted(pieces):
            assert offset == at
            at += size


@pytest.mark.parametrize("at_once", [3, 10_000])
def test_packed_pieces_hold_every_token_once(clashing, at_once):
    rows = packing.pack_documents(clashing, BYTE_BPE, length=64, end_id=0, pieces_at_once=at_once).collect()
    texts = defaultdict(list)
    for row in rows:
        texts[row.doc_id].append(row)
    expected = defaultdict(list)
    for key, text in AWKWARD:
        expected[key] += ids_of(text, 0)
    for key, pieces in texts.items():
        stored = [i for row in sorted(pieces, key=lambda r: r.start) for i in np.frombuffer(row.token_bytes, "<u4")]
        assert sorted(stored) == sorted(expected[key])
        assert key == 8 or stored == expected[key]  # id 8 occurs twice, so its pieces mix
    assert texts.keys() == expected.keys()
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(pieces))]
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 64


def test_packing_nothing(no_docs):
    assert packing.pack_documents(no_docs, BYTE_BPE).count() == 0


def test_little_padding(spark):
    pieces = packing.packed_documents_at(spark, table_root("sf0.01"))
    row = pieces.agg(F.sum("length").alias("tokens"), F.countDistinct("sequence_id").alias("sequences")).first()
    assert row.tokens / (1024 * row.sequences) > 0.98


def test_records_round_trip(spark, awkward, scratch_dir):
    index = token_records.write_token_records(awkward, scratch_dir + "/new", BYTE_BPE)
    shuffled = index.orderBy(F.rand(1))
    rows = token_records.read_token_records(shuffled, scratch_dir + "/new").collect()
    stored = sorted((repr(row.doc_id), list(np.frombuffer(row.token_bytes, "<u4"))) for row in rows)
    assert stored == sorted((repr(key), ids_of(text, 2)) for key, text in AWKWARD)


def test_records_of_no_documents(no_docs, scratch_dir):
    index = token_records.write_token_records(no_docs, scratch_dir + "/new", BYTE_BPE)
    assert token_records.read_token_records(index, scratch_dir + "/new").count() == 0


def test_damaged_records_are_refused():
    data = token_records.frame(b"payload")
    assert token_records.unframe(data) == b"payload"
    for i in range(len(data)):
        with pytest.raises(ValueError):
            token_records.unframe(data[:i] + bytes([data[i] ^ 1]) + data[i + 1 :])


def test_stored_tokens_follow_each_other(spark):
    root = table_root("sf0.001")
    texts = dict(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect())
    rows = token_records.stored_tokens_at(spark, root).orderBy("doc_id").collect()
    start = 0
    for row, key in zip(rows, sorted(texts), strict=True):
        ids = np.array(ids_of(texts[key], 2), "<u4")
        assert tuple(row) == (key, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
