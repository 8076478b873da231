"""The word index and the customer statements."""

from __future__ import annotations

import unicodedata
from collections import Counter
from itertools import groupby

import pytest
from kopek.jobs.customer_statements import customer_statements
from kopek.jobs.word_index import run_word_index, word_index
from kopek.plans.bank import BankTables
from tests.conftest import table_root
from tests.oracle import assert_same_rows, check_sql


def plain_index(files: dict[str, str]) -> dict[tuple[str, str], int]:
    """Every character tells whether it belongs to a word."""
    counts = Counter()
    for name, text in files.items():
        for is_word, run in groupby(text, key=lambda c: unicodedata.category(c)[0] in "LM"):
            if is_word:
                counts["".join(run).lower(), name] += 1
    return dict(counts)


def test_word_index_of_dropped_files(spark, scratch_dir):
    web = spark.read.parquet(table_root("sf0.01") + "/web_files.parquet").where("path LIKE '%.txt'")
    files = {row.path: bytes(row.body).decode(errors="replace") for row in web.collect()}
    spark.createDataFrame(list(files.items()), "filename string, content string").write.parquet(scratch_dir + "/packed")
    for _ in range(2):  # the second run replaces the first
        run_word_index(spark, packed_path=scratch_dir + "/packed", output_path=scratch_dir + "/index")
    index = [tuple(row) for row in spark.read.parquet(scratch_dir + "/index").collect()]
    assert index == sorted(index, key=lambda row: [part.encode() for part in row[:2]])
    assert {row[:2]: row[2] for row in index} == plain_index(files) and index


def test_words_of_awkward_texts(spark, scratch_dir, capsys):
    """Made-up texts: letters with and without marks, digits inside words, letters beyond 16 bits, no words at all."""
    texts = ["Ёж еж ЕЖ ёж", "й Й й", "a1b_c-d'e A", "𝒳𝒳 x́", "", "123 \n", "﻿слово", "ß SS"]
    files = {f"file:/f{i}": text for i, text in enumerate(texts)}
    packed = spark.createDataFrame([*files.items(), ("file:/none", None)], "filename string, content string")
    assert {(r.word, r.filename): r["count"] for r in word_index(packed).collect()} == plain_index(files)
    packed.write.parquet(scratch_dir + "/packed")
    run_word_index(spark, packed_path=scratch_dir + "/packed", output_path=scratch_dir + "/index", preview_rows=2)
    assert "word: string" in capsys.readouterr().out
    with pytest.raises(ValueError, match="output_path"):
        run_word_index(spark, packed_path=scratch_dir + "/packed", output_path=None)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_customer_statements(spark, tables):
    root = table_root(tables)
    statements = customer_statements(BankTables.from_parquet(spark, root))
    assert assert_same_rows(statements, root, check_sql("customer_statements", "kopek.jobs"))
