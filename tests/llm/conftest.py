"""Small documents with awkward rows, shared by the tests of the corpus operators."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LONG = " ".join(f"word{i % 997}" for i in range(30_000))
AWKWARD = [
    (1, "The quick brown fox jumps over the lazy dog near the river bank today"),
    (2, "The quick brown fox jumps over the lazy dog near the river bank today"),
    (3, None),
    (4, ""),
    (5, " \n\t "),
    (6, LONG),
    (7, "Élan 🙂 ΑΒΓ <|endoftext|> 日本語"),
    (8, "same same same same same same same same same same same same"),
    (8, "same same same same same same same same same same same same"),
    (9, "x"),
    (None, "a row without an id"),
]


@pytest.fixture(scope="session")
def awkward(spark):
    """Null, empty, blank, very long and repeated texts, a repeated and a missing id, and nulls elsewhere."""
    return spark.createDataFrame([(i, text, None, None, None) for i, text in AWKWARD], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def clashing(awkward):
    """The same rows with further columns, named like those that operators use."""
    names = ["shard", "slot", "secrets", "label", "words", "toxicity", "fingerprint", "item", "print", "doc", "id"]
    return awkward.selectExpr("*", *[f"'{name}' AS {name}" for name in names])


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
