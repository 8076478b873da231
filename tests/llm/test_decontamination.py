"""Shared passages against a comparison of all windows."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from kopek.llm import decontamination
from tests.llm.conftest import AWKWARD

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain(docs, items, window: int = 10) -> set[tuple]:
    places = defaultdict(set)
    for key, text in items:
        item = words(text)
        size = min(window, len(item))
        for i in range(len(item) - size + 1 if size else 0):
            places[tuple(item[i : i + size])].add(key)
    found = set()
    for key, text in docs:
        doc, hit, ids = words(text), set(), set()
        for size in {len(p) for p in places}:
            for i in range(len(doc) - size + 1):
                if keys := places.get(tuple(doc[i : i + size])):
                    hit.update(range(i, i + size))
                    ids |= keys
        found.add((key, len(doc), len(hit), tuple(sorted(str(i) for i in ids if i is not None))))
    return found


def rows_of(df) -> set[tuple]:
    return {(row.doc_id, row.n_words, row.n_hit, tuple(row["items"])) for row in df.collect()}


def test_every_shared_window_is_found(spark):
    """Few different words, so that passages repeat, overlap and tie."""
    rng = random.Random(5)

    def text(letters: int, size: int) -> str:
        return " ".join(rng.choices("abcdefgh"[:letters], k=size))

    docs = [(i, text(2 + i % 4, rng.choice([0, 3, 9, 10, 11, 40, 200]))) for i in range(200)]
    items = [(i, text(2 + i % 4, rng.choice([10, 12, 30]))) for i in range(30)]
    items += [(90, "a b a C"), (91, None), (None, "h"), (92, ""), (93, docs[7][1])]
    a = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    b = spark.createDataFrame(items, "item_id long, text string")
    found = rows_of(decontamination.contamination(a, b))
    assert found == plain(docs, items)
    assert {row[2] > 0 for row in found} == {True, False}


def test_awkward_rows(spark, clashing, no_docs):
    items = [(1, AWKWARD[0][1]), (2, "élan"), (3, "Élan 🙂"), (4, "same " * 12), (5, "row WITHOUT")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = {key: text for key, text in AWKWARD}.items()
    assert rows_of(decontamination.contamination(clashing, benchmark)) == plain(docs, items)
    kept = decontamination.without_contaminated(clashing, benchmark)
    assert kept.columns == clashing.columns
    assert sorted(repr(row.doc_id) for row in kept.collect()) == sorted(map(repr, [3, 4, 5, 6, 9, None]))
    assert decontamination.contamination(no_docs, benchmark).count() == 0
    none = decontamination.contamination(clashing, benchmark.limit(0))
    assert {row.n_hit for row in none.collect()} == {0}


def test_no_python_in_the_plan(spark, awkward):
    benchmark = spark.createDataFrame([(1, AWKWARD[0][1])], "item_id long, text string")
    plan = decontamination.contamination(awkward, benchmark)._jdf.queryExecution().toString()
    assert not re.search("Python|Arrow|Pandas", plan)
