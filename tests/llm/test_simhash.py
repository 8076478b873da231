"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash

from kopek.llm import simhash
from kopek.operators.components import connected_components
from tests.llm.conftest import AWKWARD


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    size = min(4, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + size]), 42) for i in range(len(words) - size + 1)]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_roots(values: list[int], distance: int) -> dict[int, int]:
    root = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= distance and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_groups_of_awkward_rows(clashing):
    rows = simhash.near_duplicate_groups(clashing).collect()
    prints = {key: plain_fingerprint(text) for key, text in AWKWARD}
    assert len(rows) == len(AWKWARD)
    groups = {row.doc_id: row.component_id for row in rows}
    assert all(row.fingerprint % 2**64 == prints[row.doc_id] for row in rows)
    assert groups == {1: 1, 2: 1, 3: 3, 4: 3, 5: 3, 6: 6, 7: 7, 8: 8, 9: 9, None: None}


def test_one_row_of_each_group_stays(clashing):
    kept = simhash.without_near_duplicates(clashing)
    assert kept.columns == clashing.columns
    assert sorted(repr(row.doc_id) for row in kept.collect()) == sorted(map(repr, [1, 3, 6, 7, 8, 9, None]))


def test_every_text_keeps_a_row_whatever_its_ids(spark):
    """Id 2 has two texts and is a copy for the first alone; one text has no id at all."""
    one, two, three = "the first text of all", "another story about ships", "nobody numbered these words"
    rows = [(1, one), (2, one), (2, two), (5, two), (None, two), (None, three), (None, three)]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([(1, one), (2, two), (None, three)], key=repr)


def test_no_documents(no_docs):
    assert simhash.near_duplicate_groups(no_docs).count() == 0


@pytest.mark.parametrize(("distance", "crowd"), [(4, 4096), (4, 2), (3, 2)])
def test_links_keep_all_groups_together(spark, distance, crowd):
    """Also if every shared block counts as crowded, so that midpoints do the work."""
    rng = random.Random(distance)
    values = set()
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(12):
            values.add(value)
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                value ^= 1 << bit
    signed = [(v - 2**64 if v >> 63 else v,) for v in values]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "fingerprint long"), distance, crowd=crowd)
    roots = {r.node % 2**64: r.root % 2**64 for r in connected_components(links).collect()}
    found = {v: roots.get(v, v) for v in values}
    expected = plain_roots(sorted(values), distance)
    pairs = {(found[v], expected[v]) for v in values}
    assert len(pairs) == len(set(found.values())) == len(set(expected.values()))


def test_long_chain_has_one_root(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 500)], "a long, b long")
    assert {tuple(row) for row in connected_components(links).collect()} == {(i, 0) for i in range(1, 201)}
