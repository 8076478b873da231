"""Shards: balance, whole groups and gapless slots."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from kopek.llm import sharding
from tests.conftest import table_root
from tests.llm.conftest import AWKWARD


def test_differencing_balances_and_keeps_every_part():
    rng = np.random.default_rng(1)
    loads = np.zeros((500, 7), np.int64)
    loads[:, 0] = rng.integers(0, 10_000, 500)
    shard = sharding.karmarkar_karp(loads)
    assert all(sorted(row) == list(range(7)) for row in shard.tolist())
    sums = np.bincount(shard[:, 0], loads[:, 0], 7)
    assert sums.max() - sums.min() <= 10
    assert sharding.karmarkar_karp(loads[:0]).shape == (0, 7)


def test_shards_of_awkward_rows(clashing, no_docs):
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    dealt = sharding.balanced_shards(clashing, 3, size, F.col("text"))
    assert set(dealt.columns) == set(clashing.columns)
    rows = dealt.collect()
    assert len(rows) == len(AWKWARD)
    slots, shards = defaultdict(list), defaultdict(set)
    for row in rows:
        slots[row.shard].append(row.slot)
        shards[row.text].add(row.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values())
    assert sharding.balanced_shards(no_docs, 3, size, F.col("text")).count() == 0


def test_document_shards_are_nearly_equal(spark):
    rows = sharding.document_shards_at(spark, table_root("sf0.01")).collect()
    sums = defaultdict(int)
    for row in rows:
        sums[row.shard] += row.size
    assert sorted(sums) == list(range(24))
    assert max(sums.values()) - min(sums.values()) < 0.001 * max(sums.values())
