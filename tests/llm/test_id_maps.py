"""Splitting rows by a set of ids."""

from __future__ import annotations

from kopek.llm import id_maps


def ids_of(df) -> list:
    return sorted((row.doc_id for row in df.collect()), key=repr)


def test_rows_are_split_by_their_ids(spark, clashing, monkeypatch):
    rows = spark.range(20_000).selectExpr("IF(id = 7, NULL, id) AS doc_id", "'x' AS number", "'y' AS bits")
    wanted = spark.range(0, 20_000, 50).selectExpr("IF(id = 0, NULL, id) AS wanted")
    for maps, at_most in ((id_maps.MAPS, 405), (1, 1000)):
        monkeypatch.setattr(id_maps, "BITS", maps * 8 * 4096)
        near, rest = id_maps.split_by_ids(rows, "doc_id", wanted)
        near, rest = ids_of(near), ids_of(rest)
        assert {None, *range(50, 20_000, 50)} <= set(near) and len(near) <= at_most
        assert sorted(near + rest, key=repr) == sorted([None, *set(range(20_000)) - {7}], key=repr)
    near, rest = id_maps.split_by_ids(clashing, "doc_id", wanted.limit(0))
    assert near.count() == 0 and rest.count() == clashing.count()
