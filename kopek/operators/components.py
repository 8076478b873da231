"""Connected groups: everything that links reach, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kopek.operators.storage import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node of every linked node: columns ``node`` and ``root``.

    ``links`` has the columns ``a`` and ``b`` of one orderable type.  Each round
    moves links towards the smallest neighbour, first those to larger nodes,
    then those to smaller ones, until every node points straight at its
    root.  The number of rounds grows with the logarithm of the longest chain.

    A node with very many links is combined before the shuffle.  Its smallest neighbour
    is stored before it is joined back, so that adaptive execution can split the
    node's links over tasks.  Links from a node to itself and null ends are
    ignored; no links give no rows.
    """
    stars = checkpointed(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = None
    while state != (state := _fingerprint(stars)):
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = checkpointed(both.groupBy("a").agg(F.min("b").alias("b"))).select("a", F.least("a", "b").alias("root"))
        # ``stars`` leads from larger to smaller nodes, so its ends ``b`` see the larger ones.
        larger = checkpointed(
            stars.select(F.col("b").alias("a"), F.col("a").alias("further"))
            .join(smallest, "a")
            .select(F.col("further").alias("a"), F.col("root").alias("b"))
            .distinct()
        )
        nearest = checkpointed(larger.groupBy("a").agg(F.min("b").alias("root")))
        hooked = larger.join(nearest, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        stars = checkpointed(nearest.select("a", F.col("root").alias("b")).union(hooked).distinct())
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))


def linked_by_shared_keys(members: DataFrame, member: str, key: str) -> DataFrame:
    """Links ``a``-``b`` that connect all members with an equal key.

    Each member is linked to the smallest one with its key.  A key that many
    members share so gives one link for each, not one for each pair.  Null keys link nothing.
    """
    keyed = members.where(F.col(key).isNotNull()).select(F.col(member).alias("a"), F.col(key).alias("_key")).distinct()
    keyed = checkpointed(keyed)
    smallest = checkpointed(keyed.groupBy("_key").agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1"))
    return keyed.join(smallest, "_key").where("a <> b").select("a", "b")


def _fingerprint(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())
