"""Reusable DataFrame operators: top row per key, group totals, skew-tolerant joins, stored snapshots."""

from kopek.operators.joins import left_join_skew_tolerant
from kopek.operators.latest import latest_dated_order, latest_value_order, top_per_key
from kopek.operators.snapshots import LatestBalanceStore

__all__ = [
    "left_join_skew_tolerant",
    "latest_dated_order",
    "latest_value_order",
    "top_per_key",
    "LatestBalanceStore",
]
