"""Structured Streaming versions of the latest balance, tag counts and file packing."""

from kopek.streaming.file_packing import compact_packed_table, packed_table, start_file_packing_stream
from kopek.streaming.latest_balance import (
    compact_balances,
    current_balances,
    latest_balance_updates,
    start_latest_balance_stream,
)
from kopek.streaming.tag_counts import compact_tag_counts, current_tag_counts, start_tag_counts_stream

__all__ = [
    "compact_balances",
    "compact_packed_table",
    "compact_tag_counts",
    "packed_table",
    "start_file_packing_stream",
    "current_balances",
    "latest_balance_updates",
    "start_latest_balance_stream",
    "current_tag_counts",
    "start_tag_counts_stream",
]
