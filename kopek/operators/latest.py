"""Top row per key without sorting or buffering a key's rows in one task.

The winner of a key is the row with the greatest ordering tuple.  Packing the
tuple and the wanted columns into one struct turns the choice into a
``max`` aggregate, which Spark combines map-side before the shuffle: a key
holding a large share of all rows costs one partial row per input
partition, not a sort of all its rows in one task.

Struct comparison puts NULL fields first, so in ``max`` a NULL ordering
field loses to any value.  To let NULL win instead, order by
``col.isNull()`` before the column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    payload: Sequence[str],
) -> DataFrame:
    """One row per distinct ``keys``: the payload of the row ranking first.

    Rows are ranked by ``order`` descending, left to right; rows tied on the
    whole tuple are equal for the result.  A payload column that ``order``
    gives by name is packed, and so shuffled, only once.
    """
    ranked = [c for c in order if isinstance(c, str)]
    packed = F.struct(
        *[F.col(c) if isinstance(c, str) else c.alias(f"_rank{i}") for i, c in enumerate(order)],
        *[F.col(p) for p in payload if p not in ranked],
    )
    return df.groupBy(*keys).agg(F.max(packed).alias("_top")).select(
        *keys, *[F.col(f"_top.{p}").alias(p) for p in payload]
    )


def latest_value_order(date_col: str, value_col: str) -> list[Column | str]:
    """Ranking of balance-like rows: undated first, then later date, then larger value."""
    return [F.col(date_col).isNull(), date_col, value_col]


def latest_dated_order(date_col: str, value_col: str) -> list[Column | str]:
    """Ranking of dated rows only: later date, then larger value (NULL last)."""
    return [date_col, value_col]
