"""Joins that stay splittable when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def left_join_skew_tolerant(
    left: DataFrame, right: DataFrame, key: str, fill: dict[str, Column] | None = None
) -> DataFrame:
    """A left outer equi-join written as an inner join plus the unmatched left rows.

    Adaptive execution splits an oversized shuffle partition of a sort-merge
    join into several tasks, but in a left outer join only the left side may
    be split.  When the right side has the hot key (one name holding a third
    of all contracts), the inner join can be split on either side, and the
    left rows without any match come from a left anti join against the
    right side's distinct keys.  ``fill`` gives the values of the right
    side's columns for unmatched rows (NULL by default).  The result has the
    columns of ``left.join(right, key, "left")``.
    """
    matched = left.join(right, key, "inner")
    keys = right.select(key).distinct()
    unmatched = left.join(keys, key, "left_anti")
    fill = fill or {}
    for field in right.schema.fields:
        if field.name != key:
            value = fill.get(field.name, F.lit(None))
            unmatched = unmatched.withColumn(field.name, value.cast(field.dataType))
    return matched.unionByName(unmatched.select(*matched.columns))
