"""Tell rows by their ids without shuffling them, however many ids there are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAPS = 4096  # of 4 KB each, so at most 16 MB are broadcast
BITS = MAPS * 8 * 4096


def split_by_ids(rows: DataFrame, id_col: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``rows`` whose id may be in the single column of ``ids``, and those whose id is surely not.

    Each id sets one bit in a map of fixed size.  An id outside ``ids`` meets a set
    bit by chance, in 1 % of the cases with 1.3 million ids, so the first part needs
    an exact join, which then moves few rows.  Null counts as an id.
    """

    def bit(column: F.Column) -> F.Column:
        return F.pmod(F.xxhash64(column), F.lit(BITS)) + 1

    value = bit(ids[ids.columns[0]])
    maps = ids.groupBy(F.bitmap_bucket_number(value).alias("number")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(value)).alias("bits")
    )
    value = bit(rows[id_col])
    place = F.bitmap_bit_position(value)
    byte = F.conv(F.hex(F.substring(maps["bits"], (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, (place % 8).cast("int")) == 1
    found = (F.bitmap_bucket_number(value) == maps["number"]) & is_set
    maps = F.broadcast(maps)
    return rows.join(maps, found, "left_semi"), rows.join(maps, found, "left_anti")
