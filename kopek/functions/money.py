"""Money values: balances are kept in kopecks, two decimal places."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

#: A single balance rounded to kopecks.
MONEY = DecimalType(25, 2)
#: A sum of many balances (Spark widens a decimal sum by ten digits).
TOTAL = DecimalType(35, 2)


def to_money(col: Column | str) -> Column:
    """Round to two places, halves away from zero; NULL when it does not fit.

    A decimal-to-decimal cast rounds half-up on the magnitude, which is the
    rounding balances need.  ``try_cast`` turns an overflow (for example a
    sentinel of 26 integer digits) into NULL instead of failing the job.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast(MONEY)


def to_total(col: Column | str) -> Column:
    """Cast a sum of money values to the report's total type."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast(TOTAL)
