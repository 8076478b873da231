"""Strict, permissive parsing of contract export fields.

Contract exports are ``;``-separated lines with ten positional fields.  A bad
field becomes NULL and never affects the rest of its row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The ten positional fields of a contract export line, in file order.
CONTRACT_COLUMNS = [
    "name",
    "birth_date",
    "inn",
    "passport",
    "branch",
    "CN",
    "open_date",
    "close_date",
    "col9",
    "col10",
]

# dd.MM.yyyy with two-digit day and month and a four-digit year.
_DAY_FIRST = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$"
# Optional sign, digits with '.' as the decimal point, optional exponent.
_PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A field that opens with a double quote, up to its closing quote (a
# backslash escapes the next character) or, when unterminated, to the end.
# The possessive quantifier never goes back, so a field may have any length.
_QUOTED_FIELD = r'(?s)(^|;)"(?:[^"\\]|\\.)*+("|$)'
# The first ten fields of a line.
_FIELD = r'(?:"(?:[^"\\]|\\.)*+(?:"[^;]*+|$)|[^;]*+)'
_TEN_FIELDS = rf"(?s)^{_FIELD}(?:;{_FIELD}){{0,9}}+"
# Characters up to U+0020: a line made only of these is blank.
_BLANK = r"^[\x00-\x20]*$"


def parse_day_first_date(col: Column) -> Column:
    """A real calendar date written ``dd.MM.yyyy``, else NULL."""
    return F.when(col.rlike(_DAY_FIRST), F.try_to_date(col, "dd.MM.yyyy"))


def parse_plain_number(col: Column) -> Column:
    """A plain decimal number as a double, else NULL (``1,5`` is not one)."""
    return F.when(col.rlike(_PLAIN_NUMBER), col.try_cast("double"))


def is_blank_line(col: Column) -> Column:
    """True for a line made only of characters up to U+0020 (skipped by CSV)."""
    return col.rlike(_BLANK)


def first_ten_fields(line: Column) -> Column:
    """The line without what follows its tenth field."""
    cut = F.regexp_extract(line, _TEN_FIELDS, 0)
    return F.when(contract_field_count(line) > len(CONTRACT_COLUMNS), cut).otherwise(line)


def contract_field_count(line: Column) -> Column:
    """Number of ``;``-separated fields, ignoring separators inside quotes.

    Only a quote that opens a field starts a quoted section, as in Spark's
    CSV reader; the quoted section is removed before the separators are
    counted.
    """
    unquoted = F.regexp_replace(line, _QUOTED_FIELD, "$1")
    return F.length(unquoted) - F.length(F.replace(unquoted, F.lit(";"), F.lit(""))) + 1
