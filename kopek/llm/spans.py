"""Positions of pattern matches as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<start:int,end:int,value:string>>"
BLOCK = 200


def over_blocks(
    items: Column, forward: Callable[[Column, Column], Column], collect: Callable[[Column, Column], Column]
) -> Column:
    """An array with ``collect(block, place)`` for each block of ``BLOCK`` items.

    ``forward(place, item)`` moves a place in a text, a whole number that starts at 0,
    over an item, and ``collect`` gets the place before its block.  ``aggregate``
    copies its state at each step, so one that collects the results of all
    items takes quadratic time.  Here each collects those of a block.
    """

    def run(items: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(items) - 1, F.lit(BLOCK))
        blocks = F.transform(starts, lambda start: F.slice(items, start + 1, F.lit(BLOCK)))

        def reach(places: Column, block: Column) -> Column:
            return F.concat(places, F.array(F.aggregate(block, F.element_at(places, -1), forward)))

        places = F.aggregate(blocks, F.array(F.lit(0)), reach)
        collected = F.zip_with(blocks, F.slice(places, F.lit(1), F.size(places) - 1), collect)
        return F.when(F.size(items) > 0, collected)

    return F.get(F.transform(F.array(items), run), F.lit(0))  # ``items`` is computed once


def match_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """All leftmost, non-overlapping matches of ``pattern`` in ``text``, in order.

    Each is a struct of ``start`` and ``end`` (characters from 0, end exclusive)
    and ``value``, the text of the capture group ``group``.  The positions
    add up the lengths of the matches and of the text between them.  A null
    text, or one without a match, gives an empty array.  The pattern must not
    match the empty string.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    lengths = F.zip_with(
        F.slice(F.split(text, pattern, -1), F.lit(1), F.size(whole)),
        F.arrays_zip(whole.alias("whole"), value.alias("value")),
        lambda gap, match: F.struct(
            F.char_length(gap).alias("gap"), F.char_length(match["whole"]).alias("length"), match["value"].alias("value")
        ),
    )

    def after(at: Column, match: Column) -> Column:
        return at + match["gap"] + match["length"]

    def add(state: Column, match: Column) -> Column:
        start, end = state["at"] + match["gap"], after(state["at"], match)
        span = F.struct(start.alias("start"), end.alias("end"), match["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def collect(block: Column, at: Column) -> Column:
        return F.aggregate(block, F.struct(at.alias("at"), none.alias("spans")), add, lambda state: state["spans"])

    none = F.array().cast(SPAN)
    return F.when(text.rlike(pattern), F.flatten(over_blocks(lengths, after, collect))).otherwise(none)
