"""HTML tags that are never closed or never opened, so that broken pages can be mended."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kopek.functions.text import MARKUP_TAG, decode_utf8, split_lines
from kopek.plans.tags import html_files
from kopek.sources.tables import read_table

# Elements without a closing tag.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
_SPACE = r"\x20\x09-\x0D"
_TAG = re.compile(MARKUP_TAG)
_NAME = re.compile(rf"<(/?)([a-z][^{_SPACE}/>]*)", re.IGNORECASE | re.ASCII)
# Comments, and the code between a script or style tag and its closing tag.  The page can end inside either.
_REST_OF_TAG = rf"(?=[{_SPACE}/>])[^<>\n]*"
_HIDDEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style){_REST_OF_TAG}(?<!/)>(?P<code>.*?)(?=</\1{_REST_OF_TAG}>|\Z)",
    re.IGNORECASE | re.ASCII | re.DOTALL,
)
FAULTS = "path string, line_no long, pos int, tag string, problem string"


def faulty_tags(lines: list[str]) -> Iterator[tuple[int, int, str, str]]:
    """Line number, place among the line's tags, text and problem of each faulty tag of a page."""
    hidden = [found.span("code" if found["code"] is not None else 0) for found in _HIDDEN.finditer("\n".join(lines))]
    hidden.reverse()
    opened: list[tuple[str, tuple[int, int, str]]] = []
    names: Counter[str] = Counter()  # of the opened tags
    line_start = 0
    for line_no, line in enumerate(lines, 1):
        for pos, found in enumerate(_TAG.finditer(line), 1):
            at, tag = line_start + found.start(), found[0]
            while hidden and hidden[-1][1] <= at:
                hidden.pop()
            named = _NAME.match(tag)
            if not named or hidden and hidden[-1][0] <= at:
                continue
            closes, name = named[1], named[2].lower()
            if name in VOID or not closes and tag.endswith("/>"):
                continue
            if not closes:
                opened.append((name, (line_no, pos, tag)))
                names[name] += 1
            elif not names[name]:
                yield line_no, pos, tag, "unopened"
            else:
                while (last := opened.pop())[0] != name:
                    names[last[0]] -= 1
                    yield *last[1], "unclosed"
                names[name] -= 1
        line_start += len(line) + 1
    for _, place in opened:
        yield *place, "unclosed"


def page_nesting_errors(files: DataFrame, folder: str = "") -> DataFrame:
    """``path``, ``line_no``, ``pos``, ``tag`` and ``problem`` of every faulty tag of the HTML files.

    A closing tag ends the nearest open tag of its name, or is ``unopened``; tags
    opened in between and those left at the end of the page are ``unclosed``.
    ``pos`` counts all tags of a line from 1.  Void elements, tags that close
    themselves, comments, and script and style code are passed over.  Each page is
    checked on its own, without a shuffle; ``folder`` is as in :func:`kopek.plans.tags.html_files`.
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = (pa.string(), pa.int64(), pa.int32(), pa.string(), pa.string())
        names = ["path", "line_no", "pos", "tag", "problem"]
        for batch in batches:
            for path, lines in zip(batch.column(0).to_pylist(), batch.column(1)):
                faults = [(path, *fault) for fault in faulty_tags(lines.as_py() or [])]
                columns = zip(*faults) if faults else [[]] * len(types)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    pages = html_files(files, folder).select("path", split_lines(decode_utf8(F.col("body"))).alias("lines"))
    return pages.mapInArrow(check, FAULTS)


def page_nesting_errors_at(spark: SparkSession, root: str) -> DataFrame:
    return page_nesting_errors(read_table(spark, root, "web_files"))
