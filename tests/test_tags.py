"""Tag tokenizer and counts against DuckDB, plus the approximate queries' bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kopek.plans import tags

QUERIES = {
    "tag_tokens": tags.tag_tokens_at,
    "tag_filter": tags.tag_filter_at,
    "tag_counts": tags.tag_counts_at,
    "tag_counts_markup": tags.tag_counts_markup_at,
    "tag_counts_by_site": tags.tag_counts_by_site_at,
    "top_tags": tags.top_tags_at,
    "pages_without_tags": tags.pages_without_tags_at,
}


# Each line is made up for the test; "·" in the comments stands for a space.
TOKENIZER_CASES = [
    ("<ul>", ["<ul>"]),
    ("<UL>", ["<UL>"]),
    ("  <ul>", ["<ul>"]),  # an even indent vanishes
    (" <ul>", []),  # an odd indent leaves " <ul>", not a tag
    ("<ul> ", []),
    ('<a id="1">', ['<a id="1">']),
    ("<a id=1 x=2>", []),
    ("<b>x</b>", ["<b>x</b>"]),
    ("<i> <u>", ["<i> <u>"]),
    ("<i> <b> <u>", ["<i>", "<u>"]),
    ("<>", ["<>"]),
    ("x<ul>", []),
    ("\t\t<p>", ["<p>"]),
    ("<a> <b>", []),
]


@pytest.mark.parametrize("line,expected", TOKENIZER_CASES)
def test_tokenizer_edge_cases(spark, line, expected):
    lines = spark.createDataFrame([("f.html", 1, line)], "path string, line_no long, line string")
    got = [r.piece for r in tags.tag_filter(tags.tag_tokens(lines)).orderBy("pos").collect()]
    assert got == expected


def test_line_splitting_and_decoding(spark):
    # Made-up file bodies: a BOM, CRLF and lone CR ends, invalid bytes, no final newline.
    files = spark.createDataFrame(
        [
            ("a.html", b"\xef\xbb\xbf<p>\r\n<b>\rx\n"),
            ("b.html", b""),
            ("c.html", b"\n"),
            ("d.html", b"\xff<i>\n\xe2\x82"),
            ("_x.html", b"<p>\n"),
            ("e.HTML", b"<p>\n"),
        ],
        "path string, body binary",
    )
    got = sorted(tuple(r) for r in tags.html_lines(files).collect())
    assert got == [
        ("a.html", 1, "<p>"),
        ("a.html", 2, "<b>"),
        ("a.html", 3, "x"),
        ("c.html", 1, ""),
        ("d.html", 1, "�<i>"),
        ("d.html", 2, "�"),
    ]
    empty = {r.path: r.lines for r in tags.pages_without_tags(files).collect()}
    assert empty == {"b.html": 0, "c.html": 1, "d.html": 2}


def test_heavy_hitters_on_many_distinct_tags(spark):
    # Made-up tags: a few heavy ones among many rare ones, so the sketch must evict.
    rare = spark.range(0, 60000).select(F.format_string("<t%d>", "id").alias("piece"))
    heavy = spark.range(0, 30000).select(F.format_string("<h%d>", F.col("id") % 3).alias("piece"))
    pieces = rare.unionByName(heavy).repartition(4)
    got = {r.Tag: r.est_count for r in tags.approx_top_tags(pieces).collect()}
    assert set(got) == {"<h0>", "<h1>", "<h2>"}
    for est in got.values():
        assert abs(est - 10000) <= 0.001 * 90000
