"""Tags that are never closed or never opened, against a plain reading of each page."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from kopek.functions.text import decode_utf8, split_lines
from kopek.plans.page_tags import VOID, faulty_tags, page_nesting_errors, page_nesting_errors_at
from kopek.plans.tags import html_files
from tests.conftest import table_root


def plain_faults(lines: list[str]) -> set[tuple]:
    """Go through the page sign by sign; pair each closing tag by looking back over all tags."""
    text, places = "\n".join(lines), []
    tags = {}
    start = 0
    for line_no, line in enumerate(lines, 1):
        for pos, found in enumerate(re.finditer("<[^<>]+>", line), 1):
            tags[start + found.start()] = (line_no, pos, found[0])
        start += len(line) + 1
    at, inside = 0, ""
    while at < len(text):
        tag = tags.get(at, (0, 0, ""))[2]
        parts = re.split("[ \t\n\v\f\r/>]", tag.lower()[1:].removeprefix("/"))
        name = parts[0] if re.match("[a-z]", parts[0]) else ""
        closes = tag.startswith("</")
        if inside == "comment":
            if text.startswith("-->", at):
                at, inside = at + 2, ""
        elif inside and not (closes and name == inside):
            pass
        elif text.startswith("<!--", at):
            at, inside = at + 3, "comment"
        elif name and name not in VOID and (closes or not tag.endswith("/>")):
            inside = name if name in ("script", "style") and not closes else ""
            places.append((name, closes, tags[at]))
        at += 1
    state = ["free"] * len(places)
    for i, (name, closes, _) in enumerate(places):
        if closes:
            fits = [j for j in range(i) if state[j] == "free" and places[j][:2] == (name, False)]
            state[i] = "paired" if fits else "unopened"
            for j in range(fits[-1], i) if fits else ():
                if state[j] == "free":
                    state[j] = "unclosed"
            if fits:
                state[fits[-1]] = "paired"
    problems = {"free": "unclosed", "unclosed": "unclosed", "unopened": "unopened"}
    return {(*place, problems[s]) for s, (_, _, place) in zip(state, places) if s != "paired"}


def test_faults_of_made_up_pages():
    pieces = ["<b>", "</b>", "<I class='x'>", "</i >", "<p>", "</p>", "<br>", "</br>", "<a/>", "<!--", "-->", "<!-- x -->"]
    pieces += ["<script>", "</script>", "<style a=1>", "</STYLE>", "<script/>", "<scripts>", "<>", "< b>", "<1>", "a < b", "x"]
    rng = random.Random(5)
    for _ in range(3000):
        lines = ["".join(rng.choices(pieces, k=rng.randrange(6))) for _ in range(rng.randrange(5))]
        found = list(faulty_tags(lines))
        assert len(found) == len(set(found)) and set(found) == plain_faults(lines), lines


def test_deep_pages_take_linear_time():
    assert len(list(faulty_tags(["<b>"] * 200_000 + ["</i>"] * 200_000))) == 400_000
    assert not list(faulty_tags(["<b>"] * 200_000 + ["</b>"] * 200_000))


def test_faults_of_the_dropped_pages(spark):
    root = table_root("sf0.01")
    files = spark.read.parquet(f"{root}/web_files.parquet")
    pages = html_files(files).select("path", split_lines(decode_utf8(F.col("body"))).alias("lines")).collect()
    expected = {(page.path, *fault) for page in pages for fault in plain_faults(page.lines)}
    found = [tuple(row) for row in page_nesting_errors_at(spark, root).collect()]
    assert expected and len(found) == len(expected) and set(found) == expected
    assert page_nesting_errors(files.limit(0)).count() == 0
