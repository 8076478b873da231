"""Find and redact secrets in texts, with column expressions alone."""

from __future__ import annotations

from collections.abc import Sequence
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kopek.llm.spans import match_spans, over_blocks
from kopek.sources.tables import read_table

# Kind, pattern, the capture group that holds the secret, and its least length.
PATTERNS = (
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    # The least length is part of this pattern, because every text is full of short runs.
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)

# Runs of 20 or more characters of the class; only the start of a run is tried, so that each is read once.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
# Bits per character that a window of random characters of a class exceeds and words do not.
CLASSES = ((r"^([0-9a-f-]+|[0-9A-F-]+)$", 3.0), (r"^([0-9a-z_-]+|[0-9A-Z_-]+)$", 3.6), (r"", 3.8))
# Paths, slugs and long names: words, capitals and numbers with signs between them.
_PIECE = r"(?:[A-Z]?[a-z]+\d{0,4}|[A-Z]+|\d+)"
NAME = rf"^[/_=+-]*{_PIECE}(?:[/_=+-]++{_PIECE})++[/_=+-]*$"
ALLOWED = (
    r"(?i)example|sample|placeholder|dummy|redacted|changeme",
    r"(?i)0123456789|1234567890|abcdefghij",
    r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$",
)


def highest_entropy(text: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window`` characters of a text.

    Sliding by one character changes two counts, so only those are taken from
    the window, and the sum of n log n over all counts is kept up to date.
    The window starts on padding (code 0) and counts once it holds none.
    """
    letters = F.slice(F.split(text, ""), F.lit(1), F.char_length(text))
    weights = F.array(*[F.lit(n * log2(n) if n else 0.0) for n in range(window + 1)])
    padding = F.lit("\0")

    def count(letter: Column, held: Column) -> Column:
        return F.char_length(held) - F.char_length(F.replace(held, letter, F.lit("")))

    def slide(state: Column, new: Column) -> Column:
        held = state["held"]
        staying = F.substring(held, 2, window)
        leaving = count(F.substring(held, 1, 1), held)
        before = count(new, staying)
        total = state["total"] - F.get(weights, leaving) + F.get(weights, leaving - 1)
        total = total - F.get(weights, before) + F.get(weights, before + 1)
        now = F.concat(staying, new)
        entropy = F.when(F.contains(now, padding), 0.0).otherwise(log2(window) - total / window)
        return F.struct(now.alias("held"), total.alias("total"), F.greatest(state["best"], entropy).alias("best"))

    start = F.struct(
        F.lit("\0" * window).alias("held"), F.lit(window * log2(window)).alias("total"), F.lit(0.0).alias("best")
    )
    return F.aggregate(letters, start, slide, lambda state: state["best"])


def _is_random(candidate: Column, allowed: Sequence[str]) -> Column:
    """Whether some window of the candidate is too random for its character class."""
    least = F.coalesce(*[F.when(candidate.rlike(characters), limit) for characters, limit in CLASSES])
    suspect = candidate.rlike("[A-Za-z]") & ~candidate.rlike(NAME)
    for pattern in allowed:
        suspect &= ~candidate.rlike(pattern)
    return F.when(suspect, highest_entropy(candidate) > least).otherwise(False)


def _found(text: Column, allowed: Sequence[str]) -> dict[str, Column]:
    """The spans of each kind, in order of their start."""

    def long_enough(spans: Column, least: int) -> Column:
        return F.filter(spans, lambda span: F.char_length(span["value"]) >= least)

    found = {}
    for kind, pattern, group, least in PATTERNS:
        found[kind] = long_enough(match_spans(text, pattern, group), least)
    found["entropy"] = F.filter(match_spans(text, CANDIDATE), lambda span: _is_random(span["value"], allowed))
    return found


def secret_spans(
    docs: DataFrame, text_col: str = "text", allowed: Sequence[str] = ALLOWED, spans_col: str = "secrets"
) -> DataFrame:
    """``docs`` with ``spans_col``: the spans of likely secrets in each whole text, sorted.

    A span is a struct of ``start``, ``order``, ``kind`` and ``end`` (characters from 0,
    end exclusive).  Kinds are ``assign`` (a value given to a password, token
    or key), ``access`` (cloud access keys), ``hex`` (long hexadecimal
    digests) and ``entropy``: strings of 20 or more characters in which a sliding
    window is more random than its character class allows.  Paths and names made of
    words and numbers, and strings that match a pattern of ``allowed``, are no
    entropy finds; the other kinds stay.

    Null and empty texts have no secrets.  Each row is scanned alone, so
    repeated rows do not matter.  A column already named ``spans_col`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))

    def named(spans: Column, order: int, kind: str) -> Column:
        order, kind = F.lit(order).alias("order"), F.lit(kind).alias("kind")
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), order, kind, s["end"].alias("end")))

    spans = [named(found, order, kind) for order, (kind, found) in enumerate(_found(text, allowed).items())]
    return docs.withColumn(spans_col, F.array_sort(F.concat(*spans)))


def redact_secrets(
    docs: DataFrame, text_col: str = "text", mask: str = "[SECRET]", allowed: Sequence[str] = ALLOWED
) -> DataFrame:
    """``docs`` with every secret span of the texts replaced by ``mask``; overlapping spans get one mask.

    Texts without secrets, null ones included, stay as they are.
    """
    scanned = secret_spans(docs.withColumn("_text", F.col(text_col)), "_text", allowed, "_secrets")

    def after(end: Column, span: Column) -> Column:
        return F.greatest(end, span["end"])

    def cut(state: Column, span: Column) -> Column:
        """Keep what lies between the spans so far and this one, unless they touch."""
        kept = F.struct(state["end"].alias("start"), span["start"].alias("end"))
        apart = (span["start"] > state["end"]) | (state["end"] == 0)
        pieces = F.when(apart, F.concat(state["pieces"], F.array(kept))).otherwise(state["pieces"])
        return F.struct(after(state["end"], span).alias("end"), pieces.alias("pieces"))

    def masked(spans: Column, end: Column) -> Column:
        """The text from ``end`` to the last of the spans, which have a mask each.

        Finding a place in a text takes longer the farther it is from the start, so
        this part of the text is taken out first.
        """
        none = F.array().cast("array<struct<start:int,end:int>>")
        pieces = F.aggregate(spans, F.struct(end.alias("end"), none.alias("pieces")), cut, lambda state: state["pieces"])
        part = F.substring(F.col("_text"), end + 1, F.element_at(spans, -1)["start"] - end)

        def join(part: Column) -> Column:
            def piece(kept: Column) -> Column:
                return F.concat(F.substring(part, kept["start"] - end + 1, kept["end"] - kept["start"]), F.lit(mask))

            return F.array_join(F.transform(pieces, piece), "")

        return F.get(F.transform(F.array(part), join), F.lit(0))

    last = F.array_max(F.col("_secrets.end"))
    rest = F.substring(F.col("_text"), last + 1, F.char_length("_text"))
    text = F.concat(F.array_join(over_blocks(F.col("_secrets"), after, masked), ""), rest)
    redacted = F.when(F.size("_secrets") > 0, text).otherwise(F.col("_text"))
    return scanned.withColumn(text_col, redacted).select(docs.columns)


def document_secrets_at(spark: SparkSession, root: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = secret_spans(read_table(spark, root, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_pattern = F.filter("secrets", lambda span: span["kind"] != "entropy")
    return found.select(
        "doc_id",
        number("assign"),
        number("access"),
        number("hex"),
        F.sha2(listed(by_pattern), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
