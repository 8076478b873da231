"""Text helpers for the file drops: decoding, line splitting, tag tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The tokenizer's delimiter: a whitespace character, the shortest run of
# characters (no line separators) up to the next whitespace, and that one.
TAG_DELIMITER = r"\s.*?\s"
# One markup tag: '<', one or more characters other than '<' and '>', '>'.
MARKUP_TAG = r"<[^<>]+>"
# Line terminators: CRLF, a lone CR, or LF.
LINE_BREAK = r"\r\n|\r|\n"
# Characters that Java's '.' does not match inside a line.
_LINE_SEPARATORS = r"[\x{0085}\x{2028}\x{2029}]"
_MICROS_PER_DAY = 86_400_000_000


def decode_utf8(body: Column) -> Column:
    """Bytes to text; each maximal invalid UTF-8 sequence becomes U+FFFD."""
    return F.make_valid_utf8(body.cast("string"))


def split_lines(text: Column) -> Column:
    """Array of the lines of a text, cut at LF, CRLF or a lone CR.

    A byte-order mark at the very start is dropped, a final terminator does
    not start another line, and an empty text has no lines.
    """
    no_bom = F.regexp_replace(text, r"\A\x{FEFF}", "")
    body = F.regexp_replace(no_bom, r"(\r\n|\r|\n)\z", "")
    return F.when(no_bom == "", F.array().cast("array<string>")).otherwise(
        F.split(body, LINE_BREAK, -1)
    )


def tag_pieces(line: Column) -> Column:
    """Non-empty pieces of a line cut at the tokenizer's delimiter."""
    return F.filter(F.split(line, TAG_DELIMITER, -1), lambda piece: piece != "")


def is_tag_shaped(piece: Column) -> Column:
    """A piece that starts with '<', ends with '>' and has no line separator."""
    return (
        (F.length(piece) >= 2)
        & piece.startswith("<")
        & piece.endswith(">")
        & ~piece.rlike(_LINE_SEPARATORS)
    )


def markup_tags(line: Column) -> Column:
    """Every non-overlapping ``<...>`` tag of a line (markup mode)."""
    return F.regexp_extract_all(line, F.lit(MARKUP_TAG), 0)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def glob_to_regex(mask: str) -> str:
    """Translate a glob for one path segment into an anchored Java regex.

    ``*`` is any run of characters without ``/``, ``?`` one character,
    ``[...]`` a class (``[!...]`` or ``[^...]`` negated), ``{a,b}``
    alternatives and ``\\`` escapes the next character.
    """
    out: list[str] = []
    i, depth = 0, 0
    while i < len(mask):
        ch = mask[i]
        if ch == "\\" and i + 1 < len(mask):
            out.append(_escape(mask[i + 1]))
            i += 2
            continue
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        elif ch == "[":
            end = mask.find("]", i + 2 if i + 1 < len(mask) and mask[i + 1] in "!^" else i + 1)
            if end == -1:
                out.append(r"\[")
            else:
                body = mask[i + 1 : end]
                if body[:1] in ("!", "^"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = end
        elif ch == "{":
            depth += 1
            out.append("(?:")
        elif ch == "}" and depth:
            depth -= 1
            out.append(")")
        elif ch == "," and depth:
            out.append("|")
        else:
            out.append(_escape(ch))
        i += 1
    return "^" + "".join(out) + "$"


def _escape(ch: str) -> str:
    return "\\" + ch if ch in r".^$|?*+()[]{}\/" else ch


# Latin capitals and small letters that look like Cyrillic ones, and the
# Cyrillic letters they stand for, position by position.
LATIN_LOOKALIKES = "ABCEHKMOPTXYaceopxy"
CYRILLIC_ORIGINALS = "АВСЕНКМОРТХУасеорху"


def fold_person_name(name: Column) -> Column:
    """A comparison key for a full name that undoes common disfigurements.

    Latin look-alike letters become Cyrillic, case is folded, ``ё`` becomes
    ``е``, a decomposed ``й`` (``и`` + U+0306) is composed, and runs of
    whitespace collapse to one space with none at the ends.
    """
    key = F.translate(name, LATIN_LOOKALIKES, CYRILLIC_ORIGINALS)
    key = F.lower(key)
    key = F.regexp_replace(key, "\u0438\u0306", "\u0439")
    key = F.translate(key, "ё", "е")
    return F.trim(F.regexp_replace(key, r"\s+", " "))
