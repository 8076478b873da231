"""Column-level building blocks: money rounding, strict parsing, text helpers."""

from kopek.functions.money import MONEY, TOTAL, to_money
from kopek.functions.parsing import (
    CONTRACT_COLUMNS,
    contract_field_count,
    is_blank_line,
    parse_day_first_date,
    parse_plain_number,
)
from kopek.functions.text import (
    decode_utf8,
    fold_person_name,
    glob_to_regex,
    is_tag_shaped,
    markup_tags,
    split_lines,
    tag_pieces,
    utc_date,
)

__all__ = [
    "MONEY",
    "TOTAL",
    "to_money",
    "CONTRACT_COLUMNS",
    "contract_field_count",
    "is_blank_line",
    "parse_day_first_date",
    "parse_plain_number",
    "decode_utf8",
    "fold_person_name",
    "glob_to_regex",
    "is_tag_shaped",
    "markup_tags",
    "split_lines",
    "tag_pieces",
    "utc_date",
]
