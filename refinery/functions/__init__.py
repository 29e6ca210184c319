"""Column-level building blocks. Everything here is a built-in Spark expression
except the Unicode normal form, which has no built-in equivalent."""

from refinery.functions.numbers import (
    NUMBER_PATTERN,
    average_cents,
    cents,
    cents_to_money,
    is_number_text,
    is_unreadable,
    line_total,
    parse_number,
    parse_whole,
)
from refinery.functions.text import blank_to_null, clean_text, is_blank, name_normal_form, trim_spaces
from refinery.functions.times import (
    resolve_as_of,
    seconds_between,
    stamp,
    stamp_text,
    utc_date,
    utc_hour_start,
    utc_month,
)

__all__ = [
    "NUMBER_PATTERN",
    "average_cents",
    "blank_to_null",
    "cents",
    "cents_to_money",
    "clean_text",
    "is_blank",
    "is_number_text",
    "is_unreadable",
    "line_total",
    "name_normal_form",
    "parse_number",
    "parse_whole",
    "resolve_as_of",
    "seconds_between",
    "stamp",
    "stamp_text",
    "trim_spaces",
    "utc_date",
    "utc_hour_start",
    "utc_month",
]
