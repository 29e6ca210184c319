"""Number parsing and exact money arithmetic on columns.

Money is carried as double in the detail layout, as in the original job, but every
aggregate runs over integer cents so that sums and averages do not depend on
summation order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from refinery.functions.text import col_of

# A decimal or scientific number with optional sign and outer ASCII white space.
# 'n/a', '$12.30', '12,30', 'NaN', 'Infinity' and Java suffixes such as '1d' fail it.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def is_number_text(c: Column | str) -> Column:
    """True when the text reads as a decimal or scientific number."""
    return col_of(c).cast("string").rlike(NUMBER_PATTERN)


def parse_number(c: Column | str) -> Column:
    """Text (or an already numeric column) as double; NULL when it is not a number."""
    text = col_of(c).cast("string")
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def parse_whole(c: Column | str) -> Column:
    """The number truncated toward zero as int; NULL when unreadable or out of range."""
    return parse_number(c).try_cast("int")


def is_unreadable(c: Column | str) -> Column:
    """Non-NULL, non-empty text that is not a number (the quarantine rule)."""
    text = col_of(c).cast("string")
    return text.isNotNull() & (text != "") & ~text.rlike(NUMBER_PATTERN)


def line_total(amount: Column | str, quantity: Column | str, scale: int = 2) -> Column:
    """amount x quantity rounded half-up to `scale` places; NULL if either is NULL."""
    return F.round(col_of(amount) * col_of(quantity), scale)


def cents(c: Column | str) -> Column:
    """A money double as exact whole cents (NaN and amounts from 10^26 on give NULL)."""
    return (col_of(c).try_cast(DecimalType(28, 2)) * F.lit(100)).try_cast(DecimalType(28, 0))


def cents_to_money(total_cents: Column | str) -> Column:
    """Integer cents back to a double amount."""
    return col_of(total_cents).cast("double") / F.lit(100.0)


def average_cents(total_cents: Column | str, n: Column | str) -> Column:
    """total / n rounded half away from zero to whole cents, as a double amount.

    Exact arithmetic only: sign(C) * floor((2|C| + n) / 2n). NULL when n is 0.
    """
    c = col_of(total_cents).cast(DecimalType(38, 0))
    k = col_of(n).cast("long")
    num = F.abs(c) * 2 + k
    den = F.nullif(k * 2, F.lit(0))
    whole = (num - num % den) / den
    return F.when(k > 0, cents_to_money(F.when(c < 0, -whole).otherwise(whole)))
