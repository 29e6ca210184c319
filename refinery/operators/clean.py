"""Cleaning raw order rows: header fallbacks, typed numbers, trimmed keys, run stamp.

Order exports arrive with different headers. Columns are resolved by name, case
insensitively, and a missing column falls back to another column or a constant.
Fallbacks apply to a missing *column*, never to a NULL *value*: a NULL quantity stays
NULL. The whole clean step is one projection over the raw columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from refinery.functions.numbers import line_total, parse_number, parse_whole
from refinery.functions.text import blank_to_null, trim_spaces
from refinery.functions.times import stamp

CUSTOMER_CANDIDATES = ("customer_name", "customer_id", "id")
STATUS_CANDIDATES = ("status", "category")
DEFAULT_STATUS = "COMPLETED"
DEFAULT_QUANTITY = 1
DEFAULT_AMOUNT = 0.0

ORDER_COLUMNS = ("id", "customer_name", "product", "amount", "quantity", "total_price", "status", "processed_at")


class MissingColumnError(ValueError):
    """Raised when an export lacks a column that has no fallback."""


def find_column(df: DataFrame, candidates: Sequence[str]) -> str | None:
    """The actual name of the first candidate present in df, compared case-insensitively."""
    by_lower = {}
    for name in df.columns:
        by_lower.setdefault(name.lower(), name)
    for cand in candidates:
        if cand.lower() in by_lower:
            return by_lower[cand.lower()]
    return None


def _text(df: DataFrame, name: str) -> Column:
    """A raw column with empty text read as NULL (other types pass through)."""
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, StringType):
        return blank_to_null(c)
    return c


def resolve_order_columns(df: DataFrame) -> dict[str, str | None]:
    """Which raw column feeds each order field; None means the default applies."""
    customer = find_column(df, CUSTOMER_CANDIDATES)
    if customer is None:
        raise MissingColumnError(f"none of the customer columns {CUSTOMER_CANDIDATES} is present")
    product = find_column(df, ("product",))
    if product is None:
        raise MissingColumnError("column 'product' is missing")
    return {
        "id": find_column(df, ("id",)) or customer,
        "customer_name": customer,
        "product": product,
        "amount": find_column(df, ("amount",)),
        "quantity": find_column(df, ("quantity",)),
        "status": find_column(df, STATUS_CANDIDATES),
    }


def standard_columns(raw: DataFrame) -> DataFrame:
    """The raw rows under the standard order columns, with this header's fallbacks applied.

    Exports with different headers can then be combined without losing what each of them lacks.
    """
    defaults = {"amount": DEFAULT_AMOUNT, "quantity": DEFAULT_QUANTITY, "status": DEFAULT_STATUS}
    return raw.select(*[(F.col(f"`{name}`") if name else F.lit(defaults[field])).alias(field) for field, name in resolve_order_columns(raw).items()])


def clean_orders(raw: DataFrame, as_of: datetime | str | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Raw export rows -> typed order rows (one row per input row, extra columns dropped).

    id keeps its read type (a fallback id is the customer value before trimming);
    customer_name and product lose outer spaces; amount and quantity are read as
    numbers (unreadable text is NULL, quantity truncated toward zero); total_price is
    amount x quantity to cents; status is kept as written; processed_at is the run stamp.
    `keep` names extra raw columns to carry through (for example source_file).
    """
    src = resolve_order_columns(raw)
    amount = parse_number(_text(raw, src["amount"])) if src["amount"] else F.lit(DEFAULT_AMOUNT)
    quantity = parse_whole(_text(raw, src["quantity"])) if src["quantity"] else F.lit(DEFAULT_QUANTITY)
    status = _text(raw, src["status"]).cast("string") if src["status"] else F.lit(DEFAULT_STATUS)
    typed = raw.select(
        _text(raw, src["id"]).alias("id"),
        trim_spaces(_text(raw, src["customer_name"]).cast("string")).alias("customer_name"),
        trim_spaces(_text(raw, src["product"]).cast("string")).alias("product"),
        amount.cast("double").alias("amount"),
        quantity.cast("int").alias("quantity"),
        status.alias("status"),
        *[F.col(f"`{k}`") for k in keep],
    )
    return typed.select(
        "id",
        "customer_name",
        "product",
        "amount",
        "quantity",
        line_total("amount", "quantity").alias("total_price"),
        "status",
        stamp(as_of).alias("processed_at"),
        *keep,
    )


def orders_clean(order_feed: DataFrame, as_of: datetime | str | None = None) -> DataFrame:
    """Standard exports cleaned without the catalog join, id kept as text."""
    return clean_orders(order_feed, as_of).withColumn("id", F.col("id").cast("string"))


def legacy_typed(legacy: DataFrame) -> DataFrame:
    """Legacy exports as a typed CSV read gives them: digit-only ids become whole numbers."""
    id_col = find_column(legacy, ("id",))
    if id_col is None or not isinstance(legacy.schema[id_col].dataType, StringType):
        return legacy
    return legacy.withColumn(id_col, F.trim(blank_to_null(F.col(f"`{id_col}`"))).try_cast("long"))
