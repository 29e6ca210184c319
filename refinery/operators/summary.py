"""Per-group money summaries over silver (the gold layout and its variants).

All of them are one hash aggregation with map-side partial aggregation, so a hot
customer or status is combined inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.functions.numbers import average_cents, cents, cents_to_money
from refinery.functions.times import stamp

GOLD_COLUMNS = ("customer_name", "total_orders", "total_spent", "avg_order_value", "last_updated")


def spend_parts(total_price: str = "total_price", id_col: str | None = "id") -> list[Column]:
    """Partial aggregates from which totals and averages are exact: count of ids,
    integer cent sum and count of priced rows."""
    parts = [
        F.sum(cents(total_price)).alias("_cents"),
        F.count(cents(total_price)).alias("_priced"),
    ]
    if id_col is not None:
        parts.insert(0, F.count(id_col).alias("total_orders"))
    return parts


def spend_summary(
    detail: DataFrame,
    by: Sequence[str],
    extra: Sequence[Column] = (),
    with_average: bool = True,
    spent_name: str = "total_spent",
) -> DataFrame:
    """Group detail rows by `by`: total_orders, total_spent (exact cents, NULL when
    no totals) and avg_order_value (half away from zero to cents)."""
    grouped = detail.groupBy(*by).agg(*spend_parts(), *extra)
    extra_names = [c for c in grouped.columns if c not in (*by, "total_orders", "_cents", "_priced")]
    out = [*by, "total_orders", cents_to_money("_cents").alias(spent_name)]
    if with_average:
        out.append(average_cents("_cents", "_priced").alias("avg_order_value"))
    return grouped.select(*out, *extra_names)


def customer_summary(silver: DataFrame, by: str = "customer_name", as_of: datetime | str | None = None) -> DataFrame:
    """Gold: one row per customer name (NULL is one group), with the run stamp."""
    return spend_summary(silver, [by]).withColumn("last_updated", stamp(as_of)).select(
        F.col(by).alias("customer_name") if by != "customer_name" else "customer_name",
        "total_orders",
        "total_spent",
        "avg_order_value",
        "last_updated",
    )


def run_totals(archive: DataFrame) -> DataFrame:
    """Per run (processed_at): rows, orders with an id, distinct customers and exact total value."""
    runs = archive.groupBy("processed_at").agg(
        F.count("*").alias("rows"), F.count("id").alias("orders"), F.count_distinct("customer_name").alias("customers"), F.sum(cents("total_price")).alias("_c")
    )
    return runs.select("processed_at", "rows", "orders", "customers", cents_to_money("_c").alias("total_value"))
