"""Exact order statistics per group, without collecting a group's rows.

Rows are first counted per (group, value), which shrinks a hot group to its
distinct values, then a running count over the values ordered ascending finds the
value at each requested rank. Positions are integer expressions of the group size
n, so ceil(q * n) has no floating-point error.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def ceil_fraction(n: Column, num: int, den: int) -> Column:
    """ceil(n * num / den) in integer arithmetic."""
    top = n * num + (den - 1)
    return ((top - F.pmod(top, F.lit(den))) / den).cast("long")


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    positions: dict[str, Callable[[Column], Column]],
    step: float | None = None,
) -> DataFrame:
    """Per group: n (non-NULL values), distinct_values, min, max, and for each name in
    `positions` the value whose 1-based ascending rank is positions[name](n).

    One task orders a group's distinct values. Where they are many, give a `step`: only
    the values within one step are then ordered together, and steps are counted up first.
    """
    counted = df.filter(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_k"))
    counted = counted.withColumn("_step", F.floor(F.col(value) / step) if step else F.lit(0))
    steps = counted.groupBy(*by, "_step").agg(F.sum("_k").alias("_in_step"))
    whole = Window.partitionBy(*by)
    earlier = whole.orderBy("_step").rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.select(
        F.struct(*by, "_step").alias("_place"), F.coalesce(F.sum("_in_step").over(earlier), F.lit(0)).alias("_before"), F.sum("_in_step").over(whole).alias("_n")
    )
    running = Window.partitionBy(*by, "_step").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = counted.withColumn("_cum", F.sum("_k").over(running))
    same_place = F.lit(True)
    for c in (*by, "_step"):
        same_place &= F.col(c).eqNullSafe(F.col(f"_place.{c}"))
    ranked = summed.join(steps, same_place)
    picks = [F.min(F.when(F.col("_before") + F.col("_cum") >= pos(F.col("_n")), F.col(value))).alias(name) for name, pos in positions.items()]
    return ranked.groupBy(*by).agg(
        F.first("_n").alias("n"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        *picks,
    )
