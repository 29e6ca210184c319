"""Approximate dashboards: sketch-based distinct counts, quantiles and frequent items.

Each sketch is merged map-side, so every group ships one fixed-size sketch per task
instead of its rows. Accuracy parameters are chosen well inside the stated bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.text import blank_to_null, trim_spaces
from refinery.functions.times import utc_date
from refinery.jobs import common
from refinery.jobs.silver import customer_summary, silver_build
from refinery.sources.tables import stored

# HyperLogLog++ relative standard deviation: 1%, so a 5% error is a 5-sigma event.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / 10_000, far inside 0.01 n.
QUANTILE_ACCURACY = 10_000


def approx_customers_per_status(spark: SparkSession, folder: str) -> DataFrame:
    """Exact rows and approximate distinct customers per status."""
    return silver_build(spark, folder).groupBy("status").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("customer_name", DISTINCT_RSD).cast("double").alias("customers_approx"),
    )


def approx_daily_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Exact rows and approximate distinct trimmed customer names per landing date."""
    feed = common.order_feed(spark, folder)
    name = trim_spaces(blank_to_null(F.col("customer_name")))
    named = F.when(name != "", name)
    return feed.groupBy(utc_date("landed_at").alias("landed_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(named, DISTINCT_RSD).cast("double").alias("customers_approx"),
    )


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Count, approximate median and 90th percentile of line totals per supplier."""
    s = silver_build(spark, folder).filter(F.col("total_price").isNotNull())
    q = F.percentile_approx("total_price", [0.5, 0.9], QUANTILE_ACCURACY)
    g = s.groupBy("supplier").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select("supplier", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_spend_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate deciles 1..9 of customer total spend (one sketch over all customers)."""
    gold = customer_summary(spark, folder).filter(F.col("total_spent").isNotNull())
    qs = [d / 10 for d in range(1, 10)]
    one = gold.agg(F.percentile_approx("total_spent", qs, QUANTILE_ACCURACY).alias("_q"))
    return one.select(F.posexplode("_q").alias("_i", "value")).select(
        (F.col("_i") + 1).cast("int").alias("decile"), "value"
    )


def approx_top_products(spark: SparkSession, folder: str, s: float = 0.01) -> DataFrame:
    """Products ordered on at least a fraction s of the non-empty product rows.

    Counting runs as a hash aggregation with map-side combining: each task emits one
    (product, count) pair per product it saw, so the shuffle is bounded by the number
    of distinct products per task, and the counts returned are exact, which is within
    any error bound. N is a scalar subquery over the same per-product counts.
    """
    feed = common.order_feed(spark, folder)
    product = trim_spaces(blank_to_null(F.col("product")))
    rows = feed.select(product.alias("product")).filter(F.col("product").isNotNull() & (F.col("product") != ""))
    counts = rows.groupBy("product").agg(F.count(F.lit(1)).alias("rows_approx"))
    total = counts.agg(F.sum("rows_approx")).scalar()
    return counts.filter(F.col("rows_approx") >= total * F.lit(s)).select("product", "rows_approx")


#: Items that a frequency summary tracks. Its counts are off by 3.5 / 16,384 of all rows at most.
SUMMARY_ITEMS = 10_000


def monthly_product_summaries(feed: DataFrame) -> DataFrame:
    """(period, n, summary): per UTC month of landing, the rows with a product and a summary
    of the frequent ones, whose size doesn't grow with the number of products."""
    product = trim_spaces(blank_to_null(F.col("product")))
    rows = feed.select(F.date_format(utc_date("landed_at"), "yyyy-MM").alias("period"), product.alias("product")).filter("product != ''")
    return rows.groupBy("period").agg(F.count("*").alias("n"), F.expr(f"approx_top_k_accumulate(product, {SUMMARY_ITEMS})").alias("summary"))


def approx_top_products_sketch(spark: SparkSession, folder: str, s: float = 0.01) -> DataFrame:
    """Products on at least a fraction s of the rows, per month and overall ('all').

    The months' summaries are stored, and the overall answer merges them without reading
    the orders again. Every product at or above s is returned and none below s - 0.001;
    the counts are right to 0.001 of the period's rows.
    """
    months = stored(monthly_product_summaries(common.order_feed(spark, folder)), "product-summaries")
    merged = months.agg(F.lit("all").alias("period"), F.sum("n").alias("n"), F.expr(f"approx_top_k_combine(summary, {SUMMARY_ITEMS})").alias("summary"))
    most = min(SUMMARY_ITEMS, int(1 / max(s - 0.001, 1 / SUMMARY_ITEMS)) + 1)
    found = months.union(merged.filter("n > 0")).select("period", "n", F.expr(f"inline(approx_top_k_estimate(summary, {most}))"))
    return found.filter(F.col("count") >= (s - 0.0005) * F.col("n")).select("period", F.col("item").alias("product"), F.col("count").alias("rows_approx"))
