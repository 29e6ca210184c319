"""Detail and summary reports over silver built from the order feed and the catalog.

Each function takes the Spark session and the folder holding the tables, and
returns a DataFrame; nothing is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from refinery.functions.numbers import cents, cents_to_money
from refinery.functions.times import utc_month
from refinery.jobs import common
from refinery.operators.clean import clean_orders, legacy_typed, orders_clean as clean_feed
from refinery.operators.enrich import catalog_clean as clean_catalog
from refinery.operators.enrich import enrich
from refinery.operators.jsonlines import json_orders
from refinery.operators.summary import customer_summary as summarise_customers
from refinery.operators.summary import spend_summary


def silver_build(spark: SparkSession, folder: str, as_of=common.REPORT_AS_OF) -> DataFrame:
    """Raw order rows cleaned and enriched from the catalog, in the silver layout."""
    return common.silver_feed(spark, folder, as_of).withColumn("id", F.col("id").cast("string"))


def customer_summary(spark: SparkSession, folder: str, as_of=common.REPORT_AS_OF) -> DataFrame:
    """Gold: orders, total spent and average order value per customer name."""
    return summarise_customers(silver_build(spark, folder, as_of), as_of=as_of)


def orders_clean(spark: SparkSession, folder: str, as_of=common.REPORT_AS_OF) -> DataFrame:
    """Standard export rows typed and cleaned, without the catalog join."""
    return clean_feed(common.order_feed(spark, folder), as_of)


def legacy_orders_clean(spark: SparkSession, folder: str, as_of=common.REPORT_AS_OF) -> DataFrame:
    """Legacy export rows cleaned through the header fallbacks."""
    typed = legacy_typed(common.legacy_feed(spark, folder))
    return clean_orders(typed, as_of).withColumn("id", F.col("id").cast("long"))


def json_orders_parse(spark: SparkSession, folder: str) -> DataFrame:
    """JSON Lines exports as order fields; malformed lines kept in corrupt_record."""
    return json_orders(common.json_lines(spark, folder))


def catalog_clean(spark: SparkSession, folder: str) -> DataFrame:
    """The product lookup table as the enrichment join sees it."""
    return clean_catalog(common.catalog(spark, folder))




def _money(col: str = "_c"):
    return cents_to_money(col)


def status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, orders, value and distinct customers per status as written."""
    s = silver_build(spark, folder)
    g = s.groupBy("status").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("id").alias("orders"),
        F.sum(cents("total_price")).alias("_c"),
        F.count_distinct("customer_name").alias("customers"),
    )
    return g.select("status", "rows", "orders", _money().alias("total_value"), "customers")


def supplier_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, units, products and customers per supplier, Unknown included."""
    s = silver_build(spark, folder)
    g = s.groupBy("supplier").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("id").alias("orders"),
        F.sum(cents("total_price")).alias("_c"),
        F.sum("quantity").cast("long").alias("units"),
        F.count_distinct("product").alias("products"),
        F.count_distinct("customer_name").alias("customers"),
    )
    return g.select("supplier", "rows", "orders", _money().alias("revenue"), "units", "products", "customers")


def category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and units per enriched category, counting rows categorised by the catalog."""
    e = common.enriched_feed(spark, folder).fillna({"category": "Uncategorized"})
    g = e.groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(cents("total_price")).alias("_c"),
        F.sum("quantity").cast("long").alias("units"),
        F.count_if(F.col("category_from_catalog")).alias("from_catalog"),
    )
    return g.select("category", "rows", _money().alias("revenue"), "units", "from_catalog")


def product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Units, revenue and customer reach per trimmed product, with catalog match flag."""
    e = common.enriched_feed(spark, folder)
    g = e.groupBy("product").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum(cents("total_price")).alias("_c"),
        F.count_distinct("customer_name").alias("customers"),
        F.max(F.col("catalog_match").cast("int")).cast("boolean").alias("matched"),
    )
    return g.select("product", "rows", "units", _money().alias("revenue"), "customers", "matched")


def top_customers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k customers with the largest total spend, ties by name in code-point order.

    The sort-with-limit runs as a per-partition top-k merged on one task, so only k
    rows per partition move; rank is numbered over those k rows.
    """
    gold = customer_summary(spark, folder).filter(F.col("customer_name").isNotNull() & F.col("total_spent").isNotNull())
    top = gold.orderBy(F.col("total_spent").desc(), F.col("customer_name").asc()).limit(k)
    w = Window.orderBy(F.col("total_spent").desc(), F.col("customer_name").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "customer_name", "total_spent", "total_orders"
    )


def customer_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The per-customer summary split by order status."""
    return spend_summary(silver_build(spark, folder), ["customer_name", "status"])


def customer_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The per-customer summary per UTC month in which the order files landed."""
    s = common.silver_feed(spark, folder, keep=("landed_at",)).withColumn("month", utc_month("landed_at"))
    return spend_summary(s, ["customer_name", "month"])


def gold_with_history(spark: SparkSession, folder: str, as_of=common.REPORT_AS_OF) -> DataFrame:
    """Per-customer summary over the enriched history plus new silver."""
    hist = common.history(spark, folder).select(*[F.col(c) for c in silver_build(spark, folder).columns])
    both = hist.unionByName(silver_build(spark, folder, as_of))
    return summarise_customers(both, as_of=as_of)


def gold_change_vs_history(spark: SparkSession, folder: str) -> DataFrame:
    """New, gone and changed customers between the history and the new order files."""

    def side(df: DataFrame, tag: str) -> DataFrame:
        g = df.groupBy("customer_name").agg(
            F.count("id").alias(f"{tag}_orders"), F.sum(cents("total_price")).alias(f"{tag}_c")
        )
        return g.withColumn(f"{tag}_here", F.lit(True))

    old = side(common.history(spark, folder), "old")
    new = side(silver_build(spark, folder), "new").withColumnRenamed("customer_name", "_new_name")
    j = old.join(new, old["customer_name"].eqNullSafe(new["_new_name"]), "full_outer")
    name = F.when(F.col("old_here").isNotNull(), F.col("customer_name")).otherwise(F.col("_new_name"))
    change = F.coalesce(F.col("new_c"), F.lit(0)) - F.coalesce(F.col("old_c"), F.lit(0))
    return j.select(
        name.alias("customer_name"),
        F.coalesce("old_orders", F.lit(0)).cast("long").alias("old_orders"),
        F.coalesce("new_orders", F.lit(0)).cast("long").alias("new_orders"),
        cents_to_money("old_c").alias("old_spent"),
        cents_to_money("new_c").alias("new_spent"),
        cents_to_money(change).alias("change"),
        F.when(F.col("old_here").isNull(), "new").when(F.col("new_here").isNull(), "gone").otherwise("both").alias("kind"),
    )


# DuckDB statements of what some of these reports return, over views named like the
# tables. Numbers are read with the same pattern as parse_number; line totals round
# half-up on the shortest decimal form of the product, as Spark's round does.
_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def clean_feed_sql(extra: tuple[str, ...] = ()) -> str:
    """The cleaning steps as DuckDB CTEs f, o, c over order_feed, carrying `extra`
    raw columns through unchanged."""
    more = "".join(f", {c}" for c in extra)
    return f"""
f AS (SELECT nullif(id, '') AS id, nullif(customer_name, '') AS customer_name, nullif(product, '') AS product,
             nullif(amount, '') AS amount, nullif(quantity, '') AS quantity, nullif(status, '') AS status{more}
      FROM order_feed),
o AS (SELECT id, trim(customer_name, ' ') AS customer_name, trim(product, ' ') AS product,
             CASE WHEN regexp_matches(amount, '{_NUMBER}') THEN TRY_CAST(trim(amount, ' ') AS DOUBLE) END AS amount,
             CASE WHEN regexp_matches(quantity, '{_NUMBER}')
                  THEN TRY_CAST(trunc(TRY_CAST(trim(quantity, ' ') AS DOUBLE)) AS INTEGER) END AS quantity,
             status{more}
      FROM f),
c AS (SELECT id, customer_name, product, amount, quantity,
             round(CAST(CAST(amount * quantity AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE AS total_price, status{more}
      FROM o)"""


_CLEAN_FEED_SQL = clean_feed_sql()

ORDERS_CLEAN_SQL = f"""WITH {_CLEAN_FEED_SQL}
SELECT id, customer_name, product, amount, quantity, total_price, status, '2026-07-01T00:00:00.000Z' AS processed_at FROM c"""

SILVER_BUILD_SQL = f"""WITH {_CLEAN_FEED_SQL},
k AS (SELECT trim(nullif(product, ''), ' ') AS product, nullif(category, '') AS category,
             nullif(supplier, '') AS supplier FROM product_catalog)
SELECT c.id, c.customer_name, c.product, coalesce(k.category, c.status, 'General') AS category,
       coalesce(k.supplier, 'Unknown') AS supplier, c.amount, c.quantity, c.total_price, c.status,
       '2026-07-01T00:00:00.000Z' AS processed_at
FROM c LEFT JOIN k ON c.product = k.product"""

CUSTOMER_SUMMARY_SQL = f"""WITH s AS ({SILVER_BUILD_SQL}),
g AS (SELECT customer_name, count(id) AS total_orders, count(total_price) AS n,
             sum(CAST(round(total_price * 100) AS BIGINT)) AS cents
      FROM s GROUP BY customer_name)
SELECT customer_name, total_orders, CAST(cents AS DOUBLE) / 100 AS total_spent,
       CAST(sign(cents) * ((2 * abs(cents) + n) // nullif(2 * n, 0)) AS DOUBLE) / 100 AS avg_order_value,
       '2026-07-01T00:00:00.000Z' AS last_updated
FROM g"""

STATUS_SUMMARY_SQL = f"""WITH s AS ({SILVER_BUILD_SQL})
SELECT status, count(*) AS rows, count(id) AS orders,
       CAST(sum(CAST(round(total_price * 100) AS BIGINT)) AS DOUBLE) / 100 AS total_value,
       count(DISTINCT customer_name) AS customers
FROM s GROUP BY status"""

SUPPLIER_REVENUE_SQL = f"""WITH s AS ({SILVER_BUILD_SQL})
SELECT supplier, count(*) AS rows, count(id) AS orders,
       CAST(sum(CAST(round(total_price * 100) AS BIGINT)) AS DOUBLE) / 100 AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT product) AS products,
       count(DISTINCT customer_name) AS customers
FROM s GROUP BY supplier"""


def supplier_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Order value less the catalog's unit costs per supplier, with the rows sold at a loss.

    Only rows with a line total and a unit cost count. A refund returns the goods, so its
    cost is negative too.
    """
    rows = enrich(common.cleaned_feed(spark, folder), common.catalog(spark, folder), carry=("unit_cost",))
    cost = cents(F.round(F.col("unit_cost") * F.col("quantity"), 2)) * F.when(F.col("amount") < 0, -1).otherwise(1)
    costed = rows.select("supplier", cents("total_price").alias("value"), cost.alias("cost")).dropna(subset=["value", "cost"])
    sums = costed.groupBy("supplier").agg(
        F.count("*").alias("costed_rows"), F.sum("value").alias("value"), F.sum("cost").alias("cost"), F.count_if((F.col("value") > 0) & (F.col("value") < F.col("cost"))).alias("loss_rows")
    )
    money = [cents_to_money(c).alias(name) for name, c in (("revenue", F.col("value")), ("cost", F.col("cost")), ("margin", F.col("value") - F.col("cost")))]
    return sums.select("supplier", "costed_rows", *money, "loss_rows")
