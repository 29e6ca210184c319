"""Ingestion monitoring and data-quality reports over the raw order tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.numbers import NUMBER_PATTERN, cents, cents_to_money, is_unreadable, line_total, parse_number, parse_whole
from refinery.functions.text import blank_to_null, is_blank, name_normal_form, trim_spaces
from refinery.functions.times import utc_date
from refinery.jobs import common
from refinery.jobs.silver import clean_feed_sql
from refinery.operators.clean import clean_orders
from refinery.operators.clean import orders_clean as clean_feed
from refinery.operators.enrich import catalog_clean
from refinery.operators.jsonlines import key_sets, parse_lines
from refinery.operators.matching import nearest_names
from refinery.operators.stats import ceil_fraction, exact_quantiles
from refinery.operators.upsert import current_orders, merge_into_table, order_versions
from refinery.sources.tables import read_table, scratch_dir, stored


def _line_total():
    """total_price of a raw feed row as silver computes it, without the catalog join."""
    return line_total(parse_number(blank_to_null(F.col("amount"))), parse_whole(blank_to_null(F.col("quantity"))))


def _trimmed_products(df: DataFrame, col: str = "product") -> DataFrame:
    t = trim_spaces(blank_to_null(F.col(col)))
    return df.select(t.alias("product")).filter(F.col("product").isNotNull() & (F.col("product") != ""))


def daily_landed_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Files, rows, orders and order value per UTC landing date."""
    feed = common.order_feed(spark, folder)
    cleaned = feed.select(
        utc_date("landed_at").alias("landed_date"),
        "source_file",
        blank_to_null(F.col("id")).alias("id"),
        _line_total().alias("total_price"),
    )
    g = cleaned.groupBy("landed_date").agg(
        F.count_distinct("source_file").alias("files"),
        F.count(F.lit(1)).alias("rows"),
        F.count("id").alias("orders"),
        F.sum(cents("total_price")).alias("_c"),
    )
    return g.select("landed_date", "files", "rows", "orders", cents_to_money("_c").alias("revenue"))


def file_load_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: rows, missing ids, unreadable numbers and order value."""
    feed = common.order_feed(spark, folder)
    total = _line_total()
    g = feed.groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(blank_to_null(F.col("id")).isNull()).alias("null_id"),
        F.count_if(is_unreadable("amount")).alias("bad_amount"),
        F.count_if(is_unreadable("quantity")).alias("bad_quantity"),
        F.sum(cents(total)).alias("_c"),
    )
    return g.select("source_file", "landed_at", "rows", "null_id", "bad_amount", "bad_quantity", cents_to_money("_c").alias("value"))


def order_parse_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows whose amount or quantity text cannot be read as a number."""
    feed = common.order_feed(spark, folder)
    bad_a, bad_q = is_unreadable("amount"), is_unreadable("quantity")
    return feed.filter(bad_a | bad_q).select(
        "source_file",
        "id",
        "amount",
        "quantity",
        F.when(bad_a & bad_q, "both").when(bad_a, "amount").otherwise("quantity").alias("reason"),
    )


def customer_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    """First and last landing, files, active days and rows per trimmed customer name."""
    feed = common.order_feed(spark, folder).withColumn("customer_name", trim_spaces(blank_to_null(F.col("customer_name"))))
    named = feed.filter(F.col("customer_name").isNotNull() & (F.col("customer_name") != ""))
    return named.groupBy("customer_name").agg(
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
        F.count_distinct("source_file").alias("files"),
        F.count_distinct(utc_date("landed_at")).alias("active_days"),
        F.count(F.lit(1)).alias("rows"),
    )


def product_price_range(spark: SparkSession, folder: str) -> DataFrame:
    """Spread of unit prices per product: extremes, lower median, distinct prices."""
    feed = common.order_feed(spark, folder).select(
        trim_spaces(blank_to_null(F.col("product"))).alias("product"),
        parse_number(blank_to_null(F.col("amount"))).alias("amount"),
    )
    priced = feed.filter(F.col("product").isNotNull() & (F.col("product") != ""))
    q = exact_quantiles(priced, ["product"], "amount", {"median_amount": lambda n: ceil_fraction(n, 1, 2)})
    return q.select(
        "product",
        F.col("n").alias("priced_rows"),
        F.col("min_value").alias("min_amount"),
        F.col("max_value").alias("max_amount"),
        "median_amount",
        F.col("distinct_values").alias("distinct_amounts"),
    )


def unmatched_products(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered products with no catalog entry, their rows and value, and whether a
    catalog entry matches when case is ignored."""
    cleaned = clean_feed(common.order_feed(spark, folder))
    orders = cleaned.filter(F.col("product").isNotNull() & (F.col("product") != ""))
    per_product = orders.groupBy("product").agg(
        F.count(F.lit(1)).alias("order_rows"), F.sum(cents("total_price")).alias("_c")
    )
    keys = catalog_clean(common.catalog(spark, folder)).select("product").filter(F.col("product").isNotNull()).distinct()
    unmatched = per_product.join(keys, "product", "left_anti")
    lowered = keys.select(F.lower("product").alias("_low")).distinct().withColumn("case_match", F.lit(True))
    j = unmatched.join(lowered, F.lower(unmatched["product"]) == lowered["_low"], "left")
    return j.select(
        "product", "order_rows", cents_to_money("_c").alias("line_value"), F.coalesce("case_match", F.lit(False)).alias("case_match")
    )


def product_match_suggestions(spark: SparkSession, folder: str, max_distance: int = 3) -> DataFrame:
    """For each ordered product without a catalog entry, the catalog product it was probably meant to be."""
    unmatched = stored(unmatched_products(spark, folder).select("product", "order_rows"), "unmatched")
    found = nearest_names(unmatched.select(F.col("product").alias("name")), _trimmed_products(common.catalog(spark, folder)).withColumnRenamed("product", "name"), max_distance)
    return unmatched.join(found.withColumnRenamed("name", "product"), "product", "left")


def catalog_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog products that no order export mentions."""
    feed = _trimmed_products(common.order_feed(spark, folder))
    legacy = _trimmed_products(common.legacy_feed(spark, folder))
    js = parse_lines(common.json_lines(spark, folder), keep=())
    js_products = _trimmed_products(js.filter(F.col("corrupt_record").isNull()))
    ordered = feed.unionByName(legacy).unionByName(js_products).distinct()
    cat = catalog_clean(common.catalog(spark, folder)).filter(F.col("product").isNotNull())
    per_key = cat.groupBy("product").agg(F.count(F.lit(1)).alias("catalog_rows"))
    return per_key.join(ordered, "product", "left_anti")


def catalog_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog keys on two or more rows, which multiply orders in the join."""
    cat = catalog_clean(common.catalog(spark, folder)).filter(F.col("product").isNotNull())
    distinct_rows = cat.groupBy("product", "category", "supplier", "unit_cost").agg(F.count(F.lit(1)).alias("_k"))
    g = distinct_rows.groupBy("product").agg(
        F.sum("_k").alias("catalog_rows"),
        F.count_distinct("supplier").alias("suppliers"),
        F.count_distinct("category").alias("categories"),
        F.count(F.lit(1)).alias("_distinct"),
    )
    return g.filter(F.col("catalog_rows") >= 2).select(
        "product", "catalog_rows", "suppliers", "categories", (F.col("catalog_rows") - F.col("_distinct")).alias("exact_repeats")
    )


def duplicate_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids on more than one raw row: exact repeats versus conflicting versions."""
    feed = common.order_feed(spark, folder).filter(F.col("id").isNotNull())
    version = ["customer_name", "product", "amount", "quantity", "status"]
    full = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("_k"))
    g = full.groupBy("id").agg(
        F.sum("_k").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("source_file").alias("files"),
        F.count_distinct(F.struct(*version)).alias("versions"),
    )
    return g.filter(F.col("rows") >= 2)


REPEAT_TABLES = ("order_feed", "order_feed_legacy", "order_json_lines", "product_catalog", "object_arrivals", "enriched_history")


def repeated_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct rows and fully repeated rows per raw table, one aggregation each."""
    parts = []
    for name in REPEAT_TABLES:
        t = read_table(spark, folder, name)
        per_row = t.groupBy(*t.columns).agg(F.count(F.lit(1)).alias("_k"))
        parts.append(
            per_row.agg(F.sum("_k").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")).select(
                F.lit(name).alias("table_name"),
                F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                "distinct_rows",
                (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).cast("long").alias("repeated"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


PROFILE_COLUMNS = ("id", "customer_name", "product", "amount", "quantity", "status", "channel", "source_file")


def order_feed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, blanks, distinct values and longest value of each text column of the feed."""
    feed = common.order_feed(spark, folder)
    long = feed.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in PROFILE_COLUMNS])
        ).alias("_p")
    ).select("_p.column_name", "_p.v")
    per_value = long.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("_k"))
    g = per_value.groupBy("column_name").agg(
        F.sum(F.when(F.col("v").isNull(), F.col("_k")).otherwise(0)).alias("nulls"),
        F.sum(F.when(is_blank("v"), F.col("_k")).otherwise(0)).alias("blanks"),
        F.count("v").alias("distinct_values"),
        F.max(F.char_length("v")).cast("int").alias("max_length"),
    )
    return g.select(
        "column_name",
        F.col("nulls").cast("long").alias("nulls"),
        F.coalesce(F.col("blanks"), F.lit(0)).cast("long").alias("blanks"),
        "distinct_values",
        "max_length",
    )


def json_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Which top-level key sets the JSON lines carry, with line and file counts."""
    ks = key_sets(common.json_lines(spark, folder))
    return ks.groupBy("key_set").agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("source_file").alias("files"))


def customer_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Spellings that share one normal form (case, white space, Unicode form)."""
    names = common.order_feed(spark, folder).filter(F.col("customer_name").isNotNull())
    per_spelling = names.groupBy("customer_name").agg(F.count(F.lit(1)).alias("_k"))
    normed = per_spelling.withColumn("norm_name", name_normal_form("customer_name")).filter(F.col("norm_name") != "")
    g = normed.groupBy("norm_name").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("_k").alias("rows"),
        F.min_by("customer_name", F.struct(-F.col("_k"), F.col("customer_name"))).alias("top_spelling"),
    )
    return g.filter(F.col("spellings") >= 2)


def silver_upsert_by_id(spark: SparkSession, folder: str, loads: int = 3) -> DataFrame:
    """One current cleaned row per order id, from a stored table into which the order files
    are merged in several loads; later files replace earlier versions."""
    return current_orders(spark, _merged_in_loads(spark, folder, loads, ("id",)))


def order_version_history(spark: SparkSession, folder: str, loads: int = 3) -> DataFrame:
    """Every version of each order with the time span in which it held, from a stored history
    to which the order files are added in several loads."""
    return order_versions(spark, _merged_in_loads(spark, folder, loads, ("id", "landed_at")))


def _merged_in_loads(spark: SparkSession, folder: str, loads: int, by: tuple[str, ...]) -> str:
    feed, table = common.order_feed(spark, folder), scratch_dir(spark, "orders")
    for load in range(loads):
        merge_into_table(feed.filter(F.pmod(F.xxhash64("source_file"), F.lit(loads)) == load), table, by=by)
    return table


# DuckDB statements of what two ingestion reports return; dates are UTC dates.
DAILY_LANDED_REVENUE_SQL = f"""WITH {clean_feed_sql(("source_file", "landed_at"))}
SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landed_date, count(DISTINCT source_file) AS files,
       count(*) AS rows, count(id) AS orders,
       CAST(sum(CAST(round(total_price * 100) AS BIGINT)) AS DOUBLE) / 100 AS revenue
FROM c GROUP BY 1"""

FILE_LOAD_STATS_SQL = f"""WITH {clean_feed_sql(("source_file", "landed_at"))},
r AS (SELECT source_file, min(landed_at) AS landed_at, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS null_id,
             CAST(sum(round(total_price * 100)) AS BIGINT) AS cents FROM c GROUP BY source_file),
b AS (SELECT source_file,
             count(*) FILTER (WHERE amount <> '' AND NOT regexp_matches(amount, '{NUMBER_PATTERN}')) AS bad_amount,
             count(*) FILTER (WHERE quantity <> '' AND NOT regexp_matches(quantity, '{NUMBER_PATTERN}')) AS bad_quantity
      FROM order_feed GROUP BY source_file)
SELECT r.source_file, r.landed_at, r.rows, r.null_id, b.bad_amount, b.bad_quantity, CAST(r.cents AS DOUBLE) / 100 AS value
FROM r JOIN b USING (source_file)"""


def reuploaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Order files with the same set of lines as an earlier file, whose orders count twice.

    A file's content is compared by two hashes over its distinct lines, which combine in
    any order, so no file's lines are gathered in one place.
    """
    columns = [F.col(c) for c in (*common.ORDER_TEXT_COLUMNS, "channel")]
    line = lambda seed: F.xxhash64(F.lit(seed), *columns, *[c.isNull() for c in columns])
    feed = common.order_feed(spark, folder).withColumns({"line_a": line(1), "line_b": line(2)})
    rows = clean_orders(feed, common.REPORT_AS_OF, keep=("source_file", "landed_at", "line_a", "line_b"))
    lines = rows.groupBy("source_file", "line_a", "line_b").agg(F.count("*").alias("rows"), F.min("landed_at").alias("landed_at"), F.sum(cents("total_price")).alias("value"))
    files = lines.groupBy("source_file").agg(
        F.struct(F.count("*").alias("lines"), F.bit_xor("line_a").alias("a"), F.bit_xor("line_b").alias("b")).alias("content"),
        F.min("landed_at").alias("landed_at"),
        F.sum("rows").alias("rows"),
        F.sum("value").alias("value"),
    )
    originals = files.groupBy("content").agg(F.min(F.struct("landed_at", "source_file")).alias("first"))
    copies = files.join(originals, "content").filter(F.col("source_file") != F.col("first.source_file"))
    return copies.select("source_file", F.col("first.source_file").alias("original_file"), "landed_at", "rows", cents_to_money("value").alias("value"))
