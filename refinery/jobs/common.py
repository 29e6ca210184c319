"""Shared inputs of the reporting jobs: the order tables of one folder, cleaned."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.operators.clean import clean_orders
from refinery.operators.enrich import enrich, to_silver
from refinery.sources.tables import read_table

# Reporting jobs pin the run time so that a rerun over the same tables gives the
# same rows; pass another instant to stamp a real run.
REPORT_AS_OF = datetime(2026, 7, 1, 0, 0, 0, tzinfo=timezone.utc)

ORDER_TEXT_COLUMNS = ("id", "customer_name", "product", "amount", "quantity", "status")


def order_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_feed")


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_catalog")


def cleaned_feed(spark: SparkSession, folder: str, as_of=REPORT_AS_OF, keep=()) -> DataFrame:
    return clean_orders(order_feed(spark, folder), as_of, keep=keep)


def enriched_feed(spark: SparkSession, folder: str, as_of=REPORT_AS_OF, keep=()) -> DataFrame:
    """order_feed cleaned and joined to the catalog, with match flags."""
    return enrich(cleaned_feed(spark, folder, as_of, keep), catalog(spark, folder))


def silver_feed(spark: SparkSession, folder: str, as_of=REPORT_AS_OF, keep=()) -> DataFrame:
    return to_silver(enriched_feed(spark, folder, as_of, keep), tuple(keep))


def history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "enriched_history")


def json_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_json_lines")


def legacy_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_feed_legacy")


def arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "object_arrivals")
