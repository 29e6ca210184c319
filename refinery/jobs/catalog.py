"""Catalog-side jobs: category guesses for products the catalog does not know."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.text import blank_to_null, trim_spaces
from refinery.jobs import common
from refinery.operators.classify import CategoryModel, guess, train
from refinery.operators.enrich import catalog_clean


def unknown_products(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct trimmed, non-empty ordered products that match no trimmed catalog product."""
    feed = common.order_feed(spark, folder).select(trim_spaces(blank_to_null(F.col("product"))).alias("product"))
    ordered = feed.filter(F.col("product").isNotNull() & (F.col("product") != "")).distinct()
    keys = catalog_clean(common.catalog(spark, folder)).select("product").filter(F.col("product").isNotNull())
    return ordered.join(keys, "product", "left_anti")


def category_model(spark: SparkSession, folder: str) -> CategoryModel:
    """The naive Bayes model trained on catalog names, with its held-out accuracy."""
    return train(catalog_clean(common.catalog(spark, folder)))


def category_guess(spark: SparkSession, folder: str) -> DataFrame:
    """A predicted category for every ordered product the catalog does not know."""
    return guess(category_model(spark, folder), unknown_products(spark, folder))
