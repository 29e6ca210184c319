"""Catalog enrichment: the left join of orders to the product catalog, and the
silver (detail) projection with its category and supplier fallbacks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.functions.text import blank_to_null, trim_spaces

SILVER_COLUMNS = (
    "id",
    "customer_name",
    "product",
    "category",
    "supplier",
    "amount",
    "quantity",
    "total_price",
    "status",
    "processed_at",
)
DEFAULT_CATEGORY = "General"
DEFAULT_SUPPLIER = "Unknown"

CATALOG_COLUMNS = ("product", "category", "supplier", "unit_cost")


def catalog_clean(catalog: DataFrame, key: str = "product", keep: tuple[str, ...] = ()) -> DataFrame:
    """The lookup table as the join sees it: key trimmed of outer spaces, empty text NULL.

    Repeated rows and repeated keys are kept; each repeat multiplies matching orders.
    `keep` names further columns to carry through.
    """
    out = []
    for name in CATALOG_COLUMNS:
        c = F.col(name)
        if name == "unit_cost":
            out.append(c.cast("double").alias(name))
        elif name == key:
            out.append(trim_spaces(blank_to_null(c.cast("string"))).alias(name))
        else:
            out.append(blank_to_null(c.cast("string")).alias(name))
    return catalog.select(*out, *keep)


def enrich(orders: DataFrame, catalog: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Left outer equi-join on the trimmed product key, plus match flags.

    Case-sensitive; a NULL key never matches; unmatched orders stay; k catalog rows
    with one key give k rows. Only the three catalog columns used are joined, so a
    catalog with sales-like column names cannot make the projection ambiguous. The
    join strategy is left to the planner: a catalog whose measured size is under the
    broadcast threshold is broadcast, a larger one goes through a sort-merge join.
    Adds `catalog_match` (a catalog row matched), `category_from_catalog`, and the matched
    row's columns that `carry` names.
    """
    cat = catalog_clean(catalog, keep=tuple(c for c in carry if c not in CATALOG_COLUMNS)).select(
        F.col("product").alias("_cat_product"),
        F.col("category").alias("_cat_category"),
        F.col("supplier").alias("_cat_supplier"),
        *carry,
    )
    joined = orders.join(cat, orders["product"] == cat["_cat_product"], "left")
    cols = [c for c in orders.columns if c not in ("category", "supplier")]
    return joined.select(
        *cols,
        F.coalesce(F.col("_cat_category"), F.col("status").cast("string"), F.lit(DEFAULT_CATEGORY)).alias("category"),
        F.coalesce(F.col("_cat_supplier"), F.lit(DEFAULT_SUPPLIER)).alias("supplier"),
        F.col("_cat_product").isNotNull().alias("catalog_match"),
        F.col("_cat_category").isNotNull().alias("category_from_catalog"),
        *carry,
    )


def to_silver(enriched: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The ten silver columns in order; enrichment leaves no category or supplier NULL."""
    return enriched.select(*SILVER_COLUMNS, *extra)


def silver(orders: DataFrame, catalog: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned orders enriched from the catalog, in the silver layout."""
    return to_silver(enrich(orders, catalog), extra)
