"""Silver and gold storage: the status-partitioned detail table and the summary table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from refinery.operators.enrich import SILVER_COLUMNS

SILVER_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("customer_name", StringType()),
        StructField("product", StringType()),
        StructField("category", StringType()),
        StructField("supplier", StringType()),
        StructField("amount", DoubleType()),
        StructField("quantity", IntegerType()),
        StructField("total_price", DoubleType()),
        StructField("status", StringType()),
        StructField("processed_at", StringType()),
    ]
)


def adaptive_enabled(spark: SparkSession) -> bool:
    return str(spark.conf.get("spark.sql.adaptive.enabled", "true")).lower() == "true"


def balanced_for_write(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Shape partitions for a partitioned write.

    With adaptive execution a rebalance on the partition columns yields files of
    about the advisory size: a large status is split over many tasks and the rare
    ones are packed together. Without it, a hash repartition on a handful of status
    values would skew, so rows are only sorted within their partitions.
    """
    if adaptive_enabled(df.sparkSession):
        return df.hint("rebalance", *by)
    return df.sortWithinPartitions(*by)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str] = ("status",), rebalance: bool = True) -> None:
    """Replace everything under path with Snappy Parquet, one folder per value of `by`.

    The overwrite is static whatever the session default, so stale partitions go.
    """
    out = balanced_for_write(df, by) if rebalance else df
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*by)
        .parquet(path)
    )


def replace_partitions(df: DataFrame, path: str, by: Sequence[str], rebalance: bool = True, **options: str) -> None:
    """Replace only those folders under path, one per value of `by`, that df has rows for."""
    out = balanced_for_write(df, by) if rebalance else df
    out.write.options(**options).mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def archive_run(silver: DataFrame, path: str) -> None:
    """Add silver rows to the archive of runs at path. A run is known by its processed_at;
    running it again replaces its own rows only."""
    replace_partitions(silver.select(*SILVER_COLUMNS), path, ["processed_at"])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The silver rows of all runs in the archive, with processed_at as text."""
    return spark.read.schema(SILVER_SCHEMA).parquet(path).select(*SILVER_COLUMNS)


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace path with unpartitioned Snappy Parquet."""
    df.write.mode("overwrite").parquet(path)


def write_table(df: DataFrame, path: str, format: str = "parquet") -> None:
    """Replace a table's contents in the given format (delta only where installed)."""
    df.write.format(format).mode("overwrite").save(path)


def read_silver(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Stored silver with status read from folder names as text, in silver column order.

    The data columns keep the types stored in the files (an inferred id may be a
    number); status is always read as text, so partition values such as '01' or
    'Completed ' come back as written, and a filter on status prunes folders.
    """
    if schema is None:
        stored = spark.read.parquet(path).schema
        schema = StructType([StructField(f.name, StringType()) if f.name == "status" else f for f in stored.fields])
    names = schema.fieldNames()
    return spark.read.schema(schema).parquet(path).select(*[F.col(c) for c in SILVER_COLUMNS if c in names])
