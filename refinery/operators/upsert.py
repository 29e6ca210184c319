"""Keep one current row per order id, or every version: later files replace earlier versions.

The merge is a max over a total order (landed_at, source_file, raw text tuple), so it
is associative, commutative and idempotent: applying files in any order, or one file
twice, gives the same table. It runs as one aggregation with partial aggregation, so
no id's versions are gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from refinery.operators.clean import clean_orders
from refinery.sources.layers import replace_partitions

RAW_TUPLE = ("customer_name", "product", "amount", "quantity", "status")
CURRENT_COLUMNS = ("id", "customer_name", "product", "amount", "quantity", "total_price", "status", "source_file", "landed_at")


def _versions(feed: DataFrame) -> DataFrame:
    """The id of every row that has one, and its version: landing time, file and raw text."""
    version = F.struct("landed_at", "source_file", *[F.col(c).alias(f"_raw_{c}") for c in RAW_TUPLE]).alias("_version")
    ids = clean_orders(feed.select("*", version), keep=("landed_at", "_version")).filter(F.col("id").isNotNull())
    return ids.select(F.col("id").cast("string").alias("id"), "landed_at", "_version")


def _latest(versions: DataFrame, by: Sequence[str]) -> DataFrame:
    """The last version per group."""
    return versions.groupBy(*by).agg(F.max("_version").alias("_version"))


def _cleaned(versions: DataFrame) -> DataFrame:
    """Versions with their cleaned values. Those follow from the raw text, so that only the
    text has to be shuffled and stored."""
    raw = versions.select("id", "_version", "_version.landed_at", "_version.source_file", *[F.col(f"_version._raw_{c}").alias(c) for c in RAW_TUPLE])
    return clean_orders(raw, keep=("source_file", "landed_at", "_version")).select(*CURRENT_COLUMNS, "_version")


def latest_per_id(feed: DataFrame) -> DataFrame:
    """The current row per non-NULL id over all rows of the feed."""
    return _cleaned(_latest(_versions(feed), ["id"])).select(*CURRENT_COLUMNS)


def merge_files(current: DataFrame | None, feed_rows: DataFrame) -> DataFrame:
    """Merge new feed rows into a current table that carries `_version`.

    Returns the new current table, still carrying `_version` for later merges.
    """
    incoming = _versions(feed_rows)
    if current is not None:
        incoming = incoming.unionByName(current.select(*incoming.columns))
    return _cleaned(_latest(incoming, ["id"]))


#: Tasks that share the ids of one bucket folder.
BUCKET_PARTS = 4


def merge_into_table(feed_rows: DataFrame, path: str, buckets: int = 64, by: Sequence[str] = ("id",)) -> None:
    """Merge new feed rows into the table of current orders stored at path, made if missing.
    The table holds their raw text; current_orders and order_versions give cleaned rows.

    Ids are dealt out to bucket folders. Only the buckets that the new rows fall into are
    read and rewritten; all other files stay as they are. `buckets` must not change later.
    By id and landed_at, the table keeps every landed state of an order, for order_versions.

    Rows are shuffled once, into the parts of buckets that tasks then merge and write. New
    files replace those of a bucket when all of them are written, so a run that fails before
    leaves the table as it was.
    """
    spark, dealt = feed_rows.sparkSession, F.xxhash64("id")
    bucket = F.pmod(dealt, F.lit(buckets)).cast("int").alias("bucket")
    rows = _versions(feed_rows)
    touched = [r.bucket for r in rows.select(bucket).distinct().collect()]  # at most `buckets`
    try:
        current = spark.read.parquet(path).filter(F.col("bucket").isin(touched))
        rows = rows.unionByName(current.select("id", "_version.landed_at", "_version"))
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
    part = F.pmod(F.shiftright(dealt, 32), F.lit(BUCKET_PARTS)).alias("part")
    merged = _latest(rows.select("*", bucket, part).repartition("bucket", "part"), ["bucket", "part", *by])
    replace_partitions(merged.select("id", "_version", "bucket"), path, ["bucket"], rebalance=False, compression="zstd")


def current_orders(spark: SparkSession, path: str) -> DataFrame:
    """The current row of every order id in the stored table."""
    return _cleaned(spark.read.parquet(path)).select(*CURRENT_COLUMNS)


#: An order has a new version when one of these changes.
VERSION_VALUES = ("customer_name", "product", "amount", "quantity", "status")


def order_versions(spark: SparkSession, path: str) -> DataFrame:
    """Every version of each order, from a table merged by id and landed_at.

    A version holds from valid_from until valid_to, which is null for the current one.
    States that land without a change belong to the version before them.
    """
    w, values = Window.partitionBy("id").orderBy("landed_at"), F.struct(*VERSION_VALUES)
    states = _cleaned(spark.read.parquet(path)).withColumn("_same", F.lag(values).over(w).eqNullSafe(values))
    versions = states.filter(~F.col("_same")).withColumns({"version": F.row_number().over(w), "valid_to": F.lead("landed_at").over(w)})
    return versions.select("id", "version", "customer_name", "product", "amount", "quantity", "total_price", "status", F.col("landed_at").alias("valid_from"), "valid_to")
