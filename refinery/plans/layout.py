"""Table layout jobs: compaction, one-column clustering, and tables in folders by key range.

Neither changes rows. Compaction rewrites many small files as few large ones.
Clustering range-partitions on a column so every file holds a contiguous key range,
which Parquet records: a lookup of one key skips the other files. For lookups of many
keys at once, ranges are folders, and a join reads only those it needs. All write to a path other than the one they read, since a
Parquet overwrite is not atomic.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.sources.files import _fs, total_bytes
from refinery.sources.tables import stored

DEFAULT_TARGET_BYTES = 134_217_728


def files_for(input_bytes: int, target_bytes: int = DEFAULT_TARGET_BYTES) -> int:
    return max(1, math.ceil(input_bytes / max(1, target_bytes)))


def compact(spark: SparkSession, src: str, dst: str, target_bytes: int = DEFAULT_TARGET_BYTES) -> int:
    """Rewrite the Parquet table at src into dst as files of about target_bytes.

    The file count comes from the input's size on storage. Partitions are merged with
    coalesce, which needs no shuffle: each output task reads about target_bytes of
    input. Returns the number of files requested.
    """
    if src.rstrip("/") == dst.rstrip("/"):
        raise ValueError("compaction writes to a new path, never over the one it reads")
    n = files_for(total_bytes(spark, src), target_bytes)
    df = spark.read.parquet(src)
    df.coalesce(n).write.mode("overwrite").parquet(dst)
    return n


def cluster(df: DataFrame, by: str = "customer_name", files: int = 1) -> DataFrame:
    """Range-partition on `by` into `files` partitions, sorted within each: written out,
    every file covers a key range disjoint from the others (NULLs sort first)."""
    return df.repartitionByRange(files, F.col(by).asc_nulls_first()).sortWithinPartitions(F.col(by).asc_nulls_first())


def write_clustered(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    by: str = "customer_name",
    target_bytes: int = DEFAULT_TARGET_BYTES,
    format: str = "parquet",
) -> int:
    """Publish df at path compacted and clustered by `by`.

    The rows are first written once to a staging folder beside the target; its size
    decides the file count, then the clustered rewrite replaces the table. The
    staging folder is made by this call and removed by it.
    """
    staging = f"{path.rstrip('/')}.__staging-{uuid.uuid4().hex[:12]}"
    df.write.mode("overwrite").parquet(staging)
    try:
        n = files_for(total_bytes(spark, staging), target_bytes)
        staged = spark.read.parquet(staging)
        cluster(staged, by, n).write.format(format).mode("overwrite").save(path)
    finally:
        fs, hpath = _fs(spark, staging)
        fs.delete(hpath, True)
    return n


def lookup(spark: SparkSession, path: str, by: str, key: str | None) -> DataFrame:
    """Rows of a clustered table whose `by` equals key exactly. Files and row groups whose
    range excludes the key are skipped by the ranges that Parquet stores."""
    return spark.read.parquet(path).filter(F.col(by) == F.lit(key))


#: The folders of a table in key ranges are named by so many first characters of their smallest key.
START_LENGTH = 20


def _start(key: str) -> Column:
    return F.concat(F.lit("_"), F.coalesce(F.substring(key, 1, START_LENGTH), F.lit("")))


def write_key_ranges(df: DataFrame, path: str, by: str = "customer_name", ranges: int = 64) -> None:
    """Replace the table at path by df, in at most `ranges` folders that each hold a range of keys."""
    placed = df.withColumn("_start", _start(by)).repartitionByRange(ranges, "_start").withColumn("_part", F.spark_partition_id())
    placed = stored(placed, "key-ranges")  # once: computed again, the ranges could be cut elsewhere
    starts = placed.groupBy("_part").agg(F.min("_start").alias("from_key"))
    named = placed.join(F.broadcast(starts), "_part").drop("_part", "_start")
    named.repartitionByRange(ranges, "from_key").sortWithinPartitions("from_key", by).write.mode("overwrite").partitionBy("from_key").parquet(path)


def lookup_many(names: DataFrame, path: str, by: str = "customer_name") -> DataFrame:
    """One row per distinct non-null name: the name, `found`, and the columns of its row in the
    table that write_key_ranges wrote. Only folders whose range holds a name are read."""
    table = names.sparkSession.read.parquet(path)
    asked = stored(names.select(by).filter(F.col(by).isNotNull()).distinct(), "names")
    starts = sorted(r[0] for r in table.select("from_key").distinct().collect())  # one for each folder
    place = F.array_max(F.filter(F.lit(starts).cast("array<string>"), lambda start: start <= _start(by)))
    wanted = [r[0] for r in asked.select(place.alias("start")).distinct().collect() if r[0] is not None]
    rows = table.filter(F.col("from_key").isin(wanted)).drop("from_key").withColumn("found", F.lit(True))
    others = [c for c in table.columns if c not in (by, "from_key")]
    return asked.join(rows, by, "left").select(by, F.coalesce("found", F.lit(False)).alias("found"), *others)
