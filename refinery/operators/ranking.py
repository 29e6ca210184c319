"""Global 1-based positions in a sort order without moving all rows to one task.

Rows are range-partitioned on the sort key, numbered inside each partition, and
shifted by the row counts of the partitions before them. The per-partition count
table has one row per partition, a bound known before it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from refinery.sources.tables import stored


def global_position(df: DataFrame, by: str, partitions: int | None = None, name: str = "position") -> DataFrame:
    """Adds `name`: the 1-based position of each row in ascending `by` order (ties
    broken by the row's place inside its range partition)."""
    n = partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
    # Written once: evaluated again, the ranges could be cut at other places.
    ranged = stored(df.repartitionByRange(n, F.col(by).asc_nulls_first()).withColumn("_pid", F.spark_partition_id()), "ranges")
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(F.col(by).asc_nulls_first())))
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return local.join(F.broadcast(offsets), "_pid").withColumn(name, F.col("_offset") + F.col("_local")).drop(
        "_pid", "_local", "_offset"
    )
