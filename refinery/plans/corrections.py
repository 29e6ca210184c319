"""Corrections of stored silver and gold that rewrite only what changes.

Each job can run again after a failure: it finds what is still to do in silver, and
writes gold first wherever silver is what tells it that gold must change.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.text import name_normal_form
from refinery.functions.times import stamp
from refinery.operators.enrich import DEFAULT_SUPPLIER, SILVER_COLUMNS, catalog_clean
from refinery.operators.summary import GOLD_COLUMNS, customer_summary
from refinery.plans.layout import write_clustered
from refinery.sources.layers import read_archive, replace_partitions, write_parquet, write_partitioned
from refinery.sources.tables import stored

#: Silver that files can be withdrawn from lies in so many folders, each with the rows of some files.
FILE_BUCKETS = 64


def _file_bucket() -> Column:
    return F.pmod(F.xxhash64("source_file"), F.lit(FILE_BUCKETS)).cast("int")


def write_by_file(silver: DataFrame, path: str) -> None:
    """Replace the table at path by silver rows that carry their source_file."""
    write_partitioned(silver.withColumn("bucket", _file_bucket()), path, ["bucket"])


def withdraw(files: DataFrame, silver_path: str, gold_path: str, as_of: datetime | str | None = None) -> None:
    """Take the rows of files (source_file) out of silver written by write_by_file, and correct gold.

    Only customers with withdrawn rows are summarised again, and only folders with
    withdrawn rows are rewritten. Names that silver doesn't hold do nothing.
    """
    spark = files.sparkSession
    silver, gold = spark.read.parquet(silver_path), spark.read.parquet(gold_path)
    names = stored(files.select("source_file").filter("source_file is not null").distinct().withColumn("bucket", _file_bucket()), "withdrawn-files")
    gone = silver.join(names, ["bucket", "source_file"], "left_semi")
    found = stored(gone.select("bucket", "customer_name").distinct(), "withdrawn-from")
    customers = found.select(F.col("customer_name").alias("_changed")).distinct()
    is_changed = F.col("customer_name").eqNullSafe(F.col("_changed"))

    left = silver.join(names, ["bucket", "source_file"], "left_anti")
    again = customer_summary(left.join(customers, is_changed, "left_semi"), as_of=as_of)
    others = gold.join(customers, is_changed, "left_anti").withColumn("last_updated", stamp(as_of))
    write_parquet(stored(others.select(*GOLD_COLUMNS).unionByName(again), "gold"), gold_path)

    touched = {r.bucket for r in found.select("bucket").distinct().collect()}  # at most FILE_BUCKETS
    rows = stored(left.filter(F.col("bucket").isin(list(touched))), "silver")
    replace_partitions(rows, silver_path, ["bucket"])
    # A folder that has lost all its rows has nothing to be replaced by.
    for bucket in touched - {r.bucket for r in rows.select("bucket").distinct().collect()}:
        rows.drop("bucket").limit(0).write.mode("overwrite").parquet(f"{silver_path.rstrip('/')}/bucket={bucket}")


def forget_inactive(spark: SparkSession, silver_path: str, gold_path: str, keep_since: str, as_of: datetime | str | None = None) -> None:
    """Blank the names of customers without a row since keep_since, in an archive of runs and its gold.

    Spellings with one normal form are one customer. Runs without such names stay as they
    are. No forgotten name is written anywhere, scratch folders included.
    """
    silver = read_archive(spark, silver_path)
    spellings = silver.filter("customer_name is not null").groupBy("customer_name").agg(F.max("processed_at").alias("last"))
    spellings = spellings.withColumn("customer", name_normal_form("customer_name")).filter("customer != ''")
    inactive = spellings.groupBy("customer").agg(F.max("last").alias("last")).filter(F.col("last") < keep_since)
    forgotten = spellings.join(inactive, "customer", "left_semi").select("customer_name", F.lit(True).alias("_forget"))
    runs = stored(silver.join(forgotten, "customer_name", "left_semi").select("processed_at").distinct(), "runs")
    rows = silver.join(runs, "processed_at", "left_semi").join(forgotten, "customer_name", "left")
    rows = rows.withColumn("customer_name", F.when(F.col("_forget").isNull(), F.col("customer_name")))
    replace_partitions(stored(rows.select(*SILVER_COLUMNS), "silver"), silver_path, ["processed_at"])
    write_clustered(spark, customer_summary(read_archive(spark, silver_path), as_of=as_of), gold_path)


def complete_from_catalog(catalog: DataFrame, silver_path: str) -> None:
    """Give rows of an archive of runs their supplier and category, where the catalog knows
    the product by now.

    Only rows without a known supplier change. As in the first load, a product on several
    catalog rows gives as many silver rows. Runs without such rows stay as they are.
    """
    silver = read_archive(catalog.sparkSession, silver_path)
    known = catalog_clean(catalog).filter(F.col("supplier") != DEFAULT_SUPPLIER).filter("product != ''")
    known = known.select(F.col("product").alias("_product"), F.col("category").alias("_category"), F.col("supplier").alias("_supplier"))
    fits = (F.col("supplier") == DEFAULT_SUPPLIER) & (F.col("product") == F.col("_product"))
    runs = stored(silver.join(known, fits, "left_semi").select("processed_at").distinct(), "runs")
    rows = silver.join(runs, "processed_at", "left_semi").join(known, fits, "left")
    rows = rows.withColumns({"category": F.coalesce("_category", "category"), "supplier": F.coalesce("_supplier", "supplier")})
    replace_partitions(stored(rows.select(*SILVER_COLUMNS), "silver"), silver_path, ["processed_at"])
