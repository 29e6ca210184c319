"""Tables that keep earlier loads: the archive of runs, and current orders by id."""

import glob

import pytest
from pyspark.sql import functions as F

from refinery.jobs.approx import monthly_product_summaries
from refinery.operators.summary import customer_summary, run_totals
from refinery.operators.upsert import CURRENT_COLUMNS, current_orders, latest_per_id, merge_into_table
from refinery.sources.layers import SILVER_SCHEMA, archive_run, read_archive
from refinery.sources.tables import checkpoint_root

FEED = "id string, customer_name string, product string, amount string, quantity string, status string, source_file string, landed_at timestamp"


def test_a_rerun_replaces_only_its_own_run(spark, workdir):
    def run(at, *totals):
        rows = [(f"o{i}", "Ann", "Lamp", "Home", "Acme", t, 1, t, "PENDING", at) for i, t in enumerate(totals)]
        archive_run(spark.createDataFrame(rows, SILVER_SCHEMA), f"{workdir}/archive")

    found = lambda: {r.processed_at: (r.rows, r.orders, r.customers, r.total_value) for r in run_totals(read_archive(spark, f"{workdir}/archive")).collect()}
    run("2026-01-01T00:00:00.000Z", 1.5, 2.25, None)
    run("2026-02-01T00:00:00.000Z", 4.0)
    first = found()
    assert first == {"2026-01-01T00:00:00.000Z": (3, 3, 1, 3.75), "2026-02-01T00:00:00.000Z": (1, 1, 1, 4.0)}
    run("2026-02-01T00:00:00.000Z", 5.0, 6.0)
    assert found() == first | {"2026-02-01T00:00:00.000Z": (2, 2, 1, 11.0)}


def test_files_merge_in_any_order_and_touch_only_their_buckets(spark, workdir):
    def file(name, day, *rows):
        found = [(i, c, "Lamp", a, "1", "PENDING", name) for i, c, a in rows]
        return spark.createDataFrame(found, FEED.rsplit(",", 1)[0]).withColumn("landed_at", F.lit(f"2026-01-{day:02d} 00:00:00").cast("timestamp"))

    old = file("a", 1, *((f"o{i}", "Ann", f"{i}.00") for i in range(40)), (None, "No id", "1.00"))
    new = file("b", 2, ("o3", " Bo ", "n/a"), ("o99", "Cy", "7.00"))
    for path, files in (("one", (old, new, new)), ("two", (new, old))):
        for rows in files:
            merge_into_table(rows, f"{workdir}/{path}", buckets=16)
    rows = [sorted(map(tuple, current_orders(spark, f"{workdir}/{p}").collect())) for p in ("one", "two")]
    assert rows[0] == rows[1] == sorted(map(tuple, latest_per_id(old.union(new)).select(*CURRENT_COLUMNS).collect()))
    assert len(rows[0]) == 41 and next(r for r in rows[0] if r[0] == "o3")[1:4] == ("Bo", "Lamp", None)
    before = set(glob.glob(f"{workdir}/one/bucket=*/*.parquet"))
    merge_into_table(file("c", 3, ("o3", "Di", "1.00")), f"{workdir}/one", buckets=16)
    assert len(before - set(glob.glob(f"{workdir}/one/bucket=*/*.parquet"))) == 1


def test_a_merge_writes_each_row_once(spark, workdir):
    def files_written() -> int:
        return len(glob.glob(f"{checkpoint_root(spark).removeprefix('file:')}/**/*.parquet", recursive=True))

    before = files_written()
    row = spark.createDataFrame([("o1", "Ann", "Lamp", "2.50", "2", None, "a")], FEED.rsplit(",", 1)[0])
    merge_into_table(row.withColumn("landed_at", F.lit("2026-01-01").cast("timestamp")), f"{workdir}/orders", buckets=4)
    assert files_written() == before and len(glob.glob(f"{workdir}/orders/bucket=*/*.parquet")) == 1
    assert [(r.id, r.total_price) for r in current_orders(spark, f"{workdir}/orders").collect()] == [("o1", 5.0)]


def test_frequent_products_from_merged_summaries(spark):
    feed = spark.range(30000).select(
        F.when(F.col("id") % 50 == 0, " Lamp ").when(F.col("id") % 7 == 0, F.lit("")).otherwise(F.concat(F.lit("p"), F.col("id"))).alias("product"),
        F.when(F.col("id") < 10000, F.lit("2026-01-31 23:59:59")).otherwise(F.lit("2026-02-02 12:00:00")).cast("timestamp").alias("landed_at"),
    )
    months = monthly_product_summaries(feed)
    top = months.select("n", F.expr("inline(approx_top_k_estimate(summary, 1))")).collect()
    counts = feed.filter("product != ''").count()
    assert sum(r.n for r in top) == counts and {r.item for r in top} == {"Lamp"} and abs(sum(r["count"] for r in top) - 600) <= 0.001 * counts


#: Texts that look like JSON, made up for this test, and whether they are one JSON object.
OBJECTS = {'{"id": "a"}': True, ' {"id": "a"} \r': True, '{"id": "b", "id": "a"}': True, '{"id": "a"} x}': False, '{"id": "a"} {"id": "b"}': False, '{"id": "a"}, {}': False, "{'id': 'a'}": False, '["a"]': False, '{"id":': False, "null": False}


def test_very_large_totals_are_counted(spark):
    rows = spark.createDataFrame([("1", "Ann", 1e17), ("2", "Ann", 1e17), ("3", "Bo", 0.1), ("4", "Bo", -0.25)], "id string, customer_name string, total_price double")
    assert {r.customer_name: (r.total_spent, r.avg_order_value) for r in customer_summary(rows).collect()} == {"Ann": (2e17, 1e17), "Bo": (-0.15, -0.08)}
