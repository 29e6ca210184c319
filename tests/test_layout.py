import os
import re

from pyspark.sql import functions as F

from refinery.plans import layout


def test_compact_refuses_to_overwrite_its_input(spark, workdir):
    import pytest

    with pytest.raises(ValueError):
        layout.compact(spark, f"{workdir}/x", f"{workdir}/x/")


def test_clustered_files_have_disjoint_ranges(spark, workdir):
    names = [f"name-{i:04d}" for i in range(400)] + [None]
    df = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "customer_name string, v long").repartition(9)
    layout.write_clustered(spark, df, f"{workdir}/my gold %20", "customer_name", target_bytes=1500)
    files = spark.read.parquet(f"{workdir}/my gold %20").groupBy("_metadata.file_path").agg(F.min("customer_name").alias("lo"), F.max("customer_name").alias("hi"))
    ranges = sorted((r.lo, r.hi) for r in files.collect() if r.lo is not None)
    assert len(ranges) > 1 and all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    assert [r.v for r in layout.lookup(spark, f"{workdir}/my gold %20", "customer_name", "name-0123").collect()] == [123]
    assert layout.lookup(spark, f"{workdir}/my gold %20", "customer_name", "absent").count() == 0
    assert layout.lookup(spark, f"{workdir}/my gold %20", "customer_name", None).count() == 0
    assert not any(".__staging" in n for n in os.listdir(workdir))


def test_many_names_are_found_in_the_ranges_that_can_hold_them(spark, workdir):
    names = [f"Náme {i:03d} with a long ending {i}" for i in range(200)] + [None, "", " padded ", "0"]
    df = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "customer_name string, v long")
    layout.write_key_ranges(df, f"{workdir}/gold", ranges=8)
    assert sum("from_key" in n for n in os.listdir(f"{workdir}/gold")) > 4
    asked = spark.createDataFrame([(n,) for n in (names[3], names[3], names[5], "", None, "padded", "náme 003", "0", "~")], "customer_name string")
    found = layout.lookup_many(asked, f"{workdir}/gold")
    assert {r.customer_name: (r.found, r.v) for r in found.collect()} == {
        names[3]: (True, 3), names[5]: (True, 5), "": (True, 201), "0": (True, 203), "padded": (False, None), "náme 003": (False, None), "~": (False, None),
    }
    assert re.search(r"PartitionFilters: \[[^\]]*from_key", found._jdf.queryExecution().executedPlan().toString())
