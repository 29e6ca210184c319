"""Corrections of stored silver and gold, order versions, name suggestions and product pairs."""

import glob
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from refinery.functions.text import _normal_form
from refinery.operators.baskets import bought_together
from refinery.operators.matching import nearest_names
from refinery.operators.summary import customer_summary
from refinery.operators.upsert import CURRENT_COLUMNS, latest_per_id, merge_into_table, order_versions
from refinery.plans.corrections import complete_from_catalog, forget_inactive, withdraw, write_by_file
from refinery.sources.layers import SILVER_SCHEMA, archive_run, read_archive

AS_OF = "2026-07-01T00:00:00.000Z"


def bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def sale(i, customer, total, at=AS_OF, product="Lamp", category="Home", supplier="Acme", status="PENDING"):
    return f"o{i}", customer, product, category, supplier, total, 1, total, status, at


def test_withdrawn_files_leave_silver_and_gold(spark, workdir):
    rows = [("a", sale(1, "Ann", 1.0)), ("a", sale(2, None, 2.0)), ("a", sale(3, "Di", 9.0)), ("b", sale(1, "Ann", 4.0)), ("b", sale(1, "Ann", 4.0)), ("c", sale(5, None, 8.0)), ("c", sale(6, "Cy", None))]
    silver = spark.createDataFrame([(*s, f) for f, s in rows], StructType([*SILVER_SCHEMA.fields, StructField("source_file", StringType())]))
    names = lambda *files: spark.createDataFrame([(f,) for f in files], "source_file string")
    for at, turns in enumerate(([("a", "b")], [("b",), ("a",), ("a", "none", None)], [()], [("a", "b", "c")])):
        stores = f"{workdir}/{at}/silver", f"{workdir}/{at}/gold"
        write_by_file(silver, stores[0])
        customer_summary(silver, as_of="2026-01-01T00:00:00.000Z").write.parquet(stores[1])
        for files in turns:
            withdraw(names(*files), *stores, AS_OF)
        left = silver.filter(~F.col("source_file").isin([f for files in turns for f in files if f]))
        assert bag(spark.read.parquet(stores[0]).select(silver.columns)) == bag(left)
        assert bag(spark.read.parquet(stores[1])) == bag(customer_summary(left, as_of=AS_OF))


def test_inactive_customers_are_forgotten_under_every_spelling(spark, workdir):
    old, new = "2026-01-01T00:00:00.000Z", "2026-06-01T00:00:00.000Z"
    rows = [sale(1, "Ann", 1.0, old), sale(2, " ANN", 2.0, old), sale(3, "Bo", 4.0, old), sale(4, "bo ", 8.0, new), sale(5, None, 16.0, old), sale(6, "\t", 32.0, old), sale(1, "Ann", 1.0, old, status="")]
    archive_run(spark.createDataFrame(rows, SILVER_SCHEMA), f"{workdir}/silver")
    recent = set(glob.glob(f"{workdir}/silver/processed_at=2026-06*/*.parquet"))
    expected = sorted([(r[0], None if (r[1] or "").strip().lower() == "ann" else r[1], *r[2:]) for r in rows], key=repr)
    for _ in range(2):
        forget_inactive(spark, f"{workdir}/silver", f"{workdir}/gold", new, AS_OF)
        assert bag(read_archive(spark, f"{workdir}/silver")) == expected
        gold = {r.customer_name: (r.total_orders, r.total_spent) for r in spark.read.parquet(f"{workdir}/gold").collect()}
        assert gold == {None: (4, 20.0), "Bo": (1, 4.0), "bo ": (1, 8.0), "\t": (1, 32.0)}
    assert recent == set(glob.glob(f"{workdir}/silver/processed_at=2026-06*/*.parquet"))


def test_unknown_suppliers_are_completed_once_the_catalog_knows_them(spark, workdir):
    rows = [sale(i, "Ann", 1.0, product=p, category="PENDING", supplier=s) for i, (p, s) in enumerate([("Lamp", "Unknown"), ("Pen", "Unknown"), ("Rug", "Unknown"), ("Lamp", "Old"), (None, "Unknown"), ("", "Unknown"), ("lamp", "Unknown")])]
    archive_run(spark.createDataFrame(rows, SILVER_SCHEMA), f"{workdir}/silver")
    catalog = [(" Lamp ", "Home", "Acme"), ("Lamp", None, "Best"), ("Lamp", None, "Best"), ("Pen", "Office", ""), ("Rug", "Home", "Unknown"), ("", "Home", "Acme"), (None, "Home", "Acme")]
    catalog = spark.createDataFrame(catalog, "product string, category string, supplier string").withColumn("unit_cost", F.lit(1.0))
    completed = [(*rows[0][:3], c, s, *rows[0][5:]) for c, s in (("Home", "Acme"), ("PENDING", "Best"), ("PENDING", "Best"))]
    for _ in range(2):
        complete_from_catalog(catalog, f"{workdir}/silver")
        assert bag(read_archive(spark, f"{workdir}/silver")) == sorted(completed + rows[1:], key=repr)


def test_versions_follow_the_landing_times_in_any_order_of_loads(spark, workdir):
    def file(day, amount, name="f", order="o1"):
        row = spark.createDataFrame([(order, " Ann", "Lamp", amount, "2", None, f"{name}{day}")], "id string, customer_name string, product string, amount string, quantity string, status string, source_file string")
        return row.withColumn("landed_at", F.lit(f"2026-01-{day:02d} 00:00:00").cast("timestamp"))

    files = [file(1, "5"), file(2, "7"), file(3, "5.0"), file(4, "5"), file(4, "9", "e"), file(2, "n/a", order="o2"), file(5, "1", order="")]
    for at, order in enumerate(([0, 1, 2, 3, 4, 5, 6], [3, 0, 5, 2, 2, 4, 6, 1])):
        for i in order:
            merge_into_table(files[i], f"{workdir}/{at}", buckets=4, by=("id", "landed_at"))
        found = order_versions(spark, f"{workdir}/{at}").orderBy("id", "version")
        rows = [(r.id, r.version, r.amount, r.total_price, r.valid_from.day, r.valid_to and r.valid_to.day) for r in found.collect()]
        assert rows == [("o1", 1, 5.0, 10.0, 1, 2), ("o1", 2, 7.0, 14.0, 2, 3), ("o1", 3, 5.0, 10.0, 3, None), ("o2", 1, None, None, 2, None)]
        every = files[0]
        for f in files[1:]:
            every = every.union(f)
        same = [c for c in CURRENT_COLUMNS if c not in ("source_file", "landed_at")]
        assert bag(found.filter("valid_to is null").select(same)) == bag(latest_per_id(every).select(same))


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("most", [0, 1, 3])
def test_suggestions_equal_a_comparison_with_every_known_name(spark, most):
    rng = random.Random(most)
    word = lambda: "".join(rng.choice("abé 𝒳") for _ in range(rng.randrange(0, 9)))
    known, asked = [word() for _ in range(60)] + ["Lamp", "LAMP", None], [word() for _ in range(60)] + ["lamp ", "a far longer name than any", None]
    frame = lambda names: spark.createDataFrame([(n,) for n in names], "name string")
    expected = {}
    for name in set(asked) - {None}:
        distance, best = min((edits(_normal_form(name), _normal_form(k)), k) for k in set(known) - {None})
        if distance <= most:
            expected[name] = (best, distance)
    assert {r.name: (r.suggestion, r.distance) for r in nearest_names(frame(asked), frame(known), most).collect()} == expected


def test_pairs_equal_a_comparison_of_all_products(spark):
    rng = np.random.default_rng(3)
    baskets = {f"c{c}": {f"p{p:02d}" for p in range(40) if rng.random() < 1 / (1 + p % 9)} | {"own" + str(c)} for c in range(60)}
    rows = [(c, p) for c, ps in baskets.items() for p in ps for _ in range(2)]
    names, expected = sorted({p for _, p in rows}), set()
    holders = {p: {c for c, ps in baskets.items() if p in ps} for p in names}
    for a in names:
        for b in names:
            both = len(holders[a] & holders[b])
            if a < b and both >= 0.1 * 60:
                expected.add((a, b, both, len(holders[a]), len(holders[b]), both * 60 / (len(holders[a]) * len(holders[b]))))
    found = bought_together(spark.createDataFrame(rows, "customer_name string, product string"), "0.1")
    assert {tuple(r) for r in found.collect()} == expected and len(expected) > 50
    assert bought_together(found.limit(0).selectExpr("product_a as customer_name", "product_b as product")).collect() == []
