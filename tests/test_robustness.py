"""Inputs that once lost rows or stopped a job: file names, stray files, odd events, long chains."""

import json

import pytest
from pyspark.sql import functions as F

from refinery.functions.numbers import average_cents, cents
from refinery.operators.identity import connected_components
from refinery.operators.ranking import global_position


GOOD = {"s3": {"bucket": {"name": "b"}, "object": {"key": "raw/x+1.csv"}}}
DETAIL = {"bucket": {"name": "b"}, "object": {"key": "raw/y.csv"}}


def test_large_totals_are_counted(spark):
    df = spark.createDataFrame([(1e16,), (1.0,)], "x double")
    assert df.agg(F.sum(cents("x"))).first()[0] == 10**18 + 100
    assert spark.range(1).select(average_cents(F.lit(-5), F.lit(2)), average_cents(F.lit(5), F.lit(0))).first()[:] == (-0.03, None)


def test_long_chain_of_shared_keys_is_one_component(spark):
    pairs = [(f"n{i:03}", f"k{j}") for i in range(300) for j in (i, i + 1)] + [("solo", "other")]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "node string, key string")).collect()}
    assert found == {f"n{i:03}": "n000" for i in range(300)} | {"solo": "solo"}


def test_positions_are_exact_with_extra_columns(spark):
    names = [f"p{i * 7919 % 5000:05}" for i in range(5000)]
    df = spark.createDataFrame([(n, n[::-1]) for n in names], "product string, label string").repartition(7)
    found = {r.product: r.position for r in global_position(df, "product").collect()}
    assert found == {n: i + 1 for i, n in enumerate(sorted(names))}
