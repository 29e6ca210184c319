"""Physical plans: pruned scans, partial aggregation, no Python in the core path."""

import pytest

from refinery.jobs import arrivals, silver


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [silver.silver_build, silver.customer_summary, silver.status_summary, arrivals.arrival_verdicts])
def test_no_python_evaluation(spark, folder, query):
    p = plan(query(spark, folder))
    assert "EvalPython" not in p and "PythonUDF" not in p


def test_gold_reads_only_needed_columns(spark, folder):
    p = plan(silver.customer_summary(spark, folder))
    assert "ReadSchema: struct<id:string,customer_name:string,product:string,amount:string,quantity:string>" in p
    assert "ReadSchema: struct<product:string>" in p  # catalog: only the key is needed for gold
    assert "channel" not in p and "unit_cost" not in p


def test_gold_aggregates_partially_before_the_shuffle(spark, folder):
    p = silver.customer_summary(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in p and "partial_sum" in p


def test_category_guess_meets_held_out_accuracy(spark, folder):
    from refinery.jobs import catalog

    model = catalog.category_model(spark, folder)
    assert model.held_out_accuracy >= 0.85
    guesses = catalog.category_guess(spark, folder)
    cats = {r.category for r in spark.read.parquet(f"{folder}/product_catalog.parquet").select("category").distinct().collect()}
    assert {r.predicted_category for r in guesses.collect()} <= cats
