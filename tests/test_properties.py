"""Summary laws over generated rows: partitioning and row order do not matter."""

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from refinery.operators.clean import clean_orders
from refinery.operators.enrich import silver
from refinery.operators.summary import customer_summary

names = st.sampled_from(["Ann", "ann", " Ann", "Bo", None, "Cy\t"])
amounts = st.one_of(st.none(), st.sampled_from(["1.005", "0.01", "-3.50", "n/a", "12e0", "2.675", "100"]))
qty = st.one_of(st.none(), st.sampled_from(["1", "2", "2.7", "0", "-1", "x"]))
rows = st.lists(st.tuples(st.one_of(st.none(), st.text("ab", min_size=1, max_size=2)), names, st.sampled_from(["Lamp", "Pen", None]), amounts, qty, st.sampled_from(["COMPLETED", None])), min_size=1, max_size=30)

SCHEMA = "id string, customer_name string, product string, amount string, quantity string, status string"


@settings(max_examples=15, deadline=None, phases=(Phase.explicit, Phase.generate))
@given(rows, st.integers(1, 5))
def test_summary_independent_of_partitioning(spark, data, parts):
    cat = spark.createDataFrame([("Lamp", "Home", "Acme", 1.0), ("Pen", "Office", "Inko", 1.0)], "product string, category string, supplier string, unit_cost double")
    df = spark.createDataFrame(data, SCHEMA)
    at = "2026-01-01T00:00:00Z"
    one = customer_summary(silver(clean_orders(df, at), cat), as_of=at).collect()
    many = customer_summary(silver(clean_orders(df.repartition(parts), at), cat), as_of=at).collect()
    key = lambda r: (r.customer_name is None, r.customer_name or "")
    assert sorted(one, key=key) == sorted(many, key=key)
    s = silver(clean_orders(df, "2026-01-01T00:00:00Z"), cat)
    assert s.count() == df.count()  # catalog keys are unique here
    assert sum(r.total_orders for r in one) == s.filter("id is not null").count()
