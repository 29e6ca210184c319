import pytest
from pyspark.sql import functions as F

from refinery.operators.clean import MissingColumnError, clean_orders
from refinery.operators.enrich import SILVER_COLUMNS, catalog_clean, silver
from refinery.operators.summary import customer_summary
from tests.edge_rows import EDGE_PRODUCTS, EDGE_SALES, EXPECTED_GOLD, PRODUCTS_SCHEMA, SALES_SCHEMA

AS_OF = "2026-02-03T04:05:06.789Z"


@pytest.fixture
def edge_silver(spark):
    sales = spark.createDataFrame(EDGE_SALES, SALES_SCHEMA)
    products = spark.createDataFrame(EDGE_PRODUCTS, PRODUCTS_SCHEMA)
    return silver(clean_orders(sales, AS_OF), products)


def test_silver_layout_and_fan_out(edge_silver):
    assert tuple(edge_silver.columns) == SILVER_COLUMNS
    rows = edge_silver.collect()
    assert len(rows) == 8  # the Pen order matches two catalog rows
    by = {(r.id, r.product, r.supplier): r for r in rows}
    padded = by[("o1", "Lamp", "Acme")]
    assert padded.customer_name == "Ann" and padded.total_price == 20.0 and padded.category == "Home"
    desk = by[("o1", "Desk", "Unknown")]
    assert desk.category == "PENDING"  # matched row without category falls back to the status
    lower = by[("o4", "lamp", "Unknown")]
    assert lower.category == "General" and lower.quantity == 2 and lower.total_price == 10.0
    assert by[(None, "Lamp", "Acme")].amount is None
    assert by[("o7", "Lamp", "Acme")].quantity is None and by[("o7", "Lamp", "Acme")].total_price is None
    assert {r.processed_at for r in rows} == {AS_OF}


def test_gold_matches_hand_computed(edge_silver):
    gold = {r.customer_name: (r.total_orders, r.total_spent, r.avg_order_value) for r in customer_summary(edge_silver, as_of=AS_OF).collect()}
    assert gold == EXPECTED_GOLD


def test_total_orders_sum_equals_non_null_ids(edge_silver):
    total = customer_summary(edge_silver).agg(F.sum("total_orders")).first()[0]
    assert total == edge_silver.filter(F.col("id").isNotNull()).count()


def test_catalog_clean_keeps_repeats_and_trims_key(spark):
    cat = catalog_clean(spark.createDataFrame(EDGE_PRODUCTS + [("", "X", "", 1.0)], PRODUCTS_SCHEMA)).collect()
    assert len(cat) == 6
    assert sorted(r.product for r in cat if r.product) == ["Desk", "Lamp", "Pen", "Pen"]
    assert [r for r in cat if r.category == "X"][0].supplier is None


@pytest.mark.parametrize(
    "columns,row,check",
    [
        (("id", "customer_id", "product", "amount", "category"), ("1", " C-1 ", "Lamp", "2.5", "Retail"),
         lambda r: r.customer_name == "C-1" and r.status == "Retail" and r.quantity == 1),
        (("id", "product", "status"), ("x9", "Lamp", "PENDING"),
         lambda r: r.customer_name == "x9" and r.amount == 0.0 and r.total_price == 0.0),
        (("customer_name", "product", "amount", "status"), (" Ann ", "Lamp", "1", "PENDING"),
         lambda r: r.id == " Ann " and r.customer_name == "Ann"),
        (("id", "customer_name", "product"), ("1", "Ann", "Lamp"), lambda r: r.status == "COMPLETED"),
        (("ID", "Customer_Name", "Product", "Amount", "Status"), ("1", "Ann", "Lamp", "2.00", "PENDING"),
         lambda r: r.customer_name == "Ann" and r.amount == 2.0 and r.status == "PENDING" and r.quantity == 1),
    ],
)
def test_header_variants(spark, columns, row, check):
    df = spark.createDataFrame([row], ", ".join(f"`{c}` string" for c in columns))
    assert check(clean_orders(df).first())


@pytest.mark.parametrize("columns", [("id", "customer_name", "amount"), ("product", "amount")])
def test_missing_required_column_names_it(spark, columns):
    df = spark.createDataFrame([tuple("1" for _ in columns)], ", ".join(f"{c} string" for c in columns))
    with pytest.raises(MissingColumnError):
        clean_orders(df)
