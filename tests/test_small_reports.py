"""Monitoring, quality and revenue reports over one small set of hand-written tables."""

import json
from datetime import date, datetime, timezone

import pytest

from refinery.jobs import arrivals, ingest, silver

FEED = "id string, customer_name string, product string, amount string, quantity string, status string, channel string, source_file string, landed_at timestamp"
#: Times in UTC, whatever the session's zone.
T = [datetime(2026, 1, d, 23, 30, tzinfo=timezone.utc) for d in (1, 2, 31)]


def event(i, received, time=None, key="raw/a.csv", detail=True):
    body = {"time": time, "detail-type": "Object Created", "detail": {"bucket": {"name": "orders-landing-dev-q7k2"}, "object": {"key": key, "size": 1}}}
    return i, received, json.dumps(body) if detail else "{"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")

    same = ("o1", "Ann", "Lamp", "10", "2", "COMPLETED", None, "raw/a.csv", T[0])
    feed = [same, same, ("o1", " Ann ", "Lamp", "10", "3", "PENDING", "web", "raw/b c.csv", T[1])]
    feed += [("o2", "ann", "lamp", "n/a", "1", "PENDING", "", "raw/b c.csv", T[1]), (None, "Bo", "Rug", "5", "two", "PENDING", None, "raw/b c.csv", T[1])]
    feed += [("o3", "Bo", "Rug ", "-4", "1", "REFUNDED", None, "raw/c.csv", T[2]), ("o4", None, None, "x", "y", None, None, "raw/c.csv", T[2]), ("o5", "", "Pen", "1", "1", "", None, "raw/c.csv", T[2])]
    write("order_feed", feed, FEED)
    legacy = [("007", "C-1", "Lamp ", "8.50", "Retail", "legacy/x.csv", T[0]), ("8", None, "PEN", "", None, "legacy/x.csv", T[0])]
    write("order_feed_legacy", legacy, "id string, customer_id string, product string, amount string, category string, source_file string, landed_at timestamp")
    lines = ['{"id": "j1", "customer_name": "Cy", "product": "Pen", "amount": 2.5, "quantity": 2, "status": "SHIPPED"}', '{"product": "Pen", "id": "j2"}', '{"id": "j3", "prod', ""]
    write("order_json_lines", [(line, "raw/j.json", T[0]) for line in lines], "line string, source_file string, landed_at timestamp")
    catalog = [("Lamp", "Home", "Acme", 4.0), ("Pen", "Office", "Inko", 0.5), (" Pen", "Office", "Quill", 0.5), ("Pen", "Office", "Inko", 0.5), (None, None, None, None)]
    write("product_catalog", catalog, "product string, category string, supplier string, unit_cost double")
    early = "2026-01-01T23:29:00Z"
    events = [event(1, T[0], early), event(1, T[1], early), event(2, T[0], "2026-01-01T23:29:59.5Z"), event(3, T[0], "2026-01-01T23:29:59.25Z", "raw/gone.json"), event(4, T[0], detail=False), event(5, T[0], None, "raw/x.txt")]
    write("object_arrivals", events, "event_id long, received_at timestamp, payload string")
    return root


def rows(df):
    return {tuple(r) for r in df.collect()}


def utc(t):
    """A time as Spark returns it: without a zone, in local time."""
    return t.astimezone().replace(tzinfo=None)


def test_duplicate_order_ids(spark, folder):
    assert rows(ingest.duplicate_order_ids(spark, folder)) == {("o1", 3, 2, 2, 2)}


def test_order_parse_rejects(spark, folder):
    assert rows(ingest.order_parse_rejects(spark, folder)) == {("raw/b c.csv", "o2", "n/a", "1", "amount"), ("raw/b c.csv", None, "5", "two", "quantity"), ("raw/c.csv", "o4", "x", "y", "both")}


def test_customer_activity_span(spark, folder):
    a, b, c = (utc(t) for t in T)
    assert rows(ingest.customer_activity_span(spark, folder)) == {("Ann", a, b, 2, 2, 3), ("ann", b, b, 1, 1, 1), ("Bo", b, c, 2, 2, 2)}


def test_product_price_range(spark, folder):
    assert rows(ingest.product_price_range(spark, folder)) == {("Lamp", 3, 10.0, 10.0, 10.0, 1), ("Rug", 2, -4.0, 5.0, -4.0, 2), ("Pen", 1, 1.0, 1.0, 1.0, 1)}


def test_unmatched_products(spark, folder):
    assert rows(ingest.unmatched_products(spark, folder)) == {("lamp", 1, None, True), ("Rug", 2, -4.0, False)}


def test_catalog_duplicate_keys(spark, folder):
    assert rows(ingest.catalog_duplicate_keys(spark, folder)) == {("Pen", 3, 2, 1, 1)}


def test_customer_name_variants(spark, folder):
    assert rows(ingest.customer_name_variants(spark, folder)) == {("ann", 3, 4, "Ann")}


def test_json_schema_drift(spark, folder):
    found = {r.key_set: (r.lines, r.files) for r in ingest.json_schema_drift(spark, folder).collect()}
    assert sorted(found.values()) == [(1, 1), (1, 1), (2, 1)] and found[None] == (2, 1)


def test_order_feed_profile(spark, folder):
    found = {r.column_name: tuple(r)[1:] for r in ingest.order_feed_profile(spark, folder).collect()}
    assert found["customer_name"] == (1, 1, 5, 5) and found["id"] == (1, 0, 5, 2) and found["channel"] == (6, 1, 2, 3) and len(found) == 8


def test_category_and_product_revenue(spark, folder):
    # Lamp sells 2 x 20 and 30; each Pen row meets three catalog rows; Rug and lamp have no entry.
    by_product = {r.product: tuple(r)[1:] for r in silver.product_revenue(spark, folder).collect()}
    assert by_product == {"Lamp": (3, 7, 70.0, 1, True), "lamp": (1, 1, None, 1, False), "Rug": (2, 1, -4.0, 1, False), "Pen": (3, 3, 3.0, 0, True), None: (1, None, None, 0, False)}
    by_category = {r.category: (r.rows, r.revenue, r.from_catalog) for r in silver.category_revenue(spark, folder).collect()}
    assert by_category["Home"] == (3, 70.0, 3) and by_category["Office"] == (3, 3.0, 3) and by_category["REFUNDED"] == (1, -4.0, 0)


def test_top_customers_and_their_splits(spark, folder):
    assert rows(silver.top_customers(spark, folder, k=1)) == {(1, "Ann", 70.0, 3)}
    by_status = {(r.customer_name, r.status): (r.total_orders, r.total_spent) for r in silver.customer_status_summary(spark, folder).collect()}
    assert by_status["Ann", "COMPLETED"] == (2, 40.0) and by_status["Ann", "PENDING"] == (1, 30.0) and by_status["Bo", "REFUNDED"] == (1, -4.0)
    assert {r.total_spent for r in silver.customer_monthly_summary(spark, folder).filter("customer_name = 'Ann'").collect()} == {70.0}


def test_arrival_duplicates(spark, folder):
    assert rows(arrivals.arrival_duplicates(spark, folder)) == {(1, 2, utc(T[0]), utc(T[1]), True)}


def test_arrival_delay_stats(spark, folder):
    # Delays of 0.5, 0.75, 60 and 86,460 seconds.
    assert rows(arrivals.arrival_delay_stats(spark, folder)) == {(date(2026, 1, 1), 4, 0.75, 86460.0, 86460.0)}


def test_arrival_reconciliation(spark, folder):
    found = {r.object_key: (r.has_file, r.events) for r in arrivals.arrival_reconciliation(spark, folder).collect()}
    missing = (True, 0)
    assert found == {"raw/a.csv": (True, 3), "raw/gone.json": (False, 1), "raw/b c.csv": missing, "raw/c.csv": missing, "legacy/x.csv": missing, "raw/j.json": missing}


def test_arrival_verdict_counts(spark, folder):
    found = {(r.status, r.suffix): (r.arrivals, r["keys"]) for r in arrivals.arrival_verdict_counts(spark, folder).collect()}
    assert found == {("VALIDATED", "csv"): (3, 1), ("VALIDATED", "json"): (1, 1), ("REJECTED", "txt"): (1, 1), ("ERROR", None): (1, 0)}
