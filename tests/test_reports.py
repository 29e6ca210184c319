"""Reports over small hand-written tables, with the expected rows written out."""

import json
from datetime import datetime

import pytest

from refinery.jobs import arrivals, ingest, silver

FEED = "id string, customer_name string, product string, amount string, quantity string, status string, channel string, source_file string, landed_at timestamp"
DAY = [datetime(2026, 1, d) for d in range(1, 9)]


@pytest.fixture
def table(spark, workdir):
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{workdir}/{name}.parquet")

    return write


def order(product, amount, quantity, file="a.csv", landed=DAY[0], id="1", channel=None):
    return (id, "Ann", product, amount, quantity, "PENDING", channel, file, landed)


def test_supplier_margin(spark, workdir, table):
    rows = [order("Lamp", "10", "2"), order("Lamp", "3", "1"), order("Lamp", "-10", "1"), order("Lamp", "x", "1"), order("Pen", "1", "1"), order("Rug", "9", "1"), order("Cup", "9", "1")]
    table("order_feed", rows, FEED)
    table("product_catalog", [("Lamp", "Home", "Acme", 4.005), ("Pen", "Office", "Inko", 0.5), ("Pen", "Office", "Quill", 1.5), ("Cup", "Home", None, None)], "product string, category string, supplier string, unit_cost double")
    got = {r.supplier: tuple(r)[1:] for r in silver.supplier_margin(spark, workdir).collect()}
    assert got == {"Acme": (3, 13.0, 8.01, 4.99, 1), "Inko": (1, 1.0, 0.5, 0.5, 0), "Quill": (1, 1.0, 1.5, -0.5, 1)}


def test_reuploaded_files(spark, workdir, table):
    one, two = dict(product="Lamp", amount="10", quantity="2"), dict(product="Pen", amount="1", quantity="x")
    rows = [order(**one, file="b.csv", landed=DAY[1]), order(**two, file="b.csv", landed=DAY[2])]
    rows += [order(**two, file="a.csv", landed=DAY[3]), order(**one, file="a.csv", landed=DAY[4]), order(**one, file="a.csv", landed=DAY[4])]
    rows += [order(**one, file="c.csv", landed=DAY[0]), order(**one, file="d.csv", channel="web"), order(**two, file="f.csv"), order(**two, file="e.csv")]
    # A value that moved to the next column makes another line.
    rows += [order("Lamp", None, "5", file="g.csv"), order("Lamp", "5", None, file="h.csv")]
    table("order_feed", rows, FEED)
    got = sorted(tuple(r) for r in ingest.reuploaded_files(spark, workdir).collect())
    assert got == [("a.csv", "b.csv", DAY[3], 3, 40.0), ("f.csv", "e.csv", DAY[0], 1, None)]


def test_landed_size_check(spark, workdir, table):
    def event(i, key, size, day=0):
        size = "" if size is None else f', "size": {size}'
        return i, DAY[day], f'{{"detail": {{"bucket": {{"name": "orders-landing-dev-q7k2"}}, "object": {{"key": "{key}"{size}}}}}}}'

    events = [event(1, "a.csv", 5), event(1, "a.csv", 5), event(2, "b.csv", 5), event(3, "b.csv", 9, 1), event(4, "c.csv", None), event(5, "d.csv", '"5"'), event(6, "e.csv", 5), event(7, "f.csv", 1.5), event(8, "h.csv", 3)]
    table("object_arrivals", events, "event_id long, received_at timestamp, payload string")
    objects = [("a.csv", 5, DAY[0]), ("b.csv", 9, DAY[0]), ("b.csv", 7, DAY[1]), ("c.csv", 1, DAY[0]), ("d.csv", 5, DAY[0]), ("f.csv", 1, DAY[0]), ("g.JSON", 2, DAY[0]), ("x.txt", 2, DAY[0]), ("h.csv", 4, DAY[0])]
    table("bucket_listing", objects, "object_key string, size_bytes long, last_modified timestamp")
    got = {r.object_key: (r.announced_bytes, r.landed_bytes, r.outcome) for r in arrivals.landed_size_check(spark, workdir).collect()}
    assert got == {
        "a.csv": (5, 5, "same"), "b.csv": (9, 7, "short"), "c.csv": (None, 1, "unknown"), "d.csv": (None, 5, "unknown"),
        "e.csv": (5, None, "missing"), "f.csv": (None, 1, "unknown"), "g.JSON": (None, 2, "unannounced"), "h.csv": (3, 4, "long"),
    }


def test_arrival_replies_are_ascii_json(spark, workdir, table):
    keys = ["raw/\u00f1 \U0001f600.csv", 'a"b\\c/\n\x7f.csv', "x.txt"]
    payload = lambda key: json.dumps({"detail": {"object": {"key": key}}}, ensure_ascii=False)
    table("object_arrivals", [(i, DAY[0], payload(k)) for i, k in enumerate(keys)] + [(3, DAY[0], "{")], "event_id long, received_at timestamp, payload string")
    got = {r.event_id: (r.status_code, r.body) for r in arrivals.arrival_replies(spark, workdir).collect()}
    reply = lambda key: json.dumps({"status": "VALIDATED", "bucket": None, "key": key}).replace("\x7f", "\\u007f")
    assert got == {0: (200, reply(keys[0])), 1: (200, reply(keys[1])), 2: (400, '{"status": "REJECTED", "reason": "Unsupported file extension"}'), 3: (500, None)}


def test_catalog_orphans(spark, workdir, table):
    table("order_feed", [order(" Lamp ", "1", "1")], FEED)
    table("order_feed_legacy", [("Pen",), (None,)], "product string")
    table("order_json_lines", [('{"product": " Cup "}', "j.json", DAY[0]), ('{"product": "Rug"', "j.json", DAY[0])], "line string, source_file string, landed_at timestamp")
    catalog = [("Lamp", 1.0), ("Pen", 1.0), ("Cup", 1.0), ("Rug", 1.0), (" Rug", 2.0), ("lamp", 1.0), (None, 1.0)]
    table("product_catalog", [(p, None, None, c) for p, c in catalog], "product string, category string, supplier string, unit_cost double")
    assert {tuple(r) for r in ingest.catalog_orphans(spark, workdir).collect()} == {("Rug", 2), ("lamp", 1)}
