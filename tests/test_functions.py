from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from refinery.functions import (
    average_cents,
    cents,
    cents_to_money,
    is_unreadable,
    line_total,
    name_normal_form,
    parse_number,
    parse_whole,
    stamp_text,
    utc_date,
    utc_hour_start,
)


@pytest.mark.parametrize(
    "text,expected",
    [
        ("12.30", 12.3),
        (" 12.5 ", 12.5),
        ("\t7\n", 7.0),
        ("12e0", 12.0),
        ("1E2", 100.0),
        ("-4.00", -4.0),
        ("+3", 3.0),
        (".5", 0.5),
        ("12.", 12.0),
        ("12.345", 12.345),
        ("n/a", None),
        ("$12.30", None),
        ("12,30", None),
        ("NaN", None),
        ("Infinity", None),
        ("1d", None),
        ("two", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_number(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_number("t")).first()[0]
    assert got == expected


@pytest.mark.parametrize("text,expected", [("2", 2), ("2.0", 2), ("2.7", 2), ("-2.7", -2), (" 3", 3), ("0", 0), ("two", None), ("1e20", None)])
def test_parse_whole_truncates_toward_zero(spark, text, expected):
    assert spark.createDataFrame([(text,)], "t string").select(parse_whole("t")).first()[0] == expected


def test_unreadable_ignores_null_and_empty(spark):
    df = spark.createDataFrame([("n/a",), ("",), (None,), ("1.5",), ("-3",)], "t string")
    assert [r[0] for r in df.select(is_unreadable("t")).collect()] == [True, False, False, False, False]


def test_line_total_rounds_half_up_and_propagates_null(spark):
    df = spark.createDataFrame([(1.005, 1), (2.675, 1), (10.0, None), (None, 2), (0.01, 3)], "a double, q int")
    assert [r[0] for r in df.select(line_total("a", "q")).collect()] == [1.01, 2.68, None, None, 0.03]


def test_average_cents_rounds_half_away_from_zero(spark):
    # (cents, n) -> expected average in currency units
    cases = [(5, 2, 0.03), (-5, 2, -0.03), (1600, 3, 5.33), (2001, 2, 10.01), (0, 4, 0.0), (None, 0, None), (7, 0, None)]
    df = spark.createDataFrame([(c, n) for c, n, _ in cases], "c long, n long")
    got = [r[0] for r in df.select(average_cents("c", "n")).collect()]
    assert got == [e for _, _, e in cases]


def test_cents_round_trip(spark):
    df = spark.createDataFrame([(1098.93,), (0.1,), (-407.02,), (None,)], "p double")
    rows = df.select(cents("p").alias("c")).select("c", cents_to_money("c")).collect()
    assert [tuple(r) for r in rows] == [(109893, 1098.93), (10, 0.1), (-40702, -407.02), (None, None)]


def test_stamp_is_utc_with_milliseconds():
    t = datetime(2026, 3, 1, 1, 2, 3, 456789, tzinfo=timezone.utc)
    assert stamp_text(t) == "2026-03-01T01:02:03.456Z"
    assert stamp_text("2026-03-01T01:02:03Z") == "2026-03-01T01:02:03.000Z"


def test_utc_buckets_ignore_session_zone(spark):
    ts = datetime(2026, 1, 1, 23, 30, 0, tzinfo=timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    d, h = df.select(utc_date("t"), F.date_format(utc_hour_start("t"), "HH")).first()
    assert str(d) == "2026-01-01"
    assert spark.createDataFrame([(ts,)], "t timestamp").select(F.unix_micros(utc_hour_start("t"))).first()[0] == int(
        datetime(2026, 1, 1, 23, tzinfo=timezone.utc).timestamp() * 1_000_000
    )


def test_name_normal_form(spark):
    # Made-up names for the test: case, padding, NBSP, decomposed accents, full-width letters.
    names = ["  Ann  Lee ", "ann lee", "Ann Lee", "René", "René", "Ａnn", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(name_normal_form("n")).collect()]
    assert got == ["ann lee", "ann lee", "ann lee", "rené", "rené", "ann", None]
