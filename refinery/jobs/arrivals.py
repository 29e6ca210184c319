"""Reports over file-arrival events: verdicts, the trigger rule, redeliveries,
reconciliation with landed files, and delivery delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.times import seconds_between, utc_date
from refinery.jobs import common
from refinery.operators.clean import clean_orders
from refinery.operators.enrich import to_silver, enrich
from refinery.operators.events import (
    INGEST_BUCKET,
    RAW_PREFIX,
    VERDICT_COLUMNS,
    admitted_arrivals,
    match_events,
    parse_events,
    reply_body,
    validate_events,
)
from refinery.operators.jsonlines import parse_lines
from refinery.operators.stats import ceil_fraction, exact_quantiles
from refinery.sources.files import is_data_file_name
from refinery.sources.tables import read_table, stored


def arrival_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for every arrival event: VALIDATED, REJECTED or ERROR."""
    return validate_events(common.arrivals(spark, folder)).select(*VERDICT_COLUMNS)


def arrival_replies(spark: SparkSession, folder: str) -> DataFrame:
    """The validator's reply to every arrival event, recorded before anything is loaded."""
    verdicts = validate_events(common.arrivals(spark, folder))
    return stored(verdicts.select("event_id", "received_at", "status_code", reply_body().alias("body")), "replies")


def arrival_rule_match(spark: SparkSession, folder: str, bucket: str = INGEST_BUCKET, prefix: str | None = RAW_PREFIX) -> DataFrame:
    """Arrivals the ingest trigger rule admits."""
    return match_events(common.arrivals(spark, folder), bucket, prefix).select("event_id", "received_at", "bucket", "object_key")


def arrival_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Events delivered more than once, the spread of their deliveries, and whether
    every delivery carried the same payload."""
    g = common.arrivals(spark, folder).groupBy("event_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        (F.count_distinct("payload") == 1).alias("same_payload"),
    )
    return g.filter(F.col("deliveries") >= 2)


def arrival_verdict_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Arrivals and distinct keys per bucket, verdict and lower-cased file suffix."""
    v = arrival_verdicts(spark, folder)
    key = F.col("object_key")
    segment = F.substring_index(key, "/", -1)
    suffix = F.when(key.endswith("/"), F.lit("/")).when(segment.contains("."), F.lower(F.substring_index(segment, ".", -1)))
    return v.withColumn("suffix", suffix).groupBy("bucket", "status", "suffix").agg(
        F.count(F.lit(1)).alias("arrivals"), F.count_distinct("object_key").alias("keys")
    )


def arrival_delay_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC event date: events, median, 99th percentile and largest delivery delay."""
    p = parse_events(common.arrivals(spark, folder))
    event_time = F.when(F.col("_has_records"), F.col("_record_time")).otherwise(F.col("_time")).try_cast("timestamp")
    timed = p.filter(F.col("_parsed")).withColumn("_t", event_time).filter(F.col("_t").isNotNull())
    delays = timed.select(utc_date("_t").alias("event_date"), seconds_between("received_at", "_t").alias("delay"))
    q = exact_quantiles(
        delays,
        ["event_date"],
        "delay",
        {"median_delay": lambda n: ceil_fraction(n, 1, 2), "p99_delay": lambda n: ceil_fraction(n, 99, 100)},
        step=1.0,
    )
    return q.select("event_date", F.col("n").alias("events"), "median_delay", "p99_delay", F.col("max_value").alias("max_delay"))


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct source_file values of the three order tables."""
    names = [common.order_feed(spark, folder), common.legacy_feed(spark, folder), common.json_lines(spark, folder)]
    files = names[0].select("source_file")
    for t in names[1:]:
        files = files.unionByName(t.select("source_file"))
    return files.distinct()


def arrival_reconciliation(spark: SparkSession, folder: str, bucket: str = INGEST_BUCKET) -> DataFrame:
    """Landed files against admitted arrival events: files without events and events
    without files. Events are pre-aggregated per key before the full outer join."""
    events = admitted_arrivals(common.arrivals(spark, folder), bucket).groupBy("object_key").agg(
        F.count(F.lit(1)).alias("events"), F.min("received_at").alias("first_received")
    )
    files = landed_files(spark, folder).select(F.col("source_file").alias("_file"), F.lit(True).alias("has_file"))
    j = files.join(events, files["_file"] == events["object_key"], "full_outer")
    return j.select(
        F.coalesce("_file", "object_key").alias("object_key"),
        F.coalesce("has_file", F.lit(False)).alias("has_file"),
        F.coalesce("events", F.lit(0)).cast("long").alias("events"),
        "first_received",
    )


def landed_size_check(spark: SparkSession, folder: str, bucket: str = INGEST_BUCKET) -> DataFrame:
    """Announced against stored object sizes: cut-off, changed, missing and unannounced files."""
    events = admitted_arrivals(common.arrivals(spark, folder), bucket).groupBy("object_key").agg(F.max(F.struct("received_at", "size_bytes")).alias("event"))
    objects = read_table(spark, folder, "bucket_listing").filter(is_data_file_name("object_key"))
    objects = objects.groupBy("object_key").agg(F.max(F.struct("last_modified", "size_bytes")).alias("object"))
    announced, landed = F.col("event.size_bytes"), F.col("object.size_bytes")
    outcome = (
        F.when(F.col("object").isNull(), "missing")
        .when(F.col("event").isNull(), "unannounced")
        .when(announced.isNull(), "unknown")
        .when(landed < announced, "short")
        .when(landed > announced, "long")
        .otherwise("same")
    )
    sides = events.join(objects, "object_key", "full_outer")
    return sides.select("object_key", announced.alias("announced_bytes"), landed.alias("landed_bytes"), F.col("object.last_modified"), outcome.alias("outcome"))


def admitted_sources(spark: SparkSession, folder: str, bucket: str = INGEST_BUCKET) -> DataFrame:
    """Landed files that at least one admitted arrival announced (one row per file)."""
    rec = arrival_reconciliation(spark, folder, bucket)
    return rec.filter(F.col("has_file") & (F.col("events") >= 1)).select(F.col("object_key").alias("source_file"))


def announced_orders(feed: DataFrame, lines: DataFrame) -> DataFrame:
    """Order rows of the standard feed and the JSON Lines exports, all as raw text,
    with their source_file."""
    cols = ("id", "customer_name", "product", "amount", "quantity", "status")
    csv_rows = feed.select("source_file", *cols)
    json_rows = parse_lines(lines).select("source_file", *cols)
    return csv_rows.unionByName(json_rows)


def admitted_files_silver(spark: SparkSession, folder: str, as_of=common.REPORT_AS_OF) -> DataFrame:
    """Silver rows, with source_file, of only the order files an admitted arrival announced."""
    rows = announced_orders(common.order_feed(spark, folder), common.json_lines(spark, folder))
    admitted_rows = rows.join(admitted_sources(spark, folder), "source_file", "left_semi")
    cleaned = clean_orders(admitted_rows, as_of, keep=("source_file",))
    return to_silver(enrich(cleaned, common.catalog(spark, folder)), ("source_file",)).withColumn("id", F.col("id").cast("string"))
