"""Reports compared with their DuckDB statements over the sf0.01 tables."""

import math
from datetime import datetime, timezone

import duckdb
import pytest

from refinery.jobs import ingest, silver

TABLES = ("order_feed", "product_catalog")


def _norm(v):
    if isinstance(v, datetime):
        # PySpark returns naive local times, DuckDB aware UTC ones: compare instants.
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def _bag(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def con(folder):
    c = duckdb.connect()
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return c


@pytest.mark.parametrize(
    "query,sql",
    [
        (silver.silver_build, silver.SILVER_BUILD_SQL),
        (silver.orders_clean, silver.ORDERS_CLEAN_SQL),
        (silver.customer_summary, silver.CUSTOMER_SUMMARY_SQL),
        (silver.status_summary, silver.STATUS_SUMMARY_SQL),
        (silver.supplier_revenue, silver.SUPPLIER_REVENUE_SQL),
        (ingest.daily_landed_revenue, ingest.DAILY_LANDED_REVENUE_SQL),
        (ingest.file_load_stats, ingest.FILE_LOAD_STATS_SQL),
    ],
)
def test_query_matches_sql(spark, con, folder, query, sql):
    got = query(spark, folder).collect()
    want = con.execute(sql).fetchall()
    assert len(got) == len(want)
    assert _bag(got) == _bag(want)
