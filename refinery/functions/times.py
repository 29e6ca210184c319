"""Run stamps and UTC calendar buckets that do not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from refinery.functions.text import col_of

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def resolve_as_of(as_of: datetime | str | None = None) -> datetime:
    """One run time per job: the given instant, or now. Naive datetimes are taken as UTC."""
    if as_of is None:
        return datetime.now(timezone.utc)
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return as_of.astimezone(timezone.utc)


def stamp_text(as_of: datetime | str | None = None) -> str:
    """The run time as yyyy-MM-dd'T'HH:mm:ss.SSS'Z' in UTC, milliseconds truncated."""
    t = resolve_as_of(as_of)
    return t.strftime("%Y-%m-%dT%H:%M:%S.") + f"{t.microsecond // 1000:03d}Z"


def stamp(as_of: datetime | str | None = None) -> Column:
    """The run stamp as a literal column, identical on every row of a run."""
    return F.lit(stamp_text(as_of))


def current_stamp() -> Column:
    """The run stamp of the current query, or in a stream of the current micro-batch."""
    now = F.current_timestamp()
    millis = F.pmod(F.unix_millis(now), F.lit(MICROS_PER_DAY // 1000))
    parts = [F.floor(millis / size) % count for size, count in ((3_600_000, 24), (60_000, 60), (1000, 60), (1, 1000))]
    return F.concat(utc_date(now).cast("string"), F.format_string("T%02d:%02d:%02d.%03dZ", *parts))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, computed from epoch microseconds."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """The timestamp truncated to its UTC hour."""
    micros = F.unix_micros(col_of(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_month(ts: Column | str) -> Column:
    """UTC month of a timestamp as 'YYYY-MM'."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """later - earlier in seconds with fractions (microsecond precision)."""
    return (F.unix_micros(col_of(later)) - F.unix_micros(col_of(earlier))) / F.lit(1_000_000.0)
