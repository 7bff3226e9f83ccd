"""Helpers for UTC time buckets, dates and windows.

All calculations use epoch time, so results are independent of the session time zone.
Durations are in whole seconds.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
BUCKET_SECONDS = 5 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

ALLOWED_LATENESS = 10 * MINUTE

Instant = str | date | datetime
NOW = "now"


def parse_instant(value: Instant) -> datetime:
    """Convert `now`, an ISO string, a date or a datetime to a timezone-aware UTC datetime.

    Values without a time zone are interpreted as UTC.
    """
    if value == NOW:
        return datetime.now(timezone.utc)
    if isinstance(value, str):
        try:
            value = datetime.fromisoformat(value.strip().removesuffix(" UTC"))
        except ValueError:
            raise ValueError(
                f"{value!r} is not a time like '2025-03-04 10:00:00'"
            ) from None
    if not isinstance(value, date):
        raise ValueError(f"{value!r} is not a time")
    if not isinstance(value, datetime):
        value = datetime.combine(value, time.min)
    if value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def epoch_micros(value: Instant) -> int:
    """Convert an instant to microseconds since the Unix epoch."""
    return (parse_instant(value) - EPOCH) // timedelta(microseconds=1)


def timestamp_literal(value: Instant) -> Column:
    """Return a timestamp literal that can be pushed down to a scan for file pruning."""
    return F.timestamp_micros(F.lit(epoch_micros(value)))


def in_window(ts: str, start: Instant, end: Instant) -> Column:
    """Check whether a timestamp is in the half-open interval `[start, end)`."""
    return (F.col(ts) >= timestamp_literal(start)) & (
        F.col(ts) < timestamp_literal(end)
    )


def span_pruning_filter(
    ts: str, spans: Iterable[tuple[int, int]], max_gaps: int = 16
) -> Column:
    """Build a file-pruning predicate that keeps every timestamp in `spans` (epoch microseconds).

    It excludes timestamps outside the overall range, and those in the `max_gaps` longest gaps of
    at least 12 hours between spans.
    """
    spans = sorted(spans)
    if not spans:
        return F.lit(False)
    gaps, max_end = [], spans[0][0]
    for start, end in spans:
        if start - max_end >= DAY * MICROS_PER_SECOND // 2:
            gaps.append((max_end, start))
        max_end = max(max_end, end)

    def is_before(micros: int) -> Column:
        return F.col(ts) < F.timestamp_micros(F.lit(micros))

    predicate = ~is_before(spans[0][0]) & is_before(max_end)
    for start, end in heapq.nlargest(max_gaps, gaps, key=lambda gap: gap[1] - gap[0]):
        predicate &= is_before(start) | ~is_before(end)
    return predicate


def expand_dates(days: Iterable[str], before: int = 0, after: int = 0) -> set[str]:
    """Return the given ISO dates plus the `before` days preceding and `after` following each."""
    offsets = [timedelta(days=n) for n in range(-before, after + 1)]
    return {str(date.fromisoformat(day) + offset) for day in days for offset in offsets}


def period_number(ts: Column | str, seconds: Column | int) -> Column:
    """Return the number of whole periods of length `seconds` between the epoch and a timestamp."""
    return F.floor(F.unix_seconds(ts) / seconds)


def floor_time(ts: Column | str, seconds: int) -> Column:
    """Round a timestamp down to a multiple of `seconds` since the epoch."""
    return F.timestamp_seconds(period_number(ts, seconds) * seconds)


def bucket_start(ts: Column | str = "event_ts", width: int = BUCKET_SECONDS) -> Column:
    """Truncate a timestamp to the start of its KPI bucket, aliased as `bucket_5m`."""
    return floor_time(ts, width).alias("bucket_5m")


def hour_start(ts: Column | str = "event_ts") -> Column:
    """Truncate a timestamp to the hour, aliased as `h`."""
    return floor_time(ts, HOUR).alias("h")


def utc_date(ts: Column | str = "event_ts") -> Column:
    """Return the UTC date of a timestamp, aliased as `day`."""
    return F.date_from_unix_date(period_number(ts, DAY).cast("int")).alias("day")


def seconds_since_midnight(ts: Column | str) -> Column:
    """Return the number of seconds since midnight UTC."""
    return F.pmod(F.unix_seconds(ts), F.lit(DAY))


def hour_and_minute(ts: Column | str = "bucket_5m") -> list[Column]:
    """Return the UTC hour and minute as `h` and `m`, the key columns of the stored baselines."""
    seconds = seconds_since_midnight(ts)
    return [
        (seconds / HOUR).cast("int").alias("h"),
        (seconds % HOUR / MINUTE).cast("int").alias("m"),
    ]


def add_seconds(ts: Column | str, seconds: Column | int) -> Column:
    """Add `seconds`, which may be negative, to a timestamp."""
    return F.timestamp_micros(
        F.unix_micros(ts) + F.lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )


def seconds_between(start_ts: Column | str, end_ts: Column | str) -> Column:
    """Return the elapsed time from `start_ts` to `end_ts` in fractional seconds."""
    return (F.unix_micros(end_ts) - F.unix_micros(start_ts)) / MICROS_PER_SECOND


def is_late_arrival(lateness: int = ALLOWED_LATENESS) -> Column:
    """Check whether a record was ingested at least `lateness` seconds after its bucket ended."""
    return F.col("ingest_ts") >= add_seconds(
        floor_time("event_ts", BUCKET_SECONDS), BUCKET_SECONDS + lateness
    )


def format_to_second(ts: Column | str) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss` in UTC."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return (epoch + F.make_dt_interval(secs=F.unix_seconds(ts))).cast("string")


def format_to_minute(ts: Column | str) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm` in UTC."""
    return F.substring_index(format_to_second(ts), ":", 2)
