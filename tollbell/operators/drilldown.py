"""Drill-down queries for a single half-open time window, [start, end).

Slices are computed from KPI cells and include the buckets that start in the window. Error codes,
samples and devices are computed from individual payments and filter on exact timestamps.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbell.functions.clock import NOW, Instant, in_window, parse_instant
from tollbell.functions.measures import is_failure, rounded_success_rate
from tollbell.operators.kpi import compute_kpi_trend

SLICES = {
    "version": ("platform", "app_version"),
    "region": ("region", "platform", "app_version"),
    "provider": ("provider", "platform", "app_version"),
}

# Label for attempts with a null error code, regardless of their status.
NO_ERROR_LABEL = "SUCCESS"

SAMPLE_SIZE = 20
SAMPLE_ORDER = ("event_ts", "user_id", "provider", "error_code", "amount")
PEAK_HOUR = 10


def get_recent_peak_window(as_of: Instant = NOW) -> tuple[datetime, datetime]:
    """Return the peak hour, 10:00 to 11:00 UTC, of the day before `as_of` (default: today)."""
    midnight = parse_instant(parse_instant(as_of).date())
    start = midnight + timedelta(days=-1, hours=PEAK_HOUR)
    return start, start + timedelta(hours=1)


def compute_slice_rates(
    kpi: DataFrame, dims: Sequence[str], start: Instant, end: Instant
) -> DataFrame:
    """Compute the success rate per segment of the given dimensions, lowest rate first."""
    segments = (
        kpi.filter(in_window("bucket_5m", start, end))
        .groupBy(*dims)
        .agg(*_slice_sums())
    )
    return segments.select("*", rounded_success_rate()).orderBy(
        "pay_success_rate", *dims
    )


def compute_standard_slices(kpi: DataFrame, start: Instant, end: Instant) -> DataFrame:
    """Compute all three standard slices in one pass, ordered by `section`, then lowest rate first."""
    dims = ["region", "provider", "platform", "app_version"]
    section = (
        F.when(F.grouping("region") == 0, "region")
        .when(F.grouping("provider") == 0, "provider")
        .otherwise("version")
    )
    segments = (
        kpi.filter(in_window("bucket_5m", start, end))
        .groupingSets([list(slice_dims) for slice_dims in SLICES.values()], *dims)
        .agg(section.alias("section"), *_slice_sums())
    )
    rates = segments.select(
        "section", *dims, "attempts", "success", rounded_success_rate()
    )
    return rates.orderBy("section", "pay_success_rate", *dims)


def segment_trend(
    kpi: DataFrame, segment: Mapping[str, str | None], start: Instant, end: Instant
) -> DataFrame:
    """Compute the KPI trend for the cells that match every dimension value in `segment`."""
    cells = kpi.filter(in_window("bucket_5m", start, end))
    for dim, value in segment.items():
        cells = cells.filter(F.col(dim).eqNullSafe(value))
    return compute_kpi_trend(cells)


def error_code_counts(payments: DataFrame, start: Instant, end: Instant) -> DataFrame:
    """Count attempts per error code, most frequent first.

    Null codes are labelled after grouping, so they are not merged with a stored code that
    happens to equal the label.
    """
    window_payments = payments.filter(in_window("event_ts", start, end))
    counts = window_payments.groupBy("error_code").agg(F.count("*").alias("cnt"))
    return counts.fillna({"error_code": NO_ERROR_LABEL}).orderBy(
        F.desc("cnt"), "error_code"
    )


def failure_samples(
    payments: DataFrame, start: Instant, end: Instant, n: int = SAMPLE_SIZE
) -> DataFrame:
    """Return the `n` earliest failed payments, breaking ties on every column for determinism."""
    return (
        payments.filter(in_window("event_ts", start, end) & is_failure())
        .select(
            "event_ts", "user_id", "provider", "payment_status", "error_code", "amount"
        )
        .orderBy(*SAMPLE_ORDER)
        .limit(n)
    )


def _slice_sums() -> list[Column]:
    return [
        F.sum("pay_attempts").alias("attempts"),
        F.sum("pay_success").alias("success"),
    ]
