"""Five-minute payment KPIs and their roll-ups.

Strings are compared exactly and null forms its own group, so dirty values stay visible instead of
being merged. Rows are not deduplicated. Buckets without payments produce no row.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbell.functions.clock import (
    BUCKET_SECONDS,
    Instant,
    bucket_start,
    utc_date,
    hour_start,
    in_window,
    parse_instant,
)
from tollbell.functions.measures import (
    kpi_sums,
    rounded_success_rate,
    is_success,
    sum_columns,
)
from tollbell.schemas import DIMENSIONS

KPI_SUM_COLUMNS = ("revenue", "pay_attempts", "pay_success")


def count_hourly_events(events: DataFrame) -> DataFrame:
    """Count events per clock hour in time order, as a quick completeness check on a load."""
    return events.groupBy(hour_start()).agg(F.count("*").alias("cnt")).orderBy("h")


def compute_kpi_buckets(
    payments: DataFrame, dims: Sequence[str] = DIMENSIONS, width: int = BUCKET_SECONDS
) -> DataFrame:
    """Compute gross revenue, attempts, successes, success rate and distinct payers per KPI cell.

    A cell is one combination of bucket and `dims` values. Spark partially aggregates by payer
    first, so a high-volume cell is spread across many tasks.
    """
    return payments.groupBy(bucket_start(width=width), *dims).agg(
        *kpi_sums(),
        rounded_success_rate(F.count_if(is_success()), F.count("*")),
        F.count_distinct("user_id").alias("dau_5m"),
    )


def aggregate_kpi_cells(
    payer_totals: DataFrame, dims: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Roll up per-payer totals into KPI cells, including any extra aggregates."""
    return payer_totals.groupBy("bucket_5m", *dims).agg(
        *sum_columns(*KPI_SUM_COLUMNS),
        rounded_success_rate(F.sum("pay_success"), F.sum("pay_attempts")),
        F.count("*").alias("dau_5m"),
        *extra_aggs,
    )


def compute_bucket_sums(payments: DataFrame, dims: Sequence[str] = ()) -> DataFrame:
    """Compute KPI sums per bucket in one shuffle, omitting the payer count, which scoring ignores."""
    return payments.groupBy(bucket_start(), *dims).agg(*kpi_sums())


def compute_window_kpi(payments: DataFrame, start: Instant, end: Instant) -> DataFrame:
    """Compute the KPI cells whose bucket starts in a window, scanning only payments near it."""
    scan_end = parse_instant(end) + timedelta(seconds=BUCKET_SECONDS)
    cells = compute_kpi_buckets(payments.filter(in_window("event_ts", start, scan_end)))
    return cells.filter(in_window("bucket_5m", start, end))


def compute_kpi_totals(kpi: DataFrame) -> DataFrame:
    """Sum the KPI cells of each bucket. The success rate is a ratio of sums, not a mean of rates.

    `dau_5m` is summed across cells, so a player who used two providers is counted twice.
    """
    totals = kpi.groupBy("bucket_5m").agg(*sum_columns(*KPI_SUM_COLUMNS, "dau_5m"))
    return totals.withColumn(
        "pay_success_rate", F.try_divide("pay_success", "pay_attempts")
    )


def compute_kpi_trend(kpi: DataFrame) -> DataFrame:
    """Return bucket totals as a time series for charting, with the success rate as a percentage."""
    series = compute_kpi_totals(kpi).select(
        F.col("bucket_5m").alias("time_bucket"),
        "revenue",
        (F.col("pay_success_rate") * 100).alias("pay_success_rate_pct"),
        "pay_attempts",
        "pay_success",
        "dau_5m",
    )
    return series.orderBy("time_bucket")


def summarize_kpi_by_day(kpi: DataFrame) -> DataFrame:
    """Return a KPI table's cell count, attempts, successes and revenue per UTC day."""
    return kpi.groupBy(utc_date("bucket_5m")).agg(
        F.count("*").alias("cells"),
        *sum_columns("pay_attempts", "pay_success", "revenue"),
    )
