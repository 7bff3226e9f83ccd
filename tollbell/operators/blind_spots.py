"""Detectors for anomalies that bucket totals mask: segment outages, traffic gaps and volume drops."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollbell.functions.clock import (
    BUCKET_SECONDS,
    DAY,
    HOUR,
    bucket_start,
    floor_time,
    hour_start,
    add_seconds,
    seconds_since_midnight,
)
from tollbell.functions.measures import failure_counts, sum_columns
from tollbell.functions.scoring import (
    Z_THRESHOLD,
    AVG_TICKET_SIZE,
    is_below_with_tolerance,
    lost_sales,
    z_score,
)
from tollbell.operators.anomalies import with_time_of_day_baseline
from tollbell.operators.components import with_connected_component
from tollbell.operators.intervals import HISTORY_DAYS
from tollbell.operators.runs import group_consecutive_buckets
from tollbell.sources.scratch import materialize

SEGMENT_DIMENSIONS = ("platform", "region", "provider")


def detect_segment_anomalies(
    kpi: DataFrame,
    dims: Sequence[str] = SEGMENT_DIMENSIONS,
    threshold: float = Z_THRESHOLD,
    avg_ticket_size: float = AVG_TICKET_SIZE,
) -> DataFrame:
    """Detect success-rate drops in every segment of every non-empty subset of the dimensions.

    The `dims` output column names the grouping set, which distinguishes a rolled-up column from a
    null in the data.
    """
    subsets = [
        subset for n in range(1, len(dims) + 1) for subset in combinations(dims, n)
    ]
    subset_name = F.concat_ws(",", *[F.when(F.grouping(dim) == 0, dim) for dim in dims])
    segments = kpi.groupingSets(
        [[*s, "bucket_5m"] for s in subsets], *dims, "bucket_5m"
    ).agg(
        subset_name.alias("dims"),
        F.sum("pay_attempts").alias("attempts"),
        (F.sum("pay_success") / F.sum("pay_attempts")).alias("actual"),
    )
    scored = with_time_of_day_baseline(segments, ["dims", *dims]).withColumn(
        "z_score", z_score()
    )
    return scored.filter(is_below_with_tolerance(F.col("z_score"), -threshold)).select(
        "dims",
        *dims,
        "bucket_5m",
        "attempts",
        "actual",
        "baseline",
        "std",
        "z_score",
        lost_sales("attempts", avg_ticket_size).alias("impact_estimated"),
    )


def silent_buckets(kpi: DataFrame, days: int = HISTORY_DAYS) -> DataFrame:
    """Find intervals in which a normally active provider has no payments.

    A provider is expected to be active if it had payments at the same time on each of the previous
    `days` days. An empty bucket has no row to score, so each active bucket checks the next day
    instead. Buckets after the latest payment across all providers are not reported.
    """
    active_buckets = materialize(
        kpi.groupBy("provider", "bucket_5m").agg(*sum_columns("pay_attempts"))
    )
    slot_window = Window.partitionBy(
        "provider", seconds_since_midnight("bucket_5m")
    ).orderBy("bucket_5m")
    next_day = add_seconds("bucket_5m", DAY)
    has_full_history = F.lag("bucket_5m", days - 1).over(slot_window) == add_seconds(
        "bucket_5m", -(days - 1) * DAY
    )
    next_day_buckets = active_buckets.filter(F.col("provider").isNotNull()).select(
        "provider",
        next_day.alias("bucket_5m"),
        (
            has_full_history
            & ~F.lead("bucket_5m").over(slot_window).eqNullSafe(next_day)
        ).alias("silent"),
        F.sum("pay_attempts")
        .over(slot_window.rowsBetween(1 - days, 0))
        .alias("earlier_attempts"),
    )
    latest_bucket = active_buckets.agg(F.max("bucket_5m")).scalar()
    missing_buckets = next_day_buckets.filter(
        F.col("silent") & (F.col("bucket_5m") <= latest_bucket)
    )
    expected = (F.sum("earlier_attempts") / days).alias("expected_attempts")
    gaps = group_consecutive_buckets(missing_buckets, ["provider"], expected)
    return gaps.withColumnsRenamed(
        {"window_start": "gap_start", "window_end": "gap_end"}
    )


def event_volume_scores(events: DataFrame, threshold: float = Z_THRESHOLD) -> DataFrame:
    """Score each event name's hourly count against its hour-of-day baseline.

    Missing hours are zero-filled on every day that has any event, so an event name that stops
    arriving is still scored.
    """
    counts = materialize(
        events.groupBy("event_name", hour_start()).agg(F.count("*").alias("cnt"))
    )
    active_days = counts.agg(F.collect_set(floor_time("h", DAY))).scalar()
    name_days = (
        counts.select("event_name").distinct().withColumn("day", F.explode(active_days))
    )
    name_hours = name_days.withColumn(
        "offset", F.explode(F.lit(list(range(0, DAY, HOUR))))
    )
    zero_counts = name_hours.select(
        "event_name",
        add_seconds("day", F.col("offset")).alias("h"),
        F.lit(0).alias("cnt"),
    )
    dense_counts = (
        counts.unionByName(zero_counts)
        .groupBy("event_name", "h")
        .agg(*sum_columns("cnt"))
    )
    with_baseline = with_time_of_day_baseline(dense_counts, ["event_name"], "h", "cnt")
    scored = with_baseline.withColumn("z_score", z_score("cnt"))
    return scored.withColumn("is_anomaly", F.col("z_score") < -threshold)


def detect_cell_alerts(
    payments: DataFrame, threshold: float = Z_THRESHOLD, min_failures: int = 2
) -> DataFrame:
    """Flag (bucket, region, provider) cells with significantly more failures than the overall rate predicts."""
    cells = materialize(
        payments.groupBy(bucket_start(), "region", "provider").agg(*failure_counts())
    )
    cells = cells.withColumn(
        "p", cells.agg(F.sum("failures") / F.sum("attempts")).scalar()
    )
    expected = F.col("attempts") * F.col("p")
    upper_limit = expected + threshold * F.sqrt(expected * (1 - F.col("p")))
    alerts = cells.filter(
        (F.col("failures") >= min_failures) & (F.col("failures") > upper_limit)
    )
    return alerts.select("bucket_5m", "region", "provider", "failures").dropna()


def group_related_alerts(alerts: DataFrame) -> DataFrame:
    """Group related cell alerts, identifying each group by its first alert.

    Alerts are related if their buckets are equal or adjacent and they share the region or the
    provider. This avoids a pairwise self-join: each alert belongs to one run of consecutive buckets
    for its region and one for its provider, and adds a single edge between those two runs.
    """
    alerts = alerts.withColumn("alert", F.struct("bucket_5m", "region", "provider"))
    for dim in ("region", "provider"):
        dim_window = Window.partitionBy(dim).orderBy("alert")
        continues_run = F.col("bucket_5m") <= add_seconds(
            F.lag("bucket_5m").over(dim_window), BUCKET_SECONDS
        )
        alerts = alerts.withColumn(
            "opener", F.when(continues_run, None).otherwise(F.col("alert"))
        )
        alerts = alerts.withColumn(f"{dim}_run", F.max("opener").over(dim_window))
    alerts = materialize(alerts.drop("alert", "opener"))

    edges = alerts.select(
        F.col("region_run").alias("a"), F.col("provider_run").alias("b")
    )
    grouped = with_connected_component(alerts, "region_run", edges)
    group_sizes = grouped.groupBy("component").agg(F.count("*").alias("group_size"))
    return grouped.join(group_sizes, "component").select(
        "bucket_5m",
        "region",
        "provider",
        "failures",
        F.col("component.bucket_5m").alias("group_start"),
        F.col("component.region").alias("group_region"),
        F.col("component.provider").alias("group_provider"),
        "group_size",
    )
