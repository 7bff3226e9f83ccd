"""Build anomaly lists, loss summaries and incidents from scored buckets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollbell.functions.scoring import METRICS, is_below_with_tolerance
from tollbell.operators.causes import with_recommended_actions, root_causes
from tollbell.operators.joins import broadcast_if_small
from tollbell.operators.kpi import compute_kpi_trend
from tollbell.operators.reach import affected_users
from tollbell.operators.runs import group_consecutive_buckets
from tollbell.sources.scratch import materialize

BACKTEST_THRESHOLDS = (2.0, 2.5, 3.0, 3.5, 4.0)


def get_flagged_buckets(scores: DataFrame) -> DataFrame:
    """Return the rows flagged as anomalies in time order, with their estimated impact."""
    flagged = scores.filter("is_anomaly").select(
        F.col("bucket_5m").alias("anomaly_start"),
        "metric",
        "actual",
        "baseline",
        "z_score",
        "impact_estimated",
    )
    return flagged.orderBy("anomaly_start", "metric")


def build_highlighted_trend(kpi: DataFrame, scores: DataFrame) -> DataFrame:
    """Return the KPI trend with `highlighted` set for buckets flagged on either metric."""
    flagged = scores.filter("is_anomaly").select(
        F.col("bucket_5m").alias("time_bucket"),
        F.col("is_anomaly").alias("highlighted"),
    )
    trend = compute_kpi_trend(kpi).join(flagged.distinct(), "time_bucket", "left")
    return trend.fillna({"highlighted": False}).orderBy("time_bucket")


def summarize_impact(scores: DataFrame) -> DataFrame:
    """Return one row with the time range and total impact of all anomalies; all null if none exist.

    `window_end` is the start of the last flagged bucket, and a bucket flagged on both metrics
    contributes both impacts. Neither caveat applies to `incident_windows`.
    """
    return scores.filter("is_anomaly").agg(
        F.min("bucket_5m").alias("window_start"),
        F.max("bucket_5m").alias("window_end"),
        F.sum("impact_estimated").alias("estimated_impact"),
    )


def loss_summary(scores: DataFrame, kpi: DataFrame) -> DataFrame:
    """Return the impact summary with `affected_dau`, the sum of payers over flagged buckets' cells.

    The sum counts a player once per KPI cell. Use `affected_users` for a distinct count.
    """
    flagged = materialize(scores.filter("is_anomaly"))
    flagged_cells = kpi.join(
        broadcast_if_small(flagged.select("bucket_5m")), "bucket_5m", "left_semi"
    )
    summary = summarize_impact(flagged).withColumnRenamed(
        "estimated_impact", "estimated_loss"
    )
    return summary.withColumn(
        "affected_dau", flagged_cells.agg(F.sum("dau_5m")).scalar()
    )


def incident_windows(scores: DataFrame) -> DataFrame:
    """Group consecutive flagged buckets into incidents, using each bucket's largest flagged impact."""
    flagged_buckets = (
        scores.filter("is_anomaly")
        .groupBy("bucket_5m")
        .agg(
            F.min("z_score").alias("z_score"),
            F.max("impact_estimated").alias("impact_estimated"),
        )
    )
    return group_into_incidents(flagged_buckets)


def group_into_incidents(flagged: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Build incidents with their severity and impact from one flagged row per key and bucket."""
    return group_consecutive_buckets(
        flagged,
        keys,
        F.min("z_score").alias("min_z"),
        F.sum("impact_estimated").alias("estimated_impact"),
    )


def with_affected_users(
    incidents: DataFrame, payments: DataFrame, events: DataFrame
) -> DataFrame:
    """Add each incident's payer, failed-payer and daily player counts, and its affected share."""
    user_counts = affected_users(payments, events, to_review_windows(incidents))
    return incidents.join(
        user_counts.withColumnRenamed("window_id", "window_start"), "window_start"
    )


def find_incident_causes(
    incidents: DataFrame, payments: DataFrame, playbook: DataFrame
) -> DataFrame:
    """Return each incident's root-cause cards and recommended actions, keyed by `window_start`."""
    cards = with_recommended_actions(
        root_causes(payments, to_review_windows(incidents)), playbook
    )
    return cards.withColumnRenamed("window_id", "window_start")


def threshold_backtest(
    scores: DataFrame, thresholds: Sequence[float] = BACKTEST_THRESHOLDS
) -> DataFrame:
    """Compute the flagged bucket count, incident count and impact for each metric and threshold."""
    threshold_col = F.explode(F.lit(sorted({float(t) for t in thresholds}))).alias(
        "threshold"
    )
    flagged = scores.select("*", threshold_col).filter(
        is_below_with_tolerance(F.col("z_score"), -F.col("threshold"))
    )
    keys = ["metric", "threshold"]
    metrics = scores.sparkSession.range(1).select(
        F.explode(F.lit(list(METRICS))).alias("metric")
    )
    incidents = group_into_incidents(flagged, keys).unionByName(
        metrics.select("metric", threshold_col), allowMissingColumns=True
    )
    totals = incidents.groupBy(*keys).agg(
        F.sum("n_buckets").alias("flagged_buckets"),
        F.count("n_buckets").alias("incidents"),
        F.sum("estimated_impact").alias("estimated_impact"),
    )
    return totals.fillna(0)


def to_review_windows(incidents: DataFrame) -> DataFrame:
    """Convert incidents to review windows. Incidents never overlap, so the start time is the ID."""
    return incidents.withColumn("window_id", F.col("window_start"))
