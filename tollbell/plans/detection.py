"""Anomaly detection jobs that score KPIs and merge flagged buckets into incidents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tollbell.functions.clock import ALLOWED_LATENESS
from tollbell.functions.scoring import (
    MIN_STD,
    RATE,
    REVENUE,
    Z_THRESHOLD,
    AVG_TICKET_SIZE,
)
from tollbell.operators import anomalies, blind_spots, drift, incidents, kpi
from tollbell.operators.intervals import HISTORY_DAYS
from tollbell.schemas import GAME_EVENTS, PAYMENTS
from tollbell.sources.inputs import read_input
from tollbell.sources.outputs import OutputFolder
from tollbell.sources.scratch import materialize


def anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = Z_THRESHOLD,
    ticket: float = AVG_TICKET_SIZE,
) -> DataFrame:
    """Score each bucket's success rate and revenue against its time-of-day baseline.

    The scores are not persisted.
    """
    return anomalies.anomaly_scores(
        _load_bucket_sums(spark, data_dir), threshold, ticket
    )


def seasonal_baseline(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write the baseline success rate and revenue for each five-minute time-of-day slot."""
    baseline = anomalies.compute_seasonal_baseline(_load_bucket_sums(spark, data_dir))
    return OutputFolder(spark, out_dir).replace("seasonal_baseline", baseline)


def attach_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bucket's totals to the mean and standard deviation for its time of day."""
    totals = materialize(
        kpi.compute_kpi_totals(
            kpi.compute_kpi_buckets(read_input(spark, data_dir, PAYMENTS))
        )
    )
    return anomalies.join_baseline(totals, anomalies.compute_seasonal_baseline(totals))


def rate_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = Z_THRESHOLD,
    ticket: float = AVG_TICKET_SIZE,
) -> DataFrame:
    """Score the success rate only, valuing each lost payment at the average ticket size."""
    return anomalies.anomaly_scores(
        _load_bucket_sums(spark, data_dir), threshold, ticket, [RATE]
    )


def revenue_anomalies(
    spark: SparkSession, data_dir: str, *, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Score gross revenue only, reporting the revenue shortfall as the impact."""
    return anomalies.anomaly_scores(
        _load_bucket_sums(spark, data_dir), threshold, metrics=[REVENUE]
    )


def trailing_mean_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = HISTORY_DAYS,
    min_std: float = MIN_STD,
) -> DataFrame:
    """Score each bucket against the trailing mean for the same time of day."""
    bucket_sums = _load_bucket_sums(spark, data_dir)
    return anomalies.compute_trailing_scores(
        bucket_sums, "mean", days, min_history=days, min_std=min_std
    )


def trailing_median_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = HISTORY_DAYS,
    min_std: float = MIN_STD,
) -> DataFrame:
    """Score each bucket against the trailing median, which is robust to past outages."""
    bucket_sums = _load_bucket_sums(spark, data_dir)
    return anomalies.compute_trailing_scores(
        bucket_sums, "median", days, min_history=days, min_std=min_std
    )


def band_breaches(
    spark: SparkSession, data_dir: str, *, deviations: float = Z_THRESHOLD
) -> DataFrame:
    """Return the buckets whose success rate breaches the control band around its rolling mean."""
    return anomalies.find_band_breaches(
        trailing_mean_scores(spark, data_dir), deviations
    )


def clipped_baseline(
    spark: SparkSession, data_dir: str, *, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Compute a baseline that excludes past incidents."""
    return anomalies.compute_clipped_baseline(
        _load_bucket_sums(spark, data_dir), threshold
    )


def restated_anomalies(
    spark: SparkSession, data_dir: str, *, lateness: int = ALLOWED_LATENESS
) -> DataFrame:
    """Report which anomalies are confirmed, withdrawn or added once late data is included."""
    return anomalies.reconcile_late_anomalies(
        read_input(spark, data_dir, PAYMENTS), lateness
    )


def incident_windows(
    spark: SparkSession, data_dir: str, *, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Merge adjacent flagged buckets into incidents with a time range, severity and cost."""
    return incidents.incident_windows(
        anomaly_scores(spark, data_dir, threshold=threshold)
    )


def threshold_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    thresholds: Sequence[float] = incidents.BACKTEST_THRESHOLDS,
) -> DataFrame:
    """Backtest the detector at several thresholds to compare alert volume with loss coverage."""
    return incidents.threshold_backtest(anomaly_scores(spark, data_dir), thresholds)


def segment_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    dims: Sequence[str] = blind_spots.SEGMENT_DIMENSIONS,
    threshold: float = Z_THRESHOLD,
) -> DataFrame:
    """Detect success-rate anomalies per segment to catch outages masked by aggregation."""
    return blind_spots.detect_segment_anomalies(
        _load_bucket_sums(spark, data_dir, dims), dims, threshold
    )


def silent_buckets(
    spark: SparkSession, data_dir: str, *, days: int = HISTORY_DAYS
) -> DataFrame:
    """Detect traffic gaps in which a normally active provider has no payments."""
    return blind_spots.silent_buckets(
        _load_bucket_sums(spark, data_dir, ["provider"]), days
    )


def event_volume_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Score the hourly volume of each game event type to detect drops in logins or purchases."""
    return blind_spots.event_volume_scores(
        read_input(spark, data_dir, GAME_EVENTS), threshold
    )


def linked_segment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group (region, provider) alerts that are close in time and share a region or provider."""
    return blind_spots.group_related_alerts(
        blind_spots.detect_cell_alerts(read_input(spark, data_dir, PAYMENTS))
    )


def slow_drift_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sustained increases in failures that are too small to flag in a single bucket."""
    return drift.detect_slow_drift(read_input(spark, data_dir, PAYMENTS))


def rate_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each provider's history into stable periods at success-rate change points."""
    return drift.detect_rate_change_points(read_input(spark, data_dir, PAYMENTS))


def _load_bucket_sums(
    spark: SparkSession, data_dir: str, dims: Sequence[str] = ()
) -> DataFrame:
    return kpi.compute_bucket_sums(read_input(spark, data_dir, PAYMENTS), dims)
