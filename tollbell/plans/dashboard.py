"""Jobs for the overview dashboard: event volumes, KPI series, anomaly flags and the loss summary.

Given a `namespace`, jobs read its gold tables instead of the payments. Passing a `threshold`
recomputes the anomaly flags; otherwise the stored or default flags are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbell.functions.clock import BUCKET_SECONDS
from tollbell.operators import incidents, kpi
from tollbell.plans.detection import anomaly_scores
from tollbell.plans.layers import get_gold_warehouse, read_gold
from tollbell.schemas import GAME_EVENTS, GOLD_ANOMALY, GOLD_KPI, PAYMENTS
from tollbell.sources.inputs import read_input
from tollbell.sources.outputs import OutputFolder


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count game events per clock hour."""
    return kpi.count_hourly_events(read_input(spark, data_dir, GAME_EVENTS))


def kpi_buckets(
    spark: SparkSession, data_dir: str, *, width: int = BUCKET_SECONDS
) -> DataFrame:
    """Compute the payment KPIs per bucket and segment, without persisting them."""
    return kpi.compute_kpi_buckets(read_input(spark, data_dir, PAYMENTS), width=width)


def kpi_totals(
    spark: SparkSession, data_dir: str, *, namespace: str | None = None
) -> DataFrame:
    """Aggregate the KPI cells into totals per bucket."""
    return kpi.compute_kpi_totals(_load_kpi_cells(spark, data_dir, namespace))


def kpi_trend(
    spark: SparkSession, data_dir: str, *, namespace: str | None = None
) -> DataFrame:
    """Return the revenue and success-rate time series for the overview chart."""
    return kpi.compute_kpi_trend(_load_kpi_cells(spark, data_dir, namespace))


def flagged_buckets(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """List the buckets with an anomalous drop in success rate or revenue, and the cost of each."""
    return incidents.get_flagged_buckets(
        _load_scores(spark, data_dir, namespace, threshold)
    )


def impact_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Return the time range and total estimated impact of all flagged buckets."""
    return incidents.summarize_impact(
        _load_scores(spark, data_dir, namespace, threshold)
    )


def loss_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Return the time range, estimated loss and payer count of all flagged buckets."""
    scores = _load_scores(spark, data_dir, namespace, threshold)
    return incidents.loss_summary(scores, _load_kpi_cells(spark, data_dir, namespace))


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the dashboard's three datasets from the gold tables and return the highlighted trend.

    The datasets are written to `out_dir` as `trend`, `flagged_buckets` and `loss_summary`.
    """
    warehouse = get_gold_warehouse(spark, data_dir, namespace)
    kpi_cells = warehouse.read(GOLD_KPI)
    scores = warehouse.read(GOLD_ANOMALY)
    trend, _, _ = OutputFolder(spark, out_dir).replace_all(
        trend=incidents.build_highlighted_trend(kpi_cells, scores),
        flagged_buckets=incidents.get_flagged_buckets(scores),
        loss_summary=incidents.loss_summary(scores, kpi_cells),
    )
    return trend.orderBy("time_bucket")


def _load_kpi_cells(
    spark: SparkSession, data_dir: str, namespace: str | None
) -> DataFrame:
    return (
        read_gold(spark, namespace, GOLD_KPI)
        if namespace
        else kpi_buckets(spark, data_dir)
    )


def _load_scores(
    spark: SparkSession, data_dir: str, namespace: str | None, threshold: float | None
) -> DataFrame:
    if namespace:
        scores = read_gold(spark, namespace, GOLD_ANOMALY)
    else:
        scores = anomaly_scores(spark, data_dir)
    if threshold is None:
        return scores
    return scores.withColumn("is_anomaly", F.col("z_score") < -threshold)
