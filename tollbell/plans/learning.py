"""Model training and scoring jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbell.models import (
    failure_risk,
    forecast,
    joint_anomalies,
    message_clusters,
    rules,
)
from tollbell.operators.causes import aggregate_window_cells
from tollbell.plans.defaults import TRAINED_UNTIL
from tollbell.schemas import GATEWAY_LOGS, PAYMENTS, REVIEW_WINDOWS
from tollbell.sources.inputs import read_input, read_inputs
from tollbell.sources.outputs import OutputFolder
from tollbell.sources.scratch import materialize


def failure_risk_model(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: str = TRAINED_UNTIL,
    out_dir: str | None = None,
) -> DataFrame:
    """Fit and save a baseline failure probability model, then score training and holdout data."""
    feature_groups = materialize(
        failure_risk.aggregate_by_features(
            read_input(spark, data_dir, PAYMENTS), cutoff
        )
    )
    model_path = OutputFolder(spark, out_dir).path("failure_risk_model")
    failure_risk.FailureRiskModel.fit(feature_groups.filter(~F.col("held_out"))).save(
        model_path
    )
    return failure_risk.FailureRiskModel.load(spark, model_path).predict(feature_groups)


def revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: str = TRAINED_UNTIL,
    out_dir: str | None = None,
) -> DataFrame:
    """Forecast one week of hourly settled revenue per region and write it for use as a baseline."""
    forecast_df = forecast.forecast_revenue(
        read_input(spark, data_dir, PAYMENTS), cutoff
    )
    return OutputFolder(spark, out_dir).replace("revenue_forecast", forecast_df)


def failure_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn interpretable rules per review window that separate failing from healthy traffic."""
    return rules.learn_failure_rules(
        aggregate_window_cells(*read_inputs(spark, data_dir, PAYMENTS, REVIEW_WINDOWS))
    )


def joint_kpi_anomalies(
    spark: SparkSession, data_dir: str, *, cutoff: str = TRAINED_UNTIL
) -> DataFrame:
    """Score post-cutoff buckets for multivariate anomalies in traffic, success rate and payers."""
    return joint_anomalies.detect_joint_kpi_anomalies(
        read_input(spark, data_dir, PAYMENTS), cutoff
    )


def failure_message_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster log messages across wordings and languages to find faults without an error code."""
    return message_clusters.cluster_failure_messages(
        read_input(spark, data_dir, GATEWAY_LOGS)
    )
