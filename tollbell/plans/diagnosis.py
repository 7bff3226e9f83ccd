"""Diagnostic jobs for review windows: KPI changes, root causes, user impact and mitigations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollbell.operators import aftermath, causes, comparison, reach
from tollbell.operators.intervals import HISTORY_DAYS
from tollbell.schemas import GAME_EVENTS, PAYMENTS, PLAYBOOK, REVIEW_WINDOWS
from tollbell.sources.inputs import read_input, read_inputs
from tollbell.sources.outputs import OutputFolder


def compare_windows(
    spark: SparkSession, data_dir: str, *, days: int = HISTORY_DAYS
) -> DataFrame:
    """Compare each segment's success rate in a window with the same hours on previous days."""
    payments, windows = read_inputs(spark, data_dir, PAYMENTS, REVIEW_WINDOWS)
    return comparison.compare_windows(payments, windows, days=days)


def error_code_spikes(
    spark: SparkSession, data_dir: str, *, days: int = HISTORY_DAYS
) -> DataFrame:
    """Find the error codes that are more frequent in a window than on previous days."""
    payments, windows = read_inputs(spark, data_dir, PAYMENTS, REVIEW_WINDOWS)
    return comparison.find_error_code_spikes(payments, windows, days)


def revenue_drop(
    spark: SparkSession, data_dir: str, *, days: int = HISTORY_DAYS
) -> DataFrame:
    """Compute the percentage drop in settled revenue for each window."""
    payments, windows = read_inputs(spark, data_dir, PAYMENTS, REVIEW_WINDOWS)
    return comparison.compute_revenue_drop(payments, windows, days)


def revenue_drop_drivers(
    spark: SparkSession, data_dir: str, *, days: int = HISTORY_DAYS
) -> DataFrame:
    """Decompose each region's settled revenue change into traffic, success rate and ticket size."""
    payments, windows = read_inputs(spark, data_dir, PAYMENTS, REVIEW_WINDOWS)
    return comparison.decompose_revenue_change(payments, windows, days=days)


def root_causes(
    spark: SparkSession, data_dir: str, *, days: int = HISTORY_DAYS
) -> DataFrame:
    """Rank each window's worst region slice, provider slice and error code."""
    return causes.root_causes(
        *read_inputs(spark, data_dir, PAYMENTS, REVIEW_WINDOWS), days
    )


def recommended_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the playbook's current mitigation and follow-up to each root-cause card."""
    cause_cards = root_causes(spark, data_dir).drop("source_table")
    return causes.with_recommended_actions(
        cause_cards, read_input(spark, data_dir, PLAYBOOK)
    )


def disjoint_causes(spark: SparkSession, data_dir: str, *, steps: int = 3) -> DataFrame:
    """Find each window's top causes across all dimension combinations.

    Each failure is attributed to at most one cause.
    """
    payments, windows = read_inputs(spark, data_dir, PAYMENTS, REVIEW_WINDOWS)
    return causes.find_disjoint_causes(payments, windows, steps=steps)


def provider_failover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best failover provider for each window's failing traffic and estimate the gain."""
    return aftermath.find_failover_opportunities(
        *read_inputs(spark, data_dir, PAYMENTS, REVIEW_WINDOWS)
    )


def affected_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users with payment attempts and failures per window, relative to daily active users."""
    return reach.affected_users(
        *read_inputs(spark, data_dir, PAYMENTS, GAME_EVENTS, REVIEW_WINDOWS)
    )


def affected_player_list(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Export, per window, the players whose payments failed and whether they have paid since."""
    affected_players = reach.list_affected_players(
        *read_inputs(spark, data_dir, PAYMENTS, REVIEW_WINDOWS)
    )
    return OutputFolder(spark, out_dir).replace(
        "affected_players", affected_players, split_by="window_id"
    )
