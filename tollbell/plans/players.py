"""Release and player analytics jobs that provide context for assessing incident impact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollbell.functions.clock import MINUTE
from tollbell.operators import checkouts, cohorts, players, releases
from tollbell.schemas import APP_RELEASES, GAME_EVENTS, PAYMENTS
from tollbell.sources.inputs import read_input, read_inputs


def release_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test if each release's first-day success rate is below its platform's other versions."""
    return releases.release_impact(
        *read_inputs(spark, data_dir, PAYMENTS, APP_RELEASES)
    )


def version_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each version's adoption among a platform's daily active players."""
    return releases.compute_version_adoption(
        *read_inputs(spark, data_dir, GAME_EVENTS, APP_RELEASES)
    )


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts of daily, weekly, new and paying players.

    Summing per-bucket counts would overcount players who appear in several buckets.
    """
    return players.count_daily_active_users(
        *read_inputs(spark, data_dir, GAME_EVENTS, PAYMENTS)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue by cohort age, with cohorts keyed by first day and version."""
    return cohorts.compute_cohort_retention(
        *read_inputs(spark, data_dir, GAME_EVENTS, PAYMENTS)
    )


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the funnel from login to purchase attempt to outcome, showing drop-off by version."""
    return players.purchase_funnel(read_input(spark, data_dir, GAME_EVENTS))


def player_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize player activity and flag sessions abandoned after a failed payment."""
    return players.build_player_sessions(
        *read_inputs(spark, data_dir, GAME_EVENTS, PAYMENTS)
    )


def return_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare player return rates after days with and without failed payments."""
    return players.compute_return_after_failure(
        *read_inputs(spark, data_dir, GAME_EVENTS, PAYMENTS)
    )


def lost_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count client-reported purchase attempts that have no matching payment."""
    return checkouts.count_lost_checkouts(
        *read_inputs(spark, data_dir, GAME_EVENTS, PAYMENTS)
    )


def retry_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many failed payments are soon recovered by a retry, and the amount still lost."""
    return checkouts.compute_retry_recovery(read_input(spark, data_dir, PAYMENTS))


def double_charges(
    spark: SparkSession, data_dir: str, *, within: int = MINUTE
) -> DataFrame:
    """Find duplicate charges made seconds apart, which retries during an outage can cause."""
    return checkouts.find_double_charges(read_input(spark, data_dir, PAYMENTS), within)
