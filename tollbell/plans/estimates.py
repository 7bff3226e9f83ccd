"""Jobs that compute approximate aggregates from sketches instead of row-level data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollbell.operators import sketches
from tollbell.schemas import GAME_EVENTS, PAYMENTS, REVIEW_WINDOWS
from tollbell.sources.inputs import read_input, read_inputs
from tollbell.sources.outputs import OutputFolder


def approx_payer_rollups(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write payer sketches per bucket and region, then roll them up by hour, day and overall."""
    payer_sketches = sketches.build_payer_sketches(
        read_input(spark, data_dir, PAYMENTS), ["region"]
    )
    stored_sketches = OutputFolder(spark, out_dir).replace(
        "regional_payer_sketches", payer_sketches
    )
    return sketches.roll_up_payer_sketches(stored_sketches, ["region"])


def approx_affected_share(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write payer and player sketches, then estimate the share of players affected per window."""
    payments, events, windows = read_inputs(
        spark, data_dir, PAYMENTS, GAME_EVENTS, REVIEW_WINDOWS
    )
    payer_sketches, player_sketches = OutputFolder(spark, out_dir).replace_all(
        payer_sketches=sketches.build_payer_sketches(payments),
        player_sketches=sketches.build_player_sketches(events),
    )
    return sketches.estimate_affected_share(payer_sketches, player_sketches, windows)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of paid and failed amounts to validate the assumed average ticket size."""
    return sketches.estimate_amount_quantiles(read_input(spark, data_dir, PAYMENTS))


def approx_heavy_failers(
    spark: SparkSession,
    data_dir: str,
    *,
    min_share: float = sketches.HEAVY_HITTER_MIN_SHARE,
) -> DataFrame:
    """Find heavy hitters: accounts with a large share of failures, which can cause false alerts."""
    return sketches.find_failure_heavy_hitters(
        read_input(spark, data_dir, PAYMENTS), min_share
    )
