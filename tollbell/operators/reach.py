"""Affected users per time window: counts for the dashboard and a list for player support."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollbell.functions.measures import is_failure, is_success
from tollbell.operators.asof import FORWARD, asof_join
from tollbell.operators.intervals import (
    select_window_bounds,
    join_daily_keys,
    join_windows,
    expand_to_full_days,
)
from tollbell.operators.joins import prefilter_by_keys
from tollbell.sources.scratch import materialize


def affected_users(
    payments: DataFrame, events: DataFrame, windows: DataFrame
) -> DataFrame:
    """Count each window's distinct payers and their share of active players on the days it overlaps.

    The share can exceed 1, since a payer need not have a game event. Active players are counted
    once for all windows that overlap the same days.
    """
    windows = select_window_bounds(windows)
    payer_counts = (
        join_windows(payments, windows)
        .groupBy("window_id", "user_id")
        .agg(F.bool_or(is_failure()).alias("failed"))
        .groupBy("window_id")
        .agg(F.count("*").alias("payers"), F.count_if("failed").alias("failed_payers"))
    )
    day_windows = expand_to_full_days(windows)
    bound_cols = ["window_start", "window_end"]
    dau_counts = (
        join_daily_keys(events, day_windows.select(*bound_cols).distinct(), ["user_id"])
        .groupBy(*bound_cols)
        .agg(F.count_distinct("user_id").alias("dau"))
    )
    return with_affected_share(
        windows,
        payer_counts,
        day_windows.join(dau_counts, bound_cols).drop(*bound_cols),
    )


def with_affected_share(
    windows: DataFrame, payer_counts: DataFrame, dau_counts: DataFrame
) -> DataFrame:
    """Return one row per window with its `payers` and `dau` counts (0 if missing) and their ratio."""
    joined = windows.select("window_id").join(payer_counts, "window_id", "left")
    joined = joined.join(dau_counts, "window_id", "left").fillna(0)
    return joined.withColumn("share", F.try_divide("payers", "dau"))


def list_affected_players(payments: DataFrame, windows: DataFrame) -> DataFrame:
    """List players with a failed payment in each window and the time of their next success, if any."""
    players = (
        join_windows(payments.filter(is_failure()), select_window_bounds(windows))
        .groupBy("window_id", "user_id")
        .agg(
            F.count("*").alias("failures"),
            F.sum("amount").alias("failed_amount"),
            F.min("event_ts").alias("first_fail_ts"),
            F.max("event_ts").alias("last_fail_ts"),
        )
    )
    successes = payments.filter(is_success()).select(
        "user_id", F.col("event_ts").alias("match_ts")
    )
    players = materialize(players)
    later_successes = successes.filter(
        F.col("match_ts") > players.agg(F.min("last_fail_ts")).scalar()
    )
    candidates = prefilter_by_keys(
        later_successes, players.select("user_id").distinct()
    )
    matched = asof_join(
        players, candidates, ["user_id"], FORWARD, ts="last_fail_ts", strict=True
    )
    return matched.select(*players.columns, F.col("match_ts").alias("next_success_ts"))
