"""Bounded-size sketches for distinct counts, quantiles and heavy hitters.

They are intended for aggregations that are expensive to compute exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbell.functions.clock import DAY, HOUR, bucket_start, utc_date, floor_time
from tollbell.functions.measures import is_failure, is_success, sum_columns
from tollbell.operators.intervals import (
    select_window_bounds,
    join_windows,
    expand_to_full_days,
)
from tollbell.operators.reach import with_affected_share
from tollbell.sources.scratch import materialize

# 2^14 HyperLogLog registers: at most 16 KB per sketch, and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
HEAVY_HITTER_MIN_SHARE = 0.005


def build_payer_sketches(payments: DataFrame, dims: Sequence[str] = ()) -> DataFrame:
    """Compute the exact `attempts` count and an HLL sketch of `users` per bucket and `dims`."""
    return payments.groupBy(bucket_start(), *dims).agg(
        F.count("*").alias("attempts"), _user_sketch()
    )


def build_player_sketches(events: DataFrame) -> DataFrame:
    """Build an HLL sketch of active `users` per UTC day, keyed by `day_start`."""
    return events.groupBy(floor_time("event_ts", DAY).alias("day_start")).agg(
        _user_sketch()
    )


def roll_up_payer_sketches(
    sketches: DataFrame, dims: Sequence[str] = ("region",)
) -> DataFrame:
    """Merge bucket sketches to estimate distinct payers at the `hour`, `day` and `all` grains."""
    agg_exprs = [*sum_columns("attempts"), F.hll_union_agg("users").alias("users")]
    hourly_sketches = sketches.groupBy(
        floor_time("bucket_5m", HOUR).alias("hour"), *dims
    ).agg(*agg_exprs)
    period_starts = {
        "hour": F.col("hour"),
        "day": floor_time("hour", DAY),
        "all": F.lit(None).cast("timestamp"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        hourly_sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start", *dims)
        .agg(*sum_columns("attempts"), _estimate_distinct_users().alias("payers"))
    )


def estimate_affected_share(
    payer_sketches: DataFrame, player_sketches: DataFrame, windows: DataFrame
) -> DataFrame:
    """Estimate each window's payers as a share of active players on its days, using only sketches.

    A window includes the payer buckets that start inside it.
    """
    windows = select_window_bounds(windows)
    payers_by_window = join_windows(payer_sketches, windows, "bucket_5m").groupBy(
        "window_id"
    )
    players_by_window = join_windows(
        player_sketches, expand_to_full_days(windows), "day_start"
    ).groupBy("window_id")
    return with_affected_share(
        windows,
        payers_by_window.agg(_estimate_distinct_users().alias("payers")),
        players_by_window.agg(_estimate_distinct_users().alias("dau")),
    )


def estimate_amount_quantiles(
    payments: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Compute the mean and approximate quantiles of paid and failed amounts per day and provider."""
    completed = payments.filter(
        (is_success() | is_failure()) & F.col("amount").isNotNull()
    )
    estimates = F.percentile_approx(
        "amount", list(QUANTILES.values()), round(1 / rank_error)
    )
    return completed.groupBy(utc_date(), "provider", "payment_status").agg(
        F.count("*").alias("n"),
        F.avg("amount").alias("mean_amount"),
        *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
    )


def find_failure_heavy_hitters(
    payments: DataFrame, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Find the users with at least `min_share` of all failures, without a full per-user count.

    A frequent-items summary with 2 / `min_share` counters has no false negatives. A second pass
    counts its few candidates exactly and groups all other users under a null key.
    """
    failures = payments.filter(is_failure()).select("user_id")
    candidate_ids = failures.freqItems(["user_id"], min_share / 2).first()[0]
    group_key = F.when(F.col("user_id").isin(candidate_ids), F.col("user_id")).alias(
        "user_id"
    )
    counts = materialize(
        failures.groupBy(group_key).agg(F.count("*").alias("est_failures"))
    )
    counts = counts.withColumn(
        "total_failures", counts.agg(F.sum("est_failures")).scalar()
    )
    is_heavy_hitter = F.col("est_failures") / F.col("total_failures") >= min_share
    return counts.filter(F.col("user_id").isNotNull() & is_heavy_hitter)


def _user_sketch() -> Column:
    # Hash the ID first: the sketch would otherwise skip the empty string, which is a valid ID.
    return F.hll_sketch_agg(F.xxhash64("user_id"), HLL_LG_CONFIG_K).alias("users")


def _estimate_distinct_users() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("users"))
