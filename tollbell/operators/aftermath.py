"""Post-incident analysis: recovery time, actual cost and failover opportunities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollbell.functions.clock import (
    BUCKET_SECONDS,
    MINUTE,
    seconds_between,
    add_seconds,
)
from tollbell.functions.measures import is_failure, sum_if, sum_columns
from tollbell.functions.scoring import round_for_ranking
from tollbell.operators.asof import FORWARD, asof_join
from tollbell.operators.causes import aggregate_window_cells
from tollbell.operators.checkouts import (
    RETRY_WINDOW_SECONDS,
    SHARED_USER_IDS,
    with_successful_retry,
)
from tollbell.operators.intervals import join_windows
from tollbell.sources.scratch import materialize

# The normal quantile of a two-sided 95% confidence interval.
CONFIDENCE_Z = 1.96

_WINDOW_BOUNDS = ["window_start", "window_end"]


def compute_incident_recovery(
    incidents: DataFrame,
    scores: DataFrame,
    min_healthy_buckets: int = 3,
    min_healthy_z: float = -1.0,
) -> DataFrame:
    """Compute each incident's recovery time, which is often later than its last flagged bucket.

    `recovered_ts` is the start of the first run of `min_healthy_buckets` consecutive buckets after
    the incident in which no metric scores below `min_healthy_z`. It is null until such a run
    exists; a bucket with no payments does not count as healthy.
    """
    min_scores = scores.groupBy("bucket_5m").agg(F.min("z_score").alias("z_score"))
    healthy = min_scores.filter(round_for_ranking("z_score") >= min_healthy_z)
    run_starts = F.array(
        *[
            add_seconds("bucket_5m", -n * BUCKET_SECONDS)
            for n in range(min_healthy_buckets)
        ]
    )
    runs = (
        healthy.select(F.explode(run_starts).alias("match_ts"))
        .groupBy("match_ts")
        .count()
    )
    join_key = F.lit("all payments").alias("series")
    matched = asof_join(
        incidents.select(join_key, *_WINDOW_BOUNDS),
        runs.filter(F.col("count") == min_healthy_buckets).select(join_key, "match_ts"),
        ["series"],
        FORWARD,
        ts="window_end",
    )
    minutes = seconds_between("window_start", "match_ts") / MINUTE
    return matched.select(
        *_WINDOW_BOUNDS,
        F.col("match_ts").alias("recovered_ts"),
        minutes.alias("minutes_to_recover"),
    )


def compute_incident_costs(
    incidents: DataFrame,
    payments: DataFrame,
    shared_ids: Sequence[str] = SHARED_USER_IDS,
) -> DataFrame:
    """Return each incident's flat-rate impact estimate alongside its actual failed amounts.

    `recovered_amount` was collected on a successful retry and `lost_amount` was not. Under a shared
    id a later success may belong to another player, so those failures are reported separately as
    `shared_id_amount`.
    """
    incident_failures = join_windows(
        payments.filter(is_failure()), incidents.select(*_WINDOW_BOUNDS)
    )
    failures = materialize(
        incident_failures.select("window_start", "user_id", "amount", "event_ts")
    )
    extended_windows = incidents.select(
        "window_start",
        add_seconds("window_end", RETRY_WINDOW_SECONDS).alias("window_end"),
    )
    with_retries = with_successful_retry(
        failures, join_windows(payments, extended_windows)
    )
    is_recovered = F.col("match_ts").isNotNull()
    is_shared_id = F.col("user_id").isin(*shared_ids)
    amounts = (
        with_retries.withColumn("money", F.col("amount") * F.col("copies"))
        .groupBy("window_start")
        .agg(
            F.sum("copies").alias("failures"),
            sum_if(is_recovered & ~is_shared_id, "money").alias("recovered_amount"),
            sum_if(~is_recovered & ~is_shared_id, "money").alias("lost_amount"),
            sum_if(is_shared_id, "money").alias("shared_id_amount"),
        )
    )
    estimates = incidents.select(*_WINDOW_BOUNDS, "estimated_impact")
    return estimates.join(amounts, "window_start", "left").fillna(0)


def find_failover_opportunities(payments: DataFrame, windows: DataFrame) -> DataFrame:
    """Find significantly better providers per window and estimate the payments a failover would save.

    Providers are compared within the same region and platform, ignoring case and padding in their
    names. The `standby` is the provider whose success rate has the highest lower confidence bound,
    so a small lucky sample cannot rank first. It is recommended only where that bound exceeds the
    failing provider's upper bound.
    """
    market_keys = ["window_id", "region", "platform"]
    cells = aggregate_window_cells(
        payments, windows, ["region", "platform", "provider"]
    )
    normalized_name = F.upper(F.trim("provider"))
    canonical_name = F.max(F.struct("attempts", "provider"))["provider"].alias(
        "provider"
    )
    by_provider = cells.filter(normalized_name != "").groupBy(
        *market_keys, normalized_name
    )
    rates = by_provider.agg(
        canonical_name, *sum_columns("attempts", "failures")
    ).withColumn("rate", 1 - F.col("failures") / F.col("attempts"))
    with_bounds = rates.withColumns(
        {"floor": _wilson_bound(-1), "ceiling": _wilson_bound(1)}
    )
    ranking_window = Window.partitionBy(*market_keys).orderBy(
        round_for_ranking("floor").desc(), "provider"
    )
    best_provider = F.first(F.struct("provider", "rate", "floor")).over(ranking_window)
    compared = with_bounds.withColumn("best", best_provider)
    return compared.filter(
        round_for_ranking(F.col("best.floor") - F.col("ceiling")) > 0
    ).select(
        *market_keys,
        "provider",
        "attempts",
        "rate",
        F.col("best.provider").alias("standby"),
        F.col("best.rate").alias("standby_rate"),
        (F.col("attempts") * (F.col("best.rate") - F.col("rate"))).alias(
            "saved_payments"
        ),
    )


def _wilson_bound(sign: int) -> Column:
    """Return the lower (-1) or upper (1) bound of the Wilson score interval (Wilson, JASA 1927)."""
    rate = F.col("rate")
    z2_over_n = CONFIDENCE_Z**2 / F.col("attempts")
    return (
        rate
        + z2_over_n / 2
        + sign * F.sqrt(z2_over_n * rate * (1 - rate) + z2_over_n**2 / 4)
    ) / (1 + z2_over_n)
