"""Success rates by device model. Payments lack the model, so it is looked up from game events.

Timestamp ties go to the greatest model name, so that results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbell.functions.clock import Instant, in_window, timestamp_literal
from tollbell.functions.measures import (
    rounded_success_rate,
    is_success,
    success_counts,
    sum_if,
    sum_columns,
)
from tollbell.operators.asof import BACKWARD, asof_join
from tollbell.operators.joins import prefilter_by_keys
from tollbell.sources.scratch import materialize

PROFILE_COLUMNS = ("device_model", "platform", "app_version")


def latest_known(name: str) -> Column:
    """Return an aggregate expression for a column's latest non-null value by `event_ts`."""
    timestamped_value = F.when(F.col(name).isNotNull(), F.struct("event_ts", name))
    return F.max(timestamped_value)[name].alias(name)


def build_player_profiles(events: DataFrame) -> DataFrame:
    """Aggregate each player's activity span and latest device, platform and version (batch or streaming)."""
    return events.groupBy("user_id").agg(
        F.min("event_ts").alias("first_seen"),
        F.max("event_ts").alias("last_seen"),
        F.count("*").alias("n_events"),
        *map(latest_known, PROFILE_COLUMNS),
    )


def slice_by_device(
    payments: DataFrame, events: DataFrame, start: Instant, end: Instant
) -> DataFrame:
    """Compute a window's success rate by each payer's latest device before `end`, lowest rate first.

    Both sides are aggregated to one row per player before the join.
    """
    window_payments = payments.filter(in_window("event_ts", start, end))
    payers = materialize(window_payments.groupBy("user_id").agg(*success_counts()))
    device_events = events.filter(
        (F.col("event_ts") < timestamp_literal(end)) & F.col("device_model").isNotNull()
    )
    payer_events = prefilter_by_keys(device_events, payers.select("user_id"))
    latest_devices = payer_events.groupBy("user_id").agg(latest_known("device_model"))
    by_model = payers.join(latest_devices, "user_id", "left").groupBy("device_model")
    rates = by_model.agg(*sum_columns("attempts", "success")).select(
        "*", rounded_success_rate()
    )
    return rates.orderBy("pay_success_rate", "device_model")


def device_version_failures(payments: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the success rate per app version and device model as of each payment."""
    attempts = payments.select(
        "user_id", "event_ts", "app_version", is_success().alias("paid")
    )
    device_events = events.filter(F.col("device_model").isNotNull()).select(
        "user_id",
        F.col("event_ts").alias("match_ts"),
        F.col("device_model").alias("match"),
    )
    joined = asof_join(attempts, device_events, ["user_id"], BACKWARD)
    groups = joined.groupBy(F.col("match").alias("device_model"), "app_version").agg(
        F.sum("copies").alias("attempts"),
        sum_if(F.col("paid"), "copies").alias("success"),
        F.count_distinct("user_id").alias("payers"),
    )
    return groups.select("*", rounded_success_rate())
