"""Daily cohort analysis of new players, to measure a release's long-term effect."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollbell.functions.clock import utc_date
from tollbell.functions.measures import settled_amount, is_success, sum_columns
from tollbell.sources.scratch import materialize

_COHORT_KEY = ["cohort_day", "app_version"]


def compute_cohort_retention(events: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute retention, cumulative payers and cumulative revenue per player, by cohort and age.

    A player's cohort is the day and version of their first event; timestamp ties go to the greatest
    version. Every cohort is tracked through the last day with an event. Payments made before the
    cohort day or by players without events are excluded.
    """
    counts = materialize(_aggregate_cohort_days(events, payments))
    last_day = counts.filter(F.col("active_users") > 0).agg(F.max("day")).scalar()
    cohorts = counts.select(*_COHORT_KEY).distinct().withColumn("last_day", last_day)
    date_spine = cohorts.withColumn(
        "day", F.explode(F.sequence("cohort_day", "last_day"))
    )
    daily_metrics = (
        counts.filter(F.col("day") <= last_day)
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy(*_COHORT_KEY, F.datediff("day", "cohort_day").alias("age_days"))
        .agg(*sum_columns("active_users", "new_payers", "revenue"))
        .fillna(0)
    )
    cumulative_window = Window.partitionBy(*_COHORT_KEY).orderBy("age_days")
    cohort_size = F.first("active_users").over(cumulative_window)
    return daily_metrics.select(
        *_COHORT_KEY,
        "age_days",
        cohort_size.alias("cohort_users"),
        "active_users",
        (F.col("active_users") / cohort_size).alias("retention"),
        F.sum("new_payers").over(cumulative_window).alias("payers_so_far"),
        (F.sum("revenue").over(cumulative_window) / cohort_size).alias(
            "revenue_per_user"
        ),
    )


def _aggregate_cohort_days(events: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate active players, first-time payers and settled revenue per cohort and day.

    Both tables are pre-aggregated to one row per player and day before partitioning by player.
    """
    activity = events.select(
        "user_id", utc_date(), F.struct("event_ts", "app_version").alias("event")
    )
    revenue = settled_amount().alias("revenue")
    purchases = payments.filter(is_success()).select("user_id", utc_date(), revenue)
    first_event_key = F.struct(
        (-F.unix_micros("event.event_ts")).alias("age"), "event.app_version", "day"
    )
    player_days = (
        activity.unionByName(purchases, allowMissingColumns=True)
        .groupBy("user_id", "day")
        .agg(
            F.max(F.when(F.isnotnull("event"), first_event_key)).alias("first"),
            *sum_columns("revenue"),
        )
    )
    player_window = Window.partitionBy("user_id")
    member_days = player_days.withColumn("joined", F.max("first").over(player_window))
    member_days = member_days.filter(F.col("day") >= F.col("joined.day"))
    first_payment_day = F.min(F.when(F.isnotnull("revenue"), F.col("day"))).over(
        player_window
    )
    cohort_cols = [F.col("joined.day").alias("cohort_day"), "joined.app_version"]
    return (
        member_days.withColumn("first_paid", first_payment_day)
        .groupBy(*cohort_cols, "day")
        .agg(
            F.count("first").alias("active_users"),
            F.count_if(F.col("day") == F.col("first_paid")).alias("new_payers"),
            *sum_columns("revenue"),
        )
    )
