"""One-week forecast of hourly settled revenue per region.

    forecast = (the region's hour-of-day profile + its hour-of-week adjustment)
               x the day-of-week level x the recent trend

Every component is a median or is clipped, so the forecast is robust to a single outage or sale in
the history. Hours are offsets from the cutoff: negative offsets are history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollbell.functions.clock import (
    HOUR,
    Instant,
    timestamp_literal,
    seconds_between,
    add_seconds,
)
from tollbell.functions.measures import settled_amount, sum_columns
from tollbell.operators.joins import null_safe_join
from tollbell.sources.scratch import materialize

HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7
HOURS_PER_WEEK = DAYS_PER_WEEK * HOURS_PER_DAY


def forecast_revenue(payments: DataFrame, cutoff: Instant) -> DataFrame:
    """Return the `forecast` and `actual` revenue for the 168 hours starting at `cutoff`.

    Covers regions with at least one payment before the cutoff. The model is fitted on all history
    before the cutoff and on no later data.
    """
    hour = F.floor(seconds_between(timestamp_literal(cutoff), "event_ts") / HOUR).alias(
        "hour"
    )
    hourly_revenue = materialize(
        payments.groupBy("region", hour).agg(F.sum(settled_amount()).alias("actual"))
    )
    forecast = _forecast(
        _build_hourly_calendar(hourly_revenue.filter(F.col("hour") < 0))
    )
    return null_safe_join(forecast, hourly_revenue, ["region", "hour"], "left").select(
        "region",
        add_seconds(timestamp_literal(cutoff), F.col("hour") * HOUR).alias("h"),
        F.coalesce("actual", F.lit(0.0)).alias("actual"),
        "forecast",
    )


def _build_hourly_calendar(history: DataFrame) -> DataFrame:
    """Build a row per region and hour of the history and next week, zero-filling empty past hours.

    Days with no payments are treated as missing data and excluded, so a single misdated payment
    does not add years of zeros.
    """
    hour = F.col("hour")
    days = history.select(F.floor(hour / HOURS_PER_DAY)).distinct().collect()
    day_starts = F.lit(
        [
            day * HOURS_PER_DAY
            for day in (*(row[0] for row in days), *range(DAYS_PER_WEEK))
        ]
    )
    spine = (
        history.select("region").distinct().withColumn("hour", F.explode(day_starts))
    )
    spine = spine.withColumn(
        "hour", F.explode(F.sequence(hour, hour + HOURS_PER_DAY - 1))
    )
    finite_history = history.filter(F.abs("actual") < float("inf"))
    hourly = (
        finite_history.unionByName(spine.withColumn("actual", F.when(hour < 0, 0.0)))
        .groupBy("region", "hour")
        .agg(*sum_columns("actual"))
    )
    return materialize(hourly.withColumn("day", F.floor(hour / HOURS_PER_DAY)))


def _estimate_daily_levels(calendar: DataFrame) -> DataFrame:
    """Estimate each past and future day's revenue relative to a typical day, across all regions."""
    totals = calendar.groupBy("day", "hour").agg(*sum_columns("actual"))
    hourly_median = F.percentile("actual", 0.5).over(
        Window.partitionBy(_seasonal_position("hour", HOURS_PER_DAY))
    )
    totals = totals.withColumn("usual", F.greatest(hourly_median, F.lit(0.0)))
    clipped = F.least(F.greatest("actual", F.col("usual") / 2), F.col("usual") * 2)
    level = F.coalesce(F.try_divide(F.sum(clipped), F.sum("usual")), F.lit(1.0))
    daily = totals.groupBy("day").agg(F.when(F.col("day") < 0, level).alias("level"))

    weekday_level = F.percentile("level", 0.5).over(
        Window.partitionBy(_seasonal_position("day", DAYS_PER_WEEK))
    )
    daily = materialize(
        daily.withColumn("weekday", F.coalesce(weekday_level, F.lit(1.0)))
    )
    last_week = daily.filter(F.col("day") >= -DAYS_PER_WEEK)
    trend = last_week.agg(F.median(F.col("level") / F.col("weekday"))).scalar()
    return daily.select(
        "day", F.coalesce("level", F.col("weekday") * trend).alias("level")
    )


def _forecast(calendar: DataFrame) -> DataFrame:
    # The levels are small enough to broadcast: one row per calendar day.
    hourly = calendar.join(F.broadcast(_estimate_daily_levels(calendar)), "day")
    normalized = F.col("actual") / F.col("level")
    hour_of_day_keys = ["region", _seasonal_position("hour", HOURS_PER_DAY)]
    hourly = hourly.withColumn(
        "shape",
        F.percentile(normalized, 0.5).over(Window.partitionBy(*hour_of_day_keys)),
    )

    # The hour-of-week adjustment is the part of the residual that is present in every week.
    hour_of_week_window = Window.partitionBy(
        *hour_of_day_keys, _seasonal_position("day", DAYS_PER_WEEK)
    )
    residual = normalized - F.col("shape")
    zero = F.lit(0.0)
    positive_offset = F.greatest(F.min(residual).over(hour_of_week_window), zero)
    negative_offset = F.least(F.max(residual).over(hour_of_week_window), zero)
    forecast = F.greatest(
        (F.col("shape") + positive_offset + negative_offset) * F.col("level"), zero
    )
    return hourly.select("region", "hour", forecast.alias("forecast")).filter(
        F.col("hour") >= 0
    )


def _seasonal_position(index_col: str, period: int) -> Column:
    return F.pmod(index_col, F.lit(period))
