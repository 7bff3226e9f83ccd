"""Range joins between facts and time windows, which may overlap, be empty or span years.

A window runs from `window_start` (inclusive) to `window_end` (exclusive). Joining on those bounds
alone would compare every fact with every window, so each window is exploded into the clock hours
it overlaps and the hour is used as an equi-join key. The windows are read more than once: store
or materialize them first if they are expensive to compute.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollbell.functions.clock import (
    DAY,
    HOUR,
    span_pruning_filter,
    utc_date,
    floor_time,
    period_number,
    add_seconds,
)
from tollbell.operators import joins
from tollbell.sources.scratch import materialize

HISTORY_DAYS = 7

# Number of salt values used to split each hour's facts when the windows are too large to broadcast.
NUM_SALTS = 64

_BLOCK_HOURS = 512


def select_window_bounds(windows: DataFrame) -> DataFrame:
    """Select the ID and bounds of each window."""
    return windows.select("window_id", "window_start", "window_end")


def add_history_windows(windows: DataFrame, days: int = HISTORY_DAYS) -> DataFrame:
    """Return each window plus copies shifted back 1 to `days` days, with the offset in `days_back`."""
    exploded = windows.withColumn(
        "days_back", F.explode(F.sequence(F.lit(0), F.lit(days)))
    )
    offset = -F.col("days_back") * DAY
    return exploded.withColumns(
        {bound: add_seconds(bound, offset) for bound in ("window_start", "window_end")}
    )


def expand_to_full_days(windows: DataFrame) -> DataFrame:
    """Expand windows to the full UTC days they overlap. Empty windows are dropped."""
    return _filter_non_empty(windows).withColumns(
        {
            "window_start": floor_time("window_start", DAY),
            "window_end": add_seconds(floor_time(_inclusive_window_end(), DAY), DAY),
        }
    )


def join_windows(
    facts: DataFrame, windows: DataFrame, ts: str = "event_ts"
) -> DataFrame:
    """Join each fact to every window that contains its timestamp."""
    index = _HourIndex(windows, facts, ts)
    return index.join(facts.filter(index.in_reach), ts, index.entries)


def preaggregate_by_window(
    facts: DataFrame,
    windows: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Column],
    ts: str = "event_ts",
) -> DataFrame:
    """Return partial aggregates by `keys`, joined to their windows, for the caller to sum.

    Time is split into disjoint intervals at every window bound, and facts are aggregated once per
    interval before the join to the windows. A fact therefore costs the same however many windows
    contain it.
    """
    index = _HourIndex(windows, facts, ts)
    interval_facts = index.join(facts.filter(index.in_reach), ts, index.pieces())
    partial_aggs = interval_facts.groupBy(
        F.col("window_start").alias("_piece"), *keys
    ).agg(*measures)
    return index.join(partial_aggs, "_piece", index.entries).drop("_piece")


def join_daily_keys(
    facts: DataFrame, windows: DataFrame, keys: Sequence[str], ts: str = "event_ts"
) -> DataFrame:
    """Return each distinct value of `keys` once per UTC day and window in which it has a fact.

    The windows must cover full days (see `expand_to_full_days`), because only each key's earliest
    timestamp per day is joined.
    """
    index = _HourIndex(windows, facts, ts)
    daily_keys = (
        facts.filter(index.in_reach)
        .groupBy(utc_date(ts), *keys)
        .agg(F.min(ts).alias(ts))
    )
    return index.join(daily_keys, ts, index.entries).drop(ts)


class _HourIndex:
    """Index of windows by clock hour, with a scan-pruning filter and a broadcast size check."""

    def __init__(self, windows: DataFrame, facts: DataFrame, ts: str) -> None:
        windows = _filter_non_empty(windows)
        first_hour = period_number("window_start", HOUR)
        last_hour = period_number(_inclusive_window_end(), HOUR)
        daily_stats = windows.groupBy(utc_date("window_start")).agg(
            F.min(F.unix_micros("window_start")).alias("start"),
            F.max(F.unix_micros("window_end")).alias("end"),
            F.sum(last_hour - first_hour + 1).alias("hours"),
        )
        # Safe to collect: one row per calendar day, regardless of the number of windows.
        spans = daily_stats.drop("day").collect()
        num_entries = sum(span.hours for span in spans)
        self.in_reach = span_pruning_filter(
            ts, [(span.start, span.end) for span in spans]
        )
        self.entries = windows.withColumn(
            "_hour", F.explode(F.sequence(first_hour, last_hour))
        )

        if num_entries > joins.MAX_BROADCAST_ROWS:
            # A mistyped year would explode into millions of hours, so index only hours with facts.
            fact_hours = facts.filter(self.in_reach).select(
                period_number(ts, HOUR).alias("_hour")
            )
            active_hours = fact_hours.distinct().withColumn(
                "_block", _hour_block(F.col("_hour"))
            )
            blocks = F.explode(
                F.sequence(_hour_block(first_hour), _hour_block(last_hour))
            )
            candidates = (
                windows.withColumn("_block", blocks)
                .join(active_hours, "_block")
                .drop("_block")
            )
            self.entries = materialize(
                candidates.filter(F.col("_hour").between(first_hour, last_hour))
            )
            num_entries = self.entries.count()
        self._small = num_entries <= joins.MAX_BROADCAST_ROWS

    def pieces(self) -> DataFrame:
        """Return disjoint intervals, split at every window bound and hour boundary."""
        hour_start = F.timestamp_seconds(F.col("_hour") * HOUR)
        bounds = F.array(
            F.greatest("window_start", hour_start),
            F.least("window_end", add_seconds(hour_start, HOUR)),
        )
        boundaries = self.entries.select(
            "_hour", F.explode(bounds).alias("window_start")
        )
        next_boundary = F.lead("window_start").over(
            Window.partitionBy("_hour").orderBy("window_start")
        )
        return _filter_non_empty(boundaries.withColumn("window_end", next_boundary))

    def join(self, df: DataFrame, ts: str, intervals: DataFrame) -> DataFrame:
        """Join each row to the intervals (`entries` or `pieces()`) that contain its timestamp."""
        join_keys = {"_hour": period_number(ts, HOUR)}
        if self._small:
            intervals = F.broadcast(intervals)
        else:
            join_keys["_salt"] = F.pmod(F.hash(ts), F.lit(NUM_SALTS))
            intervals = intervals.withColumn(
                "_salt", F.explode(F.lit(list(range(NUM_SALTS))))
            )
        in_range = (F.col(ts) >= F.col("window_start")) & (
            F.col(ts) < F.col("window_end")
        )
        return (
            df.withColumns(join_keys)
            .join(intervals, list(join_keys))
            .filter(in_range)
            .drop(*join_keys)
        )


def _hour_block(hour: Column) -> Column:
    return F.floor(hour / _BLOCK_HOURS)


def _filter_non_empty(windows: DataFrame) -> DataFrame:
    return windows.filter(F.col("window_start") < F.col("window_end"))


def _inclusive_window_end() -> Column:
    return F.timestamp_micros(F.unix_micros("window_end") - 1)
