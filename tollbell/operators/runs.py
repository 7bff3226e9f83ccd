"""Sessionization: group consecutive buckets and merge nearby time spans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollbell.functions.clock import BUCKET_SECONDS, period_number, add_seconds


def group_consecutive_buckets(
    buckets: DataFrame, keys: Sequence[str], *measures: Column
) -> DataFrame:
    """Aggregate each key's maximal runs of consecutive buckets, given one row per key and bucket.

    Adds `window_start`, `window_end` (the end of the last bucket) and `n_buckets`. All buckets of
    a key are shuffled to one task, but there are at most 288 of them per day.
    """
    # The bounds are aggregates on purpose. Spark pushes a downstream filter on the session window's
    # own bounds below the session merge, which would truncate runs.
    runs = buckets.groupBy(
        *keys, F.session_window("bucket_5m", f"{BUCKET_SECONDS} seconds")
    ).agg(
        F.min("bucket_5m").alias("window_start"),
        add_seconds(F.max("bucket_5m"), BUCKET_SECONDS).alias("window_end"),
        F.count("*").alias("n_buckets"),
        *measures,
    )
    return runs.drop("session_window")


def to_spans(df: DataFrame, ts: str = "event_ts") -> DataFrame:
    """Convert timestamped rows to zero-length spans for `merge_spans`."""
    return df.withColumns({"first_ts": F.col(ts), "last_ts": F.col(ts)}).drop(ts)


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap: int, measures: Sequence[Column]
) -> DataFrame:
    """Merge each key's spans (`first_ts` to `last_ts`) that are at most `gap` seconds apart.

    `measures` are applied twice, so they must be sums, minima or maxima aliased to their input name.

    Spans that start in the same `gap`-second period always belong together, so they are
    pre-aggregated before the shuffle. Even a hot key then has at most one row per period to sort.
    """
    agg_exprs = [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        *measures,
    ]
    preaggregated = spans.groupBy(
        *keys, period_number("first_ts", gap).alias("_stretch")
    ).agg(*agg_exprs)

    key_window = Window.partitionBy(*keys).orderBy("_stretch")
    prev_max_end = F.max("last_ts").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_start_flag = preaggregated.withColumn(
        "_opens", F.col("first_ts") > add_seconds(prev_max_end, gap)
    )
    cumulative_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_run_id = with_start_flag.withColumn(
        "_run", F.count_if("_opens").over(cumulative_window)
    )
    return with_run_id.groupBy(*keys, "_run").agg(*agg_exprs).drop("_run")
