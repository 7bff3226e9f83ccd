"""Batch drill-down into each incident's top root cause: trend, affected players and samples."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollbell.functions.clock import (
    BUCKET_SECONDS,
    HOUR,
    bucket_start,
    floor_time,
    period_number,
    add_seconds,
)
from tollbell.functions.measures import is_failure, sum_columns
from tollbell.operators.causes import FAMILIES, SLICE_FAMILIES, build_cause_cards
from tollbell.operators.drilldown import SAMPLE_ORDER, SAMPLE_SIZE
from tollbell.operators.incidents import to_review_windows
from tollbell.operators.intervals import select_window_bounds, join_windows
from tollbell.operators.joins import prefilter_by_keys, top_n_per_group
from tollbell.operators.logs import LOG_MATCH_SECONDS, with_nearest_log_entry
from tollbell.sources.scratch import materialize


def build_incident_drill_down(
    incidents: DataFrame,
    kpi: DataFrame,
    payments: DataFrame,
    logs: DataFrame,
    n: int = SAMPLE_SIZE,
) -> DataFrame:
    """Build three sections, with rows numbered by `position`, for each incident that has a cause.

    `trend` has the top cause's attempts and failures in every bucket of the hours the incident
    overlaps. `player` lists everyone with a matching failure during the incident, and `sample` has
    the first `n` such failures with their log messages. For an error-code cause, `attempts` counts
    all attempts.
    """
    windows = select_window_bounds(to_review_windows(incidents))
    top_cards = build_cause_cards(payments, windows).filter(F.col("rank") == 1)
    causes = materialize(
        top_cards.join(windows, "window_id").select(
            "window_id",
            "family",
            "segment",
            "values",
            F.col("window_end").alias("incident_end"),
            floor_time("window_start", HOUR).alias("window_start"),
            floor_time(add_seconds("window_end", HOUR - 1), HOUR).alias("window_end"),
        )
    )
    failures = materialize(
        join_windows(payments.filter(is_failure()), causes).filter(
            _matches_cause(FAMILIES)
        )
    )
    kpi_cells = join_windows(kpi, causes, "bucket_5m").filter(
        _matches_cause(SLICE_FAMILIES)
    )
    event_ts = F.col("event_ts")
    incident_failures = failures.filter(
        (event_ts >= F.col("window_id")) & (event_ts < F.col("incident_end"))
    )

    sections = {
        "trend": _build_trend_section(causes, kpi_cells, failures),
        "player": _build_players_section(incident_failures),
        "sample": _build_samples_section(incident_failures, causes, logs, n),
    }
    combined = functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        [df.withColumn("section", F.lit(name)) for name, df in sections.items()],
    )
    return combined.join(causes, "window_id").select(
        F.col("window_id").alias("window_start"),
        *("family", "segment", "section", "position", "ts", "attempts", "failures"),
        *("user_id", "provider", "error_code", "amount", "message_summary"),
    )


def _matches_cause(families: dict) -> Column:
    """Check whether a row has the cause's values. Causes outside `families` match every row."""
    conditions = [
        F.when(F.col("family") == family, F.array(*dims) == F.col("values"))
        for family, dims in families.items()
    ]
    return F.coalesce(*conditions, F.lit(True))


def _build_trend_section(
    causes: DataFrame, kpi_cells: DataFrame, failures: DataFrame
) -> DataFrame:
    start_index, end_index = (
        period_number(bound, BUCKET_SECONDS) for bound in ("window_start", "window_end")
    )
    time_spine = causes.select(
        "window_id", F.posexplode(F.sequence(start_index, end_index - 1))
    ).select(
        "window_id",
        F.timestamp_seconds(F.col("col") * BUCKET_SECONDS).alias("bucket_5m"),
        (F.col("pos") + 1).alias("position"),
    )
    attempt_rows = kpi_cells.select(
        "window_id", "bucket_5m", F.col("pay_attempts").alias("attempts")
    )
    failure_rows = failures.select(
        "window_id", bucket_start(), F.lit(1).alias("failures")
    )
    combined = time_spine.unionByName(attempt_rows, True).unionByName(
        failure_rows, True
    )
    by_bucket = combined.groupBy("window_id", F.col("bucket_5m").alias("ts"))
    return by_bucket.agg(*sum_columns("position", "attempts", "failures")).fillna(0)


def _build_players_section(failures: DataFrame) -> DataFrame:
    """Rank players by first failure, partitioning by second so no task sorts a whole incident."""
    players = failures.groupBy("window_id", "user_id").agg(
        F.min("event_ts").alias("ts"),
        F.count("*").alias("failures"),
        *sum_columns("amount"),
    )
    players = players.withColumn("second", F.unix_seconds("ts"))
    partition_cols = ["window_id", "second"]
    running_count = F.sum("count").over(
        Window.partitionBy("window_id").orderBy("second")
    )
    offsets = (
        players.groupBy(*partition_cols)
        .count()
        .withColumn("before", running_count - F.col("count"))
    )
    rank_in_second = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy("ts", "user_id")
    )
    return players.join(offsets, partition_cols).withColumn(
        "position", F.col("before") + rank_in_second
    )


def _build_samples_section(
    failures: DataFrame, causes: DataFrame, logs: DataFrame, n: int
) -> DataFrame:
    samples = top_n_per_group(
        failures.select("window_id", *SAMPLE_ORDER), ["window_id"], SAMPLE_ORDER, n
    )
    log_windows = causes.select(
        add_seconds("window_id", -LOG_MATCH_SECONDS).alias("window_start"),
        add_seconds("incident_end", LOG_MATCH_SECONDS).alias("window_end"),
    )
    log_entries = prefilter_by_keys(
        join_windows(logs, log_windows, "log_ts"), samples.select("user_id").distinct()
    )
    matched = with_nearest_log_entry(samples, log_entries)
    return matched.withColumnsRenamed({"rank": "position", "event_ts": "ts"})
