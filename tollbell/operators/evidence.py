"""Build the five evidence sections that an analyst or AI assistant must cite."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollbell.functions.clock import NOW, Instant, format_to_minute
from tollbell.functions.measures import success_counts, sum_columns
from tollbell.functions.text import NULL_TEXT, concat_ordered_lines
from tollbell.operators.drilldown import (
    NO_ERROR_LABEL,
    SLICES,
    error_code_counts,
    get_recent_peak_window,
    compute_standard_slices,
)
from tollbell.operators.intervals import (
    select_window_bounds,
    join_windows,
    preaggregate_by_window,
)
from tollbell.operators.joins import explode_slices, top_n_per_group
from tollbell.schemas import DIMENSIONS

ANOMALIES_SECTION = "anomaly_windows"
ERROR_CODES_SECTION = "error_codes"
SECTIONS = (
    ANOMALIES_SECTION,
    "platform_version",
    "region_slice",
    ERROR_CODES_SECTION,
    "provider_slice",
)

_SECTION_BY_SLICE = {
    "version": "platform_version",
    "region": "region_slice",
    "provider": "provider_slice",
}


def collect_recent_evidence(
    scores: DataFrame, kpi: DataFrame, payments: DataFrame, as_of: Instant = NOW
) -> DataFrame:
    """Return all flagged buckets, plus slices and error codes for the peak hour before `as_of`.

    The result has one row per line of each `section`. `label` holds the metric, region, provider
    or error code. `as_of` defaults to today.
    """
    start, end = get_recent_peak_window(as_of)
    anomalies = scores.filter("is_anomaly").select(
        F.lit(ANOMALIES_SECTION).alias("section"),
        "bucket_5m",
        F.col("metric").alias("label"),
        "z_score",
    )
    slices = (
        compute_standard_slices(kpi, start, end)
        .replace(_SECTION_BY_SLICE, subset=["section"])
        .withColumn("label", F.coalesce("region", "provider"))
    )
    error_codes = error_code_counts(payments, start, end).select(
        F.lit(ERROR_CODES_SECTION).alias("section"),
        F.col("error_code").alias("label"),
        F.col("cnt").alias("attempts"),
    )
    evidence = anomalies.unionByName(slices, True).unionByName(error_codes, True)
    return evidence.select(
        "section",
        "bucket_5m",
        "label",
        "platform",
        "app_version",
        "attempts",
        "success",
        "pay_success_rate",
        "z_score",
    )


def incident_evidence(
    scores: DataFrame, payments: DataFrame, windows: DataFrame, max_lines: int = 20
) -> DataFrame:
    """Return one row per window with each section's top lines as text, or `None` if it has none."""
    windows = select_window_bounds(windows)
    lines = _build_payment_evidence(payments, windows).unionByName(
        _build_anomaly_evidence(scores, windows)
    )
    top_lines = top_n_per_group(
        lines, ["window_id", "section"], ["position", "line"], max_lines
    )
    section_texts = [
        concat_ordered_lines(
            "rank", F.when(F.col("section") == section, F.col("line"))
        ).alias(section)
        for section in SECTIONS
    ]
    all_window_lines = top_lines.unionByName(
        windows.select("window_id"), allowMissingColumns=True
    )
    return all_window_lines.groupBy("window_id").agg(*section_texts)


def _build_payment_evidence(payments: DataFrame, windows: DataFrame) -> DataFrame:
    """Build evidence lines, ranking slices by lowest success rate and error codes by highest count."""
    sections = {_SECTION_BY_SLICE[name]: dims for name, dims in SLICES.items()}
    sections[ERROR_CODES_SECTION] = ("error_code",)
    partial_counts = preaggregate_by_window(
        payments, windows, [*DIMENSIONS, "error_code"], success_counts()
    )
    slice_totals = (
        explode_slices(partial_counts, sections, "section")
        .groupBy("window_id", "section", "values")
        .agg(*sum_columns("attempts", "success"))
    )
    is_error_code = F.col("section") == ERROR_CODES_SECTION
    error_code_line = F.concat_ws(
        "|", F.array_join("values", "|", NO_ERROR_LABEL), "attempts"
    )
    slice_line = F.concat_ws(
        "|", F.array_join("values", "|", NULL_TEXT), "attempts", "success"
    )
    success_rate = F.col("success") / F.col("attempts")
    return slice_totals.select(
        "window_id",
        "section",
        F.when(is_error_code, -F.col("attempts"))
        .otherwise(success_rate)
        .alias("position"),
        F.when(is_error_code, error_code_line).otherwise(slice_line).alias("line"),
    )


def _build_anomaly_evidence(scores: DataFrame, windows: DataFrame) -> DataFrame:
    return join_windows(scores.filter("is_anomaly"), windows, "bucket_5m").select(
        "window_id",
        F.lit(ANOMALIES_SECTION).alias("section"),
        F.lit(0.0).alias("position"),
        F.concat_ws("|", format_to_minute("bucket_5m"), "metric").alias("line"),
    )
