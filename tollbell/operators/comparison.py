"""Compare each window with its baseline: the same time range on the previous days, pooled.

Windows are evaluated independently. A window longer than a day overlaps its own baseline, and a
payment then counts once for each shifted window that contains it. A failure here is any attempt
that did not succeed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tollbell.functions.measures import (
    failure_counts,
    settled_amount,
    is_success,
    success_counts,
    sum_if,
)
from tollbell.functions.scoring import FLOAT_TOLERANCE
from tollbell.operators.drilldown import SLICES
from tollbell.operators.intervals import (
    HISTORY_DAYS,
    select_window_bounds,
    preaggregate_by_window,
    add_history_windows,
)

FAILURE_COUNT_COLUMNS = ("attempts", "failures", "past_attempts", "past_failures")


def aggregate_failure_history(
    payments: DataFrame,
    windows: DataFrame,
    keys: Sequence[str],
    days: int = HISTORY_DAYS,
) -> DataFrame:
    """Count attempts and failures per window and key, with baseline counts in `past_` columns.

    When used as a key, `error_code` is set to null on successes, where it explains no failure.
    """
    normalized = payments.withColumn(
        "error_code", F.when(~is_success(), F.col("error_code"))
    )
    partial_aggs = preaggregate_by_window(
        normalized,
        add_history_windows(select_window_bounds(windows), days),
        keys,
        failure_counts(),
    )
    return partial_aggs.groupBy("window_id", *keys).agg(
        *_current_and_past_sums("attempts", "failures")
    )


def baseline_failure_share(window_spec: WindowSpec) -> Column:
    """Return a segment's baseline failure rate, falling back to the overall rate for new segments."""
    overall_rate = F.try_divide(
        F.sum("past_failures").over(window_spec),
        F.sum("past_attempts").over(window_spec),
    )
    return F.coalesce(F.try_divide("past_failures", "past_attempts"), overall_rate)


def expected_code_count(window_spec: WindowSpec) -> Column:
    """Return an error code's expected count in the window, given its baseline rate per attempt."""
    numerator = F.sum("attempts").over(window_spec).cast("double") * F.col(
        "past_failures"
    )
    return F.try_divide(numerator, F.sum("past_attempts").over(window_spec))


def compare_windows(
    payments: DataFrame,
    windows: DataFrame,
    dims: Sequence[str] = SLICES["region"],
    days: int = HISTORY_DAYS,
) -> DataFrame:
    """Compare each segment's success rate with its baseline and estimate the excess failures."""
    segments = aggregate_failure_history(payments, windows, dims, days).select(
        "window_id",
        *dims,
        "attempts",
        F.try_divide(F.col("attempts") - F.col("failures"), "attempts").alias("rate"),
        F.col("past_attempts").alias("compare_attempts"),
        (1 - baseline_failure_share(Window.partitionBy("window_id"))).alias(
            "compare_rate"
        ),
    )
    excess = F.col("attempts") * (F.col("compare_rate") - F.col("rate"))
    return segments.filter(F.col("attempts") > 0).withColumn("excess_failures", excess)


def find_error_code_spikes(
    payments: DataFrame, windows: DataFrame, days: int = HISTORY_DAYS
) -> DataFrame:
    """Compare each error code's failure count with the count expected from its baseline."""
    code_counts = aggregate_failure_history(
        payments, windows, ["error_code"], days
    ).select(
        "window_id",
        "error_code",
        F.col("failures").alias("cnt"),
        expected_code_count(Window.partitionBy("window_id")).alias("expected"),
    )
    observed_codes = code_counts.filter(
        F.col("error_code").isNotNull() & (F.col("cnt") > 0)
    )
    return observed_codes.withColumn(
        "excess_failures", F.col("cnt") - F.col("expected")
    )


def compute_revenue_drop(
    payments: DataFrame, windows: DataFrame, days: int = HISTORY_DAYS
) -> DataFrame:
    """Compute the percentage drop in each window's settled revenue; an increase is negative.

    Gross revenue includes failed attempts and would mask an outage. `expected` is the mean over
    the baseline days that had at least one payment in the window.
    """
    shifted_windows = add_history_windows(select_window_bounds(windows), days)
    partial_aggs = preaggregate_by_window(
        payments, shifted_windows, [], [F.sum(settled_amount()).alias("settled")]
    )
    baseline_days = F.collect_set(F.nullif(F.col("days_back"), F.lit(0)))
    totals = (
        partial_aggs.unionByName(windows.select("window_id"), allowMissingColumns=True)
        .groupBy("window_id")
        .agg(
            *_current_and_past_sums("settled"),
            F.size(baseline_days).alias("compare_days"),
        )
    )
    expected = F.try_divide("past_settled", "compare_days")
    # Refunds can offset purchases, leaving floating-point error where the sum should be 0.
    drop_pct = F.when(
        F.abs(expected) > FLOAT_TOLERANCE,
        100 * (expected - F.col("settled")) / expected,
    )
    return totals.select(
        "window_id",
        "settled",
        "compare_days",
        expected.alias("expected"),
        drop_pct.alias("drop_pct"),
    )


def decompose_revenue_change(
    payments: DataFrame,
    windows: DataFrame,
    dims: Sequence[str] = ("region",),
    days: int = HISTORY_DAYS,
) -> DataFrame:
    """Split each segment's settled revenue change into traffic, success-rate and ticket-size effects.

    The three effects sum to the total change. Segments with no baseline successes are omitted.
    """
    measures = [*success_counts(), F.sum(settled_amount()).alias("settled")]
    partial_aggs = preaggregate_by_window(
        payments,
        add_history_windows(select_window_bounds(windows), days),
        dims,
        measures,
    )
    totals = partial_aggs.groupBy("window_id", *dims).agg(
        *_current_and_past_sums("attempts", "success", "settled")
    )

    baseline_revenue = F.col("past_settled") / days
    revenue_at_baseline_rate = (
        F.col("attempts") * F.col("past_settled") / F.col("past_attempts")
    )
    revenue_at_baseline_ticket = (
        F.col("success") * F.col("past_settled") / F.col("past_success")
    )
    return totals.filter(F.col("past_success") > 0).select(
        "window_id",
        *dims,
        (F.col("settled") - baseline_revenue).alias("revenue_change"),
        (revenue_at_baseline_rate - baseline_revenue).alias("traffic_effect"),
        (revenue_at_baseline_ticket - revenue_at_baseline_rate).alias("success_effect"),
        (F.col("settled") - revenue_at_baseline_ticket).alias("ticket_effect"),
    )


def _current_and_past_sums(*col_names: str) -> list[Column]:
    is_current = F.col("days_back") == 0
    return [sum_if(is_current, name).alias(name) for name in col_names] + [
        sum_if(~is_current, name).alias(f"past_{name}") for name in col_names
    ]
