"""Root-cause ranking for a window's failures. Results show correlation, not causation."""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollbell.functions.measures import failure_counts, is_success, sum_columns
from tollbell.functions.scoring import round_for_ranking
from tollbell.functions.text import NULL_TEXT
from tollbell.operators.comparison import (
    FAILURE_COUNT_COLUMNS,
    expected_code_count,
    aggregate_failure_history,
    baseline_failure_share,
)
from tollbell.operators.drilldown import SLICES
from tollbell.operators.intervals import (
    HISTORY_DAYS,
    select_window_bounds,
    preaggregate_by_window,
)
from tollbell.operators.joins import first_per_group, explode_slices, top_n_per_group
from tollbell.schemas import DIMENSIONS, GOLD_KPI, SILVER_PAYMENTS
from tollbell.sources.scratch import materialize

SLICE_FAMILIES = {"region": SLICES["region"], "provider": SLICES["provider"]}
FAMILIES = {**SLICE_FAMILIES, "error_code": ("error_code",)}


def segment_name() -> Column:
    """Join a slice's `values` into one label, such as `EAST/Aurel/3.10.0`."""
    return F.array_join("values", "/", NULL_TEXT).alias("segment")


def order_by_excess_failures(tie_breaker: str) -> list[Column]:
    """Return the sort order for cause cards: excess failures descending, then `tie_breaker`."""
    return [round_for_ranking("excess_failures").desc(), F.col(tie_breaker)]


def root_causes(
    payments: DataFrame, windows: DataFrame, days: int = HISTORY_DAYS
) -> DataFrame:
    """Rank up to three cause cards per window: the worst region slice, provider slice and error code.

    A card requires more failures than the baseline predicts. One failure can count toward all
    three cards, so their excess failures are not additive; `find_disjoint_causes` attributes each
    failure at most once.
    """
    return build_cause_cards(payments, windows, days).select(
        "window_id", "rank", "family", "segment", "excess_failures", "source_table"
    )


def build_cause_cards(
    payments: DataFrame, windows: DataFrame, days: int = HISTORY_DAYS
) -> DataFrame:
    """Build the cards for `root_causes`, including `values`, `attempts`, `failures` and `expected`.

    For an error code, `attempts` is the total for the whole window.
    """
    cells = aggregate_failure_history(
        payments, windows, [*DIMENSIONS, "error_code"], days
    )
    groups = (
        explode_slices(cells, FAMILIES, "family")
        .groupBy("window_id", "family", "values")
        .agg(*sum_columns(*FAILURE_COUNT_COLUMNS))
        # Repartition once so that the totals and both rankings share a single shuffle.
        .repartition("window_id")
    )
    family_window = Window.partitionBy("window_id", "family")
    is_error_code = F.col("family") == "error_code"
    expected = F.when(is_error_code, expected_code_count(family_window)).otherwise(
        F.col("attempts") * baseline_failure_share(family_window)
    )
    attempts = F.when(is_error_code, F.sum("attempts").over(family_window)).otherwise(
        F.col("attempts")
    )
    segment_metrics = groups.select(
        "window_id",
        "family",
        segment_name(),
        "values",
        attempts.alias("attempts"),
        "failures",
        expected.alias("expected"),
        F.when(is_error_code, SILVER_PAYMENTS.name)
        .otherwise(GOLD_KPI.name)
        .alias("source_table"),
    )
    excess = F.col("failures") - F.col("expected")
    candidates = segment_metrics.withColumn("excess_failures", excess).filter(
        (round_for_ranking("excess_failures") > 0)
        & ~(is_error_code & F.col("values")[0].isNull())
    )
    cards = first_per_group(
        candidates, ["window_id", "family"], order_by_excess_failures("segment")
    )
    return top_n_per_group(
        cards, ["window_id"], order_by_excess_failures("family"), len(FAMILIES)
    )


def with_recommended_actions(cards: DataFrame, playbook: DataFrame) -> DataFrame:
    """Left-join each card to the latest playbook rule for its family."""
    latest_rules = first_per_group(playbook, ["cause_family"], [F.desc("rule_id")])
    joined = cards.join(
        latest_rules.withColumnRenamed("cause_family", "family"), "family", "left"
    )
    return joined.select(*cards.columns, "rule_id", "mitigation", "follow_up")


def aggregate_window_cells(
    payments: DataFrame, windows: DataFrame, dims: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Count attempts and failures per window and combination of dimension values."""
    partial_aggs = preaggregate_by_window(
        payments, select_window_bounds(windows), dims, failure_counts()
    )
    return partial_aggs.groupBy("window_id", *dims).agg(
        *sum_columns("attempts", "failures")
    )


def find_disjoint_causes(
    payments: DataFrame,
    windows: DataFrame,
    dims: Sequence[str] = DIMENSIONS,
    steps: int = 3,
) -> DataFrame:
    """Find each window's top non-overlapping causes among all combinations of dimension values.

    A segment's score is its excess failures relative to the overall failure rate, divided by the
    square root of its attempts. The search is greedy: each step selects the top segment and
    excludes its payments from later steps.
    """
    overall_failure_rate = (
        payments.agg(F.avg((~is_success()).cast("int"))).first()[0] or 0.0
    )
    remaining = materialize(aggregate_window_cells(payments, windows, dims))
    step_results = []
    for step in range(1, steps + 1):
        top_segments = materialize(
            _find_top_segments(remaining, dims, overall_failure_rate)
        )
        step_results.append(top_segments.withColumn("step", F.lit(step)))
        remaining = _filter_uncovered_cells(remaining, top_segments, dims)
    return functools.reduce(DataFrame.unionByName, step_results).select(
        "window_id",
        "step",
        "segment",
        "attempts",
        "failures",
        "excess_failures",
        "score",
    )


def _find_top_segments(
    cells: DataFrame, dims: Sequence[str], overall_failure_rate: float
) -> DataFrame:
    """Return the highest-scoring segment per window, with nulls in its rolled-up dimensions."""
    subsets = [
        subset for n in range(1, len(dims) + 1) for subset in combinations(dims, n)
    ]
    groups = cells.groupingSets(
        [["window_id", *s] for s in subsets], "window_id", *dims
    ).agg(
        (len(dims) - F.bit_count(F.grouping_id())).alias("n_fixed"),
        *sum_columns("attempts", "failures"),
    )
    label_parts = [F.concat(F.lit(f"{dim}="), dim) for dim in dims]
    has_non_null_keys = sum(
        F.col(dim).isNotNull().cast("int") for dim in dims
    ) == F.col("n_fixed")
    excess = F.col("failures") - overall_failure_rate * F.col("attempts")
    candidates = groups.filter(has_non_null_keys).withColumns(
        {
            "segment": F.concat_ws(",", *label_parts),
            "excess_failures": excess,
            "score": excess / F.sqrt("attempts"),
        }
    )
    order = [round_for_ranking("score").desc(), "n_fixed", "segment"]
    return first_per_group(
        candidates.filter(round_for_ranking("score") > 0), ["window_id"], order
    )


def _filter_uncovered_cells(
    cells: DataFrame, top_segments: DataFrame, dims: Sequence[str]
) -> DataFrame:
    """Keep the cells outside their window's top segment. Windows without one are dropped."""
    segment_keys = top_segments.select("window_id", F.struct(*dims).alias("choice"))
    dim_matches = [
        F.isnull(f"choice.{dim}") | F.equal_null(f"choice.{dim}", dim) for dim in dims
    ]
    is_covered = functools.reduce(operator.and_, dim_matches)
    return cells.join(segment_keys, "window_id").filter(~is_covered).drop("choice")
