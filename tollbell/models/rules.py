"""A shallow decision tree per window that separates failing traffic from healthy traffic.

The trees for all windows are trained together, one level per pass over their cell counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollbell.functions.measures import sum_columns
from tollbell.operators.joins import first_per_group
from tollbell.schemas import DIMENSIONS
from tollbell.sources.scratch import materialize

# The rule for a window that no split improves.
MATCH_ALL_RULE = "true"

# Chi-squared critical value for p = 0.001 at one degree of freedom.
CHI_SQUARED_CRITICAL = 10.83

_LEAF_KEYS = ["window_id", "rule"]


def learn_failure_rules(
    cells: DataFrame, dims: Sequence[str] = DIMENSIONS, max_depth: int = 3
) -> DataFrame:
    """Label each window's cells with the single `rule` they match and that rule's failure rate.

    A rule is a SQL predicate that can be pasted into a filter; a window has at most 2^`max_depth`.
    Each split is the equality test that most reduces the squared error. The root split needs only
    a positive gain; deeper splits must be statistically significant.
    """
    leaves = materialize(cells.withColumn("rule", F.lit(MATCH_ALL_RULE)))
    for level in range(max_depth):
        splits = materialize(
            _find_best_splits(leaves, dims, CHI_SQUARED_CRITICAL if level else 0.0)
        )
        leaves = _apply_splits(leaves, splits, dims)
    leaf_window = Window.partitionBy(*_LEAF_KEYS)
    failure_rate = F.sum("failures").over(leaf_window) / F.sum("attempts").over(
        leaf_window
    )
    return leaves.select(
        *cells.columns, "rule", failure_rate.alias("rule_failure_rate")
    )


def _find_best_splits(
    leaves: DataFrame, dims: Sequence[str], min_chi_squared: float
) -> DataFrame:
    candidates = (
        leaves.unpivot(
            [*_LEAF_KEYS, "attempts", "failures"], list(dims), "column", "value"
        )
        .groupBy(*_LEAF_KEYS, "column", "value")
        .agg(*sum_columns("attempts", "failures"))
        .repartition(*_LEAF_KEYS)
    )
    leaf_window = Window.partitionBy(*_LEAF_KEYS, "column")
    candidates = candidates.withColumn(
        "total", F.sum("attempts").over(leaf_window)
    ).withColumn("p", F.sum("failures").over(leaf_window) / F.col("total"))
    n, p = F.col("attempts"), F.col("p")
    gain = F.try_divide((F.col("failures") - n * p) ** 2, n * (1 - n / F.col("total")))
    valid_splits = candidates.withColumn("gain", F.round(gain, 9)).filter(
        F.col("gain") > min_chi_squared * p * (1 - p)
    )
    # Both values of a binary column have equal gain; prefer the failing one for a clearer rule.
    order = [F.desc("gain"), (F.col("failures") / n).desc(), "column", "value"]
    return first_per_group(valid_splits, _LEAF_KEYS, order).select(
        *_LEAF_KEYS, "column", "value"
    )


def _apply_splits(
    leaves: DataFrame, splits: DataFrame, dims: Sequence[str]
) -> DataFrame:
    cell_value = F.coalesce(
        *[F.when(F.col("column") == dim, F.col(dim)) for dim in dims]
    )
    predicate = F.concat("column", F.lit(" <=> "), _sql_literal(F.col("value")))
    negated = F.concat(F.lit("NOT "), predicate)
    condition = F.when(cell_value.eqNullSafe(F.col("value")), predicate).otherwise(
        negated
    )
    child_rule = F.concat_ws(
        " AND ", F.nullif(F.col("rule"), F.lit(MATCH_ALL_RULE)), condition
    )
    rule = F.when(F.col("column").isNull(), F.col("rule")).otherwise(child_rule)
    return (
        leaves.join(splits, _LEAF_KEYS, "left")
        .withColumn("rule", rule)
        .drop("column", "value")
    )


def _sql_literal(text: Column) -> Column:
    escaped = F.regexp_replace(text, r"(['\\])", r"\\$1")
    return F.coalesce(F.concat(F.lit("'"), escaped, F.lit("'")), F.lit("NULL"))
