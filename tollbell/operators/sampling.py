"""Deterministic stratified sampling of failed payments, by default per provider and error code."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbell.functions.measures import is_failure
from tollbell.operators.drilldown import SAMPLE_SIZE
from tollbell.operators.joins import null_safe_join, top_n_per_group

_UNIFORM_BITS = 52


def stratified_failure_sample(
    payments: DataFrame,
    strata: Sequence[str] = ("provider", "error_code"),
    n: int = SAMPLE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Sample up to `n` failures per stratum uniformly without replacement, each with its `weight`.

    Each row gets an exponentially distributed sort key from a hash of its values, and the `n`
    smallest are selected, so neither partitioning nor task retries can change the sample. Duplicate
    rows each get their own key; only their first `n` order statistics need to be computed.
    """
    sample_cols = [*strata, "event_ts", "user_id", "amount"]
    distinct_failures = (
        payments.filter(is_failure())
        .groupBy(*sample_cols)
        .agg(F.count("*").alias("copies"))
    )
    candidates = distinct_failures.withColumn(
        "ticket", F.xxhash64(F.lit(seed), *sample_cols)
    ).withColumn("copy", F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(n)))))

    def add_exponential_spacing(acc: Column, copy_index: Column) -> Column:
        bits = F.shiftrightunsigned(
            F.xxhash64("ticket", copy_index), 64 - _UNIFORM_BITS
        )
        exponential = -F.log((bits + 0.5) / 2.0**_UNIFORM_BITS)
        return acc + exponential / (F.col("copies") - copy_index + 1)

    sort_key = F.aggregate(
        F.sequence(F.lit(1), "copy"), F.lit(0.0), add_exponential_spacing
    )
    sampled = top_n_per_group(
        candidates.select(*sample_cols, sort_key.alias("wait")),
        strata,
        ["wait", *sample_cols],
        n,
    )
    stratum_sizes = distinct_failures.groupBy(*strata).agg(
        F.sum("copies").alias("stratum_rows")
    )
    weight = F.col("stratum_rows") / F.least("stratum_rows", F.lit(n))
    with_sizes = null_safe_join(sampled, stratum_sizes, strata)
    return with_sizes.select(*sample_cols, "stratum_rows", weight.alias("weight"))
