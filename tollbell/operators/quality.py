"""Data quality checks for the KPI inputs: invalid values, duplicates and late arrivals."""

from __future__ import annotations

import functools
import operator
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollbell.functions.clock import (
    ALLOWED_LATENESS,
    is_late_arrival,
    bucket_start,
    utc_date,
    seconds_between,
)
from tollbell.functions.measures import is_failure, is_success, sum_columns, sums_differ
from tollbell.operators.kpi import compute_kpi_buckets
from tollbell.operators.skew import aggregate_in_bounded_partitions
from tollbell.schemas import DIMENSIONS, KPI_CELL_KEY, SILVER_PAYMENTS


def dedupe_payments(payments: DataFrame) -> DataFrame:
    """Deduplicate payments regardless of ingestion time, counting occurrences in `copies`."""
    key_cols = SILVER_PAYMENTS.schema.names
    agg_exprs = F.min("ingest_ts").alias("first_ingest_ts"), F.count("*").alias(
        "copies"
    )
    return aggregate_in_bounded_partitions(
        payments, key_cols, lambda df: df.groupBy(*key_cols).agg(*agg_exprs)
    )


def check_payment_quality(payments: DataFrame, currency: str = "USD") -> DataFrame:
    """Count violations of each quality rule per day and provider. A row may violate several."""
    blank_checks = [F.coalesce(dim, F.lit("")) == "" for dim in DIMENSIONS]
    violations = {
        "odd_status": ~is_success() & ~is_failure(),
        "fail_without_code": is_failure() & F.col("error_code").isNull(),
        "success_with_code": is_success() & F.col("error_code").isNotNull(),
        "bad_amount": F.col("amount").isNull() | (F.col("amount") <= 0),
        "other_currency": ~F.col("currency").eqNullSafe(currency),
        "missing_dimension": functools.reduce(operator.or_, blank_checks),
    }
    return payments.groupBy(utc_date(), "provider").agg(
        F.count("*").alias("attempts"),
        *[F.count_if(condition).alias(name) for name, condition in violations.items()],
    )


def audit_late_rows(
    tables: Mapping[str, DataFrame], lateness: int = ALLOWED_LATENESS
) -> DataFrame:
    """Count the rows that arrived after their bucket closed, per fact table and day.

    `early_rows` counts rows ingested before their event time, which suggests device clock skew.
    """
    tagged_dfs = [
        df.select(F.lit(name).alias("source_table"), "event_ts", "ingest_ts")
        for name, df in tables.items()
    ]
    bucket_stats = (
        functools.reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("source_table", bucket_start())
        .agg(
            F.count("*").alias("total_rows"),
            F.count_if(is_late_arrival(lateness)).alias("late_rows"),
            F.count_if(F.col("ingest_ts") < F.col("event_ts")).alias("early_rows"),
            F.max(seconds_between("event_ts", "ingest_ts")).alias("max_delay_seconds"),
        )
    )
    return bucket_stats.groupBy("source_table", utc_date("bucket_5m")).agg(
        *sum_columns("total_rows", "late_rows"),
        F.count_if(F.col("late_rows") > 0).alias("late_buckets"),
        *sum_columns("early_rows"),
        F.max("max_delay_seconds").alias("max_delay_seconds"),
    )


def find_stale_kpi_days(kpi: DataFrame, payments: DataFrame) -> DataFrame:
    """Reconcile stored KPI cells against the payments and return the days that need a backfill.

    Every cell is compared on attempts, successes, payers and revenue, so errors in opposite
    directions cannot cancel out. The `missing_` columns are net, and negative for a surplus.
    """
    count_cols = ["pay_attempts", "pay_success", "dau_5m"]
    key_cols = KPI_CELL_KEY.names
    negated_counts = [(-F.col(name)).alias(name) for name in count_cols]
    stored_kpi = kpi.select(
        *key_cols, *negated_counts, F.col("revenue").alias("stored")
    )
    combined = compute_kpi_buckets(payments).unionByName(
        stored_kpi, allowMissingColumns=True
    )
    cell_diffs = combined.groupBy(*key_cols).agg(
        *sum_columns(*count_cols, "revenue", "stored")
    )
    has_count_mismatch = functools.reduce(
        operator.or_, [F.col(name) != 0 for name in count_cols]
    )
    stale_cells = cell_diffs.filter(
        has_count_mismatch | sums_differ(F.col("revenue"), F.col("stored"))
    )
    return stale_cells.groupBy(utc_date("bucket_5m")).agg(
        F.count_distinct("bucket_5m").alias("stale_buckets"),
        F.count("*").alias("stale_cells"),
        F.sum("pay_attempts").alias("missing_attempts"),
        F.sum("pay_success").alias("missing_success"),
        F.sum(F.zeroifnull("revenue") - F.zeroifnull("stored")).alias(
            "missing_revenue"
        ),
    )
