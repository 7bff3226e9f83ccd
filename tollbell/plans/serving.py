"""Write-audit-publish job that copies the four core tables for dashboards and drill-downs."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbell.functions.clock import utc_date
from tollbell.functions.measures import sums_differ
from tollbell.operators import drilldown
from tollbell.plans.dashboard import dashboard_refresh
from tollbell.plans.defaults import WINDOW_END, WINDOW_START
from tollbell.plans.layers import load_facts, rebuild_gold
from tollbell.schemas import (
    CORE_TABLES,
    GAME_EVENTS,
    GOLD_ANOMALY,
    GOLD_KPI,
    PAYMENTS,
    SILVER_PAYMENTS,
    TableSpec,
)
from tollbell.session import run_concurrently
from tollbell.sources.inputs import read_inputs
from tollbell.sources.outputs import OutputFolder
from tollbell.sources.scratch import materialize
from tollbell.sources.warehouse import Warehouse


class AuditError(RuntimeError):
    """A staged copy failed reconciliation with its source and was not published."""


def publish_serving_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str | None = None,
    serving_namespace: str | None = None,
    table_format: str = "parquet",
    start: str = WINDOW_START,
    end: str = WINDOW_END,
    out_dir: str | None = None,
) -> DataFrame:
    """Rebuild the four core tables, publish copies sorted by time, and return their audit metrics.

    The copies become visible only once daily row counts and totals match the source in all four.
    The dashboard datasets and the window's `slices` are then exported from them to `out_dir`.
    """
    if namespace and namespace == serving_namespace:
        raise ValueError("The serving namespace must differ from its source")
    source = Warehouse.named_or_scratch(spark, namespace)
    load_facts(source, *read_inputs(spark, data_dir, GAME_EVENTS, PAYMENTS))
    rebuild_gold(source)

    serving = Warehouse.named_or_scratch(spark, serving_namespace, table_format)
    serving.create_tables()
    staging_args = [(source, serving, table) for table in CORE_TABLES]
    audits = run_concurrently(spark, _stage_and_validate, staging_args)
    # Promotion points each table at the audited files, so the audit also holds after publishing.
    for table in CORE_TABLES:
        serving.promote(table)

    outputs = OutputFolder(spark, out_dir)
    dashboard_refresh(
        spark, data_dir, namespace=serving.namespace, out_dir=outputs.root
    )
    outputs.replace(
        "slices", drilldown.compute_standard_slices(serving.read(GOLD_KPI), start, end)
    )
    return functools.reduce(DataFrame.unionByName, audits)


def _stage_and_validate(
    source: Warehouse, serving: Warehouse, table: TableSpec
) -> DataFrame:
    """Stage a copy of a table, reconcile it with the source by day, and return its audit metrics."""
    source_df = source.read(table)
    # Every table starts with its timestamp. The other sort keys let a skewed one span several files.
    staged_df = serving.stage(table, source_df.orderBy(*table.schema.names))
    audit = materialize(_compute_daily_audit(table, staged_df))
    comparison = audit.alias("a").join(
        _compute_daily_audit(table, source_df).alias("b"), "day", "full"
    )
    counts_differ = ~F.equal_null("a.row_count", "b.row_count")
    mismatches = comparison.filter(
        counts_differ | sums_differ(F.col("a.total"), F.col("b.total"))
    )
    # Selecting only the day lets Spark prune the source's timestamp ranges and file names.
    if mismatch := mismatches.select("day").first():
        raise AuditError(
            f"The copy of {table.name} differs from its source on {mismatch.day}"
        )
    return audit


def _compute_daily_audit(table: TableSpec, df: DataFrame) -> DataFrame:
    """Compute a stored table's row count, timestamp range, total amount and file count per day."""
    ts_col = table.schema.names[0]
    with_file_name = df.withColumn("file", F.input_file_name())
    return with_file_name.groupBy(
        F.lit(table.name).alias("table_name"), utc_date(ts_col)
    ).agg(
        F.count("*").alias("row_count"),
        F.min(ts_col).alias("first_ts"),
        F.max(ts_col).alias("last_ts"),
        F.sum(_amount_column(table)).alias("total"),
        F.count_distinct("file").alias("files"),
    )


def _amount_column(table: TableSpec) -> Column:
    amount_by_table = {
        SILVER_PAYMENTS: F.col("amount"),
        GOLD_KPI: F.col("revenue"),
        GOLD_ANOMALY: F.when(F.col("is_anomaly"), F.col("impact_estimated")),
    }
    return amount_by_table.get(table, F.lit(None).cast("double"))
