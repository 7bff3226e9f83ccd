"""Jobs that set up, load and rebuild the stored tables.

Gold tables are built from the namespace's silver payments, or from the input if it has none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbell.functions.clock import timestamp_literal, parse_instant
from tollbell.functions.scoring import Z_THRESHOLD, AVG_TICKET_SIZE
from tollbell.operators import cube, kpi, quality
from tollbell.plans import defaults
from tollbell.plans.layers import (
    read_current_payments,
    load_facts,
    rebuild_gold,
    write_kpi,
)
from tollbell.schemas import (
    GAME_EVENTS,
    GOLD_ANOMALY,
    GOLD_KPI,
    PAYMENTS,
    SILVER_GAME_EVENTS,
    SILVER_PAYMENTS,
)
from tollbell.sources.inputs import read_input, read_inputs
from tollbell.sources.kpi_store import KpiStore
from tollbell.sources.outputs import OutputFolder
from tollbell.sources.warehouse import Warehouse


def setup_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Create the namespace and its four tables if missing, and list their columns and sizes.

    If neither silver table has been populated, both get an initial load from the input. Table
    creation then runs again, so the listing shows that it preserves existing rows.
    """
    warehouse = Warehouse.named_or_scratch(spark, namespace, table_format)
    warehouse.create_tables()
    if not any(map(warehouse.is_filled, (SILVER_GAME_EVENTS, SILVER_PAYMENTS))):
        load_facts(warehouse, *read_inputs(spark, data_dir, GAME_EVENTS, PAYMENTS))
    warehouse.create_tables()
    return warehouse.inventory()


def load_silver_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Overwrite both fact tables with the input and return hourly event counts as a sanity check."""
    warehouse = Warehouse.named_or_scratch(spark, namespace, table_format)
    load_facts(warehouse, *read_inputs(spark, data_dir, GAME_EVENTS, PAYMENTS))
    return kpi.count_hourly_events(warehouse.read(SILVER_GAME_EVENTS))


def build_gold_kpi(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Rebuild the table of five-minute KPIs by platform, version, region and provider."""
    warehouse = Warehouse.named_or_scratch(spark, namespace, table_format)
    write_kpi(
        warehouse, kpi.compute_kpi_buckets(read_current_payments(warehouse, data_dir))
    )
    return warehouse.read(GOLD_KPI)


def build_gold_anomaly(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str | None = None,
    table_format: str = "parquet",
    threshold: float = Z_THRESHOLD,
    ticket: float = AVG_TICKET_SIZE,
) -> DataFrame:
    """Rebuild the KPI table, then the anomaly table that scores it against a time-of-day baseline."""
    warehouse = Warehouse.named_or_scratch(spark, namespace, table_format)
    rebuild_gold(
        warehouse, read_current_payments(warehouse, data_dir), threshold, ticket
    )
    return warehouse.read(GOLD_ANOMALY)


def upsert_late_kpi(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    loaded_until: str = defaults.LOADED_UNTIL,
) -> DataFrame:
    """Merge the payments ingested since the last load into the day-partitioned KPI table."""
    payments = read_input(spark, data_dir, PAYMENTS)
    store = _get_or_build_kpi_store(payments, out_dir, loaded_until)
    store.catch_up(payments, loaded_until)
    return store.read()


def stale_kpi_days(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    loaded_until: str = defaults.LOADED_UNTIL,
) -> DataFrame:
    """Reconcile the day-partitioned KPI table with the payments and list the days to backfill."""
    payments = read_input(spark, data_dir, PAYMENTS)
    return quality.find_stale_kpi_days(
        _get_or_build_kpi_store(payments, out_dir, loaded_until).read(), payments
    )


def backfill_kpi_days(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    first_day: str = defaults.BACKFILL_FIRST_DAY,
    last_day: str = defaults.BACKFILL_LAST_DAY,
    loaded_until: str = defaults.LOADED_UNTIL,
) -> DataFrame:
    """Backfill a date range in the day-partitioned KPI table and summarize every stored day."""
    payments = read_input(spark, data_dir, PAYMENTS)
    store = _get_or_build_kpi_store(payments, out_dir, loaded_until)
    store.rebuild_days(payments, first_day, last_day)
    is_rebuilt = F.col("day").between(
        parse_instant(first_day).date(), parse_instant(last_day).date()
    )
    return kpi.summarize_kpi_by_day(store.read()).withColumn("rebuilt", is_rebuilt)


def kpi_cube(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Precompute daily KPIs for every combination of dimensions, so any drill-down is a lookup."""
    cube_df = cube.build_kpi_cube(read_input(spark, data_dir, PAYMENTS))
    return OutputFolder(spark, out_dir).replace("kpi_cube", cube_df)


def _get_or_build_kpi_store(
    payments: DataFrame, out_dir: str | None, loaded_until: str
) -> KpiStore:
    """Return the day-partitioned KPI store, building it as of `loaded_until` if it is missing."""
    spark = payments.sparkSession
    store = KpiStore(spark, OutputFolder(spark, out_dir).path("kpi"))
    if not store.is_built():
        store.build(
            payments.filter(F.col("ingest_ts") < timestamp_literal(loaded_until))
        )
    return store
