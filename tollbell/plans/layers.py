"""Shared steps for populating and reading a warehouse's silver and gold layers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tollbell.functions.scoring import Z_THRESHOLD, AVG_TICKET_SIZE
from tollbell.operators import anomalies, kpi
from tollbell.schemas import (
    GOLD_ANOMALY,
    GOLD_KPI,
    KPI_CELL_KEY,
    PAYMENTS,
    SILVER_GAME_EVENTS,
    SILVER_PAYMENTS,
    TableSpec,
)
from tollbell.session import run_concurrently
from tollbell.sources.inputs import read_input
from tollbell.sources.warehouse import Warehouse, check_required


def load_facts(warehouse: Warehouse, events: DataFrame, payments: DataFrame) -> None:
    """Overwrite both silver tables, validating both inputs first so bad data changes neither."""
    writes = [(SILVER_GAME_EVENTS, events), (SILVER_PAYMENTS, payments)]
    run_concurrently(warehouse.spark, check_required, writes)
    warehouse.create_tables(table for table, _ in writes)
    run_concurrently(warehouse.spark, warehouse.overwrite, writes)


def write_kpi(warehouse: Warehouse, kpi_cells: DataFrame) -> None:
    """Overwrite the KPI table, sorted by time so that drill-down queries can skip most files."""
    warehouse.overwrite(GOLD_KPI, kpi_cells.orderBy(*KPI_CELL_KEY.names))


def write_anomalies(
    warehouse: Warehouse,
    threshold: float = Z_THRESHOLD,
    ticket: float = AVG_TICKET_SIZE,
) -> None:
    """Overwrite the anomaly table with scores computed from the KPI table."""
    scores = anomalies.anomaly_scores(warehouse.read(GOLD_KPI), threshold, ticket)
    warehouse.overwrite(GOLD_ANOMALY, scores)


def rebuild_gold(
    warehouse: Warehouse,
    payments: DataFrame | None = None,
    threshold: float = Z_THRESHOLD,
    ticket: float = AVG_TICKET_SIZE,
) -> None:
    """Rebuild both gold tables from `payments`, defaulting to the silver payments table."""
    payments = warehouse.read(SILVER_PAYMENTS) if payments is None else payments
    write_kpi(warehouse, kpi.compute_kpi_buckets(payments))
    write_anomalies(warehouse, threshold, ticket)


def read_current_payments(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Read the silver payments table, falling back to the input data if it is not populated."""
    if warehouse.is_filled(SILVER_PAYMENTS):
        return warehouse.read(SILVER_PAYMENTS)
    return read_input(warehouse.spark, data_dir, PAYMENTS)


def read_gold(spark: SparkSession, namespace: str, table: TableSpec) -> DataFrame:
    """Read a gold table from a namespace, raising ValueError if it has not been built."""
    warehouse = Warehouse(spark, namespace)
    _require_tables(warehouse, table)
    return warehouse.read(table)


def get_serving_warehouse(
    spark: SparkSession,
    namespace: str | None,
    populate: Callable[[Warehouse], None],
    *required_tables: TableSpec,
) -> Warehouse:
    """Return a warehouse to read gold tables from.

    If `namespace` is set, it is used as is and must already contain `required_tables`. Otherwise,
    a scratch warehouse is created and passed to `populate`.
    """
    warehouse = Warehouse.named_or_scratch(spark, namespace)
    if namespace:
        _require_tables(warehouse, *required_tables)
    else:
        populate(warehouse)
    return warehouse


def get_gold_warehouse(
    spark: SparkSession,
    data_dir: str,
    namespace: str | None,
    with_payments: bool = False,
) -> Warehouse:
    """Return a serving warehouse with both gold tables.

    Without a namespace, a scratch warehouse is built from the full input.
    """

    def populate(scratch_warehouse: Warehouse) -> None:
        if with_payments:
            scratch_warehouse.overwrite(
                SILVER_PAYMENTS, read_input(spark, data_dir, PAYMENTS)
            )
        rebuild_gold(
            scratch_warehouse, read_current_payments(scratch_warehouse, data_dir)
        )

    return get_serving_warehouse(spark, namespace, populate, GOLD_KPI, GOLD_ANOMALY)


def _require_tables(warehouse: Warehouse, *tables: TableSpec) -> None:
    if missing := [table.name for table in tables if not warehouse.is_filled(table)]:
        raise ValueError(
            f"{warehouse.namespace} has no gold tables {missing}; build them first"
        )
