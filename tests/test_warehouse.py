"""Tests for the warehouse catalog tables and the monitor that populates them."""

import contextlib
import uuid

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import (
    assert_same_rows,
    make_event,
    make_df,
    make_payment,
    collect_tuples,
)
from tollbell import schemas
from tollbell.plans import dashboard, tables
from tollbell.plans.layers import load_facts, rebuild_gold
from tollbell.plans.monitor import Monitor
from tollbell.schemas import (
    GAME_EVENTS,
    GOLD_KPI,
    PAYMENTS,
    SILVER_GAME_EVENTS,
    SILVER_PAYMENTS,
)
from tollbell.sources.warehouse import (
    IncompleteTableError,
    MissingValueError,
    Warehouse,
    conform_to_schema,
)


def make_warehouse(spark, **options):
    return Warehouse(spark, f"test_{uuid.uuid4().hex}", **options)


@pytest.fixture
def warehouse(spark):
    return make_warehouse(spark)


def test_setup_lists_table_schemas_and_preserves_existing_rows(
    spark, warehouse, messy, messy_dir, empty_dir
):
    tables.setup_tables(spark, messy_dir, namespace=warehouse.namespace)
    listing = collect_tuples(
        tables.setup_tables(spark, empty_dir, namespace=warehouse.namespace)
    )
    assert len(listing) == 35
    assert {table: row_count for table, *_, row_count in listing} == {
        "silver_game_events": len(messy[GAME_EVENTS]),
        "silver_payments": len(messy[PAYMENTS]),
        "gold_kpi_5m": 0,
        "gold_anomaly": 0,
    }
    assert ("gold_kpi_5m", 10, "dau_5m", "bigint", 0) in listing
    assert ("gold_anomaly", 7, "is_anomaly", "boolean", 0) in listing
    assert spark.catalog.getDatabase(warehouse.namespace).description
    assert all(
        table.description for table in spark.catalog.listTables(warehouse.namespace)
    )


@pytest.mark.parametrize("namespace", ["", "a b", "a; DROP TABLE b", "a.", "ä"])
def test_rejects_invalid_namespace(spark, namespace):
    with pytest.raises(ValueError):
        Warehouse(spark, namespace)


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_load_and_rebuild_are_idempotent(spark, table_format):
    warehouse = make_warehouse(spark, table_format=table_format)
    for _ in range(2):
        load_facts(
            warehouse,
            make_df(spark, GAME_EVENTS, [make_event()]),
            make_df(spark, PAYMENTS, [make_payment()] * 2),
        )
        rebuild_gold(warehouse)
    assert [warehouse.read(table).count() for table in schemas.CORE_TABLES] == [
        1,
        2,
        1,
        2,
    ]


@pytest.mark.parametrize("broken", [make_payment(user_id=None), make_payment(None)])
def test_load_with_missing_required_value_leaves_both_tables_unchanged(
    spark, warehouse, broken
):
    load_facts(
        warehouse,
        make_df(spark, GAME_EVENTS, [make_event()]),
        make_df(spark, PAYMENTS, [make_payment()]),
    )
    with pytest.raises(MissingValueError):
        load_facts(
            warehouse,
            make_df(spark, GAME_EVENTS, []),
            make_df(spark, PAYMENTS, [broken]),
        )
    row_counts = [
        warehouse.read(table).count() for table in (SILVER_GAME_EVENTS, SILVER_PAYMENTS)
    ]
    assert row_counts == [1, 1]


def test_recovers_table_after_catalog_entry_is_dropped(spark, warehouse):
    warehouse.overwrite(SILVER_PAYMENTS, make_df(spark, PAYMENTS, [make_payment()]))
    warehouse.mark_completed(SILVER_PAYMENTS, "nightly")
    spark.sql(f"DROP TABLE {warehouse.namespace}.{SILVER_PAYMENTS.name}")
    reopened = Warehouse(spark, warehouse.namespace)
    assert reopened.read(SILVER_PAYMENTS).count() == 1
    assert reopened.completed_by(SILVER_PAYMENTS) == "nightly"


def test_dashboard_requires_gold_and_gold_builds_from_loaded_payments(
    spark, warehouse, messy_dir
):
    warehouse.overwrite(SILVER_PAYMENTS, make_df(spark, PAYMENTS, [make_payment()]))
    with pytest.raises(ValueError, match="no gold tables"):
        dashboard.dashboard_refresh(spark, messy_dir, namespace=warehouse.namespace)
    assert (
        tables.build_gold_kpi(spark, messy_dir, namespace=warehouse.namespace).count()
        == 1
    )


def test_reading_partially_written_table_raises(spark, warehouse):
    with pytest.raises(SparkRuntimeException):
        warehouse.overwrite(
            SILVER_PAYMENTS, make_df(spark, PAYMENTS, [make_payment(user_id=None)])
        )
    with pytest.raises(IncompleteTableError):
        warehouse.read(SILVER_PAYMENTS)


def test_setup_preserves_externally_inserted_rows(spark, warehouse, messy_dir):
    warehouse.create_tables()
    external_df = make_df(spark, SILVER_PAYMENTS, [make_payment()])
    external_df.write.insertInto(f"{warehouse.namespace}.{SILVER_PAYMENTS.name}")
    tables.setup_tables(spark, messy_dir, namespace=warehouse.namespace)
    assert warehouse.read(SILVER_PAYMENTS).count() == 1


def test_conform_to_schema_reorders_casts_and_enforces_not_null(spark):
    schema = schemas.columns(name="string!", amount="double")
    input_df = spark.createDataFrame(
        [("1.5", 7, "extra"), ("2", None, "")], "amount string, name int, x string"
    )
    assert collect_tuples(
        conform_to_schema(input_df.filter("x = 'extra'"), schema)
    ) == [("7", 1.5)]
    with pytest.raises(SparkRuntimeException, match="name is required"):
        conform_to_schema(input_df, schema).collect()


def collect_tables(warehouse):
    return {
        name: collect_tuples(warehouse.spark.table(f"{warehouse.namespace}.{name}"))
        for name in warehouse.list_tables()
    }


@pytest.fixture(scope="module")
def monitored(spark, messy_dir):
    warehouse = make_warehouse(spark)
    Monitor(warehouse, messy_dir, "2025-03-06").run()
    return warehouse


def test_repeatedly_interrupted_monitor_matches_uninterrupted_run(
    warehouse, monitored, messy_dir, monkeypatch
):
    write_attempts = []
    original_overwrite = warehouse.overwrite

    def fail_first_write_per_table(table, df):
        write_attempts.append(table.name)
        if write_attempts.count(table.name) == 1:
            original_overwrite(table, df.limit(0))
            raise InterruptedError
        original_overwrite(table, df)

    monkeypatch.setattr(warehouse, "overwrite", fail_first_write_per_table)
    monitor = Monitor(warehouse, messy_dir, "2025-03-06")
    expected = collect_tables(monitored)
    for _ in expected:
        with contextlib.suppress(InterruptedError):
            monitor.run("nightly")
    monitor.run("nightly")

    assert all(write_attempts.count(name) >= 2 for name in expected)
    assert write_attempts.count(GOLD_KPI.name) == 2
    for name, rows in collect_tables(warehouse).items():
        assert rows
        assert_same_rows(rows, expected[name])


def test_full_monitor_run_is_idempotent(monitored, messy_dir):
    before = collect_tables(monitored)
    first_run_id = monitored.completed_by(GOLD_KPI)
    Monitor(monitored, messy_dir, "2025-03-06").run()
    assert monitored.completed_by(GOLD_KPI) != first_run_id
    for name, rows in collect_tables(monitored).items():
        assert_same_rows(rows, before[name])
