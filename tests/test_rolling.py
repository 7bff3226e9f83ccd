"""Tests for the incremental monitor across multiple runs, with late data and restarts."""

import contextlib
import uuid

import pytest

from tests.support import (
    utc_time,
    append_records,
    make_event,
    make_failed_payment,
    make_payment,
    collect_tuples,
)
from tollbell.functions.clock import epoch_micros
from tollbell.plans import rolling
from tollbell.schemas import GAME_EVENTS, INCIDENT_HISTORY, PAYMENTS, PLAYBOOK
from tollbell.sources.warehouse import Warehouse


def test_late_data_updates_incidents_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    warehouse = Warehouse(spark, f"test_{uuid.uuid4().hex}", tmp_path / "tables", "orc")
    monitor = rolling.RollingMonitor(warehouse, append_records(tmp_path, PLAYBOOK, []))
    append_records(tmp_path, GAME_EVENTS, [make_event()])

    def run_monitor(payments):
        append_records(tmp_path, PAYMENTS, payments)
        monitor.run()
        return sorted(
            collect_tuples(
                warehouse.read(INCIDENT_HISTORY), "window_start", "status", "family"
            )
        )

    def list_data_files():
        return set(tmp_path.glob("tables/*/day=*/**/*.orc"))

    old_incident_ts = utc_time(days=-12)
    baseline_payments = [
        make_payment(utc_time(days=-day)) for day in range(1, 21) if day != 12
    ]
    first_run = run_monitor(
        [
            *baseline_payments,
            make_failed_payment(old_incident_ts),
            make_failed_payment(),
        ]
    )
    assert first_run == [
        (old_incident_ts, "new", "error_code"),
        (utc_time(), "new", "error_code"),
    ]

    # Simulate a new Spark application whose catalog has none of the tables registered.
    for name in warehouse.list_tables():
        spark.sql(f"DROP TABLE {warehouse.namespace}.{name}")
    files_before, late_payments = (
        list_data_files(),
        [
            make_failed_payment(
                utc_time(days=-2), amount=0.0, ingest_ts=utc_time(hours=1)
            )
        ]
        * 20,
    )
    second_run = run_monitor(late_payments)
    expected_statuses = {
        old_incident_ts: "kept",
        utc_time(days=-2): "new",
        utc_time(): "withdrawn",
    }
    assert second_run == [
        (start, status, "error_code") for start, status in expected_statuses.items()
    ]
    assert {
        (file.parts[-3], file.parts[-2][-2:])
        for file in files_before - list_data_files()
    } == {
        ("rolling_gold_kpi_5m", "02"),
        *(("rolling_gold_anomaly", day) for day in ("02", "03", "04")),
    }
    reported_windows = collect_tuples(
        warehouse.read(rolling.ROLLING_REPORTS), "window_start"
    )
    assert sorted(reported_windows) == [(old_incident_ts,), (utc_time(days=-2),)]

    files_before = list_data_files()
    assert run_monitor([]) == second_run and list_data_files() == files_before


@pytest.fixture
def new_monitor(spark, tmp_path):
    warehouse = Warehouse(spark, f"test_{uuid.uuid4().hex}", tmp_path / "tables")
    return rolling.RollingMonitor(warehouse, append_records(tmp_path, PLAYBOOK, []))


def test_watermarks_track_loaded_rows_across_empty_and_irregular_batches(
    new_monitor, tmp_path
):
    def run_monitor(payments, events):
        append_records(tmp_path, PAYMENTS, payments)
        append_records(tmp_path, GAME_EVENTS, events)
        new_monitor.run(utc_time(days=1))
        return [
            new_monitor.progress()[name]
            for name in ("run", PAYMENTS.name, GAME_EVENTS.name)
        ]

    payment_with_nulls = make_payment(
        utc_time(days=-400),
        amount=None,
        payment_status=None,
        region=None,
        ingest_ts=utc_time(),
    )
    assert run_monitor([], []) == [1, None, None]
    assert run_monitor(
        [payment_with_nulls, payment_with_nulls], [make_event(utc_time(days=2))]
    ) == [2, epoch_micros(utc_time()), None]
    assert run_monitor([], [make_event(ingest_ts=None)]) == [
        2,
        epoch_micros(utc_time()),
        None,
    ]
    assert run_monitor([], [make_event(utc_time(hours=1))]) == [
        3,
        epoch_micros(utc_time()),
        epoch_micros(utc_time(hours=1)),
    ]
    kpi_buckets = new_monitor.warehouse.read(rolling.ROLLING_KPI)
    assert collect_tuples(kpi_buckets, "bucket_5m", "region", "pay_attempts") == [
        (utc_time(days=-400), None, 2)
    ]
