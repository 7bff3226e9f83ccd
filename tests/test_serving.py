"""Tests for publishing serving tables: auditing, time-ordered file layout and audit failures."""

import itertools
import uuid

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    utc_time,
    append_records,
    make_event,
    make_payment,
    collect_tuples,
    count_rows_read,
)
from tollbell.plans.serving import AuditError, publish_serving_tables
from tollbell.schemas import CORE_TABLES, GAME_EVENTS, PAYMENTS, SILVER_PAYMENTS
from tollbell.session import scoped_settings
from tollbell.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def target():
    return {"serving_namespace": f"test_{uuid.uuid4().hex}", "table_format": "orc"}


@pytest.fixture(scope="module")
def audit(spark, messy_dir, target):
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        return collect_tuples(publish_serving_tables(spark, messy_dir, **target))


@pytest.mark.parametrize("table", CORE_TABLES, ids=lambda table: table.name)
def test_file_time_ranges_do_not_overlap(spark, audit, target, table):
    published = spark.table(f"{target['serving_namespace']}.{table.name}")
    time_col = published.columns[0]
    by_file = published.withColumn("file", F.input_file_name()).groupBy("file")
    time_ranges = sorted(
        row[1:] for row in collect_tuples(by_file.agg(F.min(time_col), F.max(time_col)))
    )
    assert len(time_ranges) > 1 and all(
        a[1] <= b[0] for a, b in itertools.pairwise(time_ranges)
    )


def test_collecting_audit_does_not_rescan_tables(spark, tmp_path):
    append_records(tmp_path, GAME_EVENTS, [make_event()] * 1000)
    audit = publish_serving_tables(
        spark, append_records(tmp_path, PAYMENTS, [make_payment()] * 1000)
    )
    assert count_rows_read(spark, audit.collect) <= len(CORE_TABLES)


def test_audit_handles_nulls_duplicates_and_empty_tables(spark, tmp_path):
    namespace = f"test_{uuid.uuid4().hex}"
    next_day = utc_time(days=1)
    payment_with_nulls = make_payment(
        next_day, amount=None, payment_status=None, region=None
    )
    append_records(tmp_path, GAME_EVENTS, [])
    data_dir = append_records(
        tmp_path, PAYMENTS, [make_payment(), payment_with_nulls] * 2
    )
    audit = collect_tuples(
        publish_serving_tables(spark, data_dir, serving_namespace=namespace)
    )
    assert {row[0] for row in audit} == {
        "silver_payments",
        "gold_kpi_5m",
        "gold_anomaly",
    }
    assert sorted(row[1:] for row in audit if row[0] == "silver_payments") == [
        (utc_time().date(), 2, utc_time(), utc_time(), 20.0, 1),
        (next_day.date(), 2, next_day, next_day, None, 1),
    ]
    published = collect_tuples(
        spark.table(f"{namespace}.silver_payments"), "event_ts", "amount"
    )
    assert_same_rows(published, [(utc_time(), 10.0), (next_day, None)] * 2)


def test_audit_fails_when_staged_total_differs_from_source(
    spark, tmp_path, monkeypatch
):
    original_stage = Warehouse.stage

    def stage_with_wrong_amounts(self, table, new_rows):
        return original_stage(self, table, new_rows.withColumn("amount", F.lit(1.0)))

    monkeypatch.setattr(Warehouse, "stage", stage_with_wrong_amounts)
    append_records(tmp_path, GAME_EVENTS, [make_event()])
    with pytest.raises(AuditError, match=f"{SILVER_PAYMENTS.name} .* on 2025-03-04"):
        publish_serving_tables(
            spark, append_records(tmp_path, PAYMENTS, [make_payment()])
        )
