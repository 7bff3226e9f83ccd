"""Tests for merges into partitioned folder tables, including recovery from interrupted writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import (
    utc_time,
    append_records,
    make_df,
    make_payment,
    collect_tuples,
)
from tollbell.operators import kpi, quality
from tollbell.plans.tables import stale_kpi_days, upsert_late_kpi
from tollbell.schemas import PAYMENTS, columns
from tollbell.sources.folder_table import FolderTable
from tollbell.sources.kpi_store import KpiStore
from tollbell.sources.scratch import (
    materialize,
    create_scratch_folder,
    get_scratch_root,
)

SCHEMA = columns(ts="timestamp!", name="string", n="bigint")
TODAY, TOMORROW = "2025-03-04", "2025-03-05"


@pytest.fixture
def table(spark, tmp_path):
    folder_table = FolderTable.by_day(spark, tmp_path / "table", SCHEMA, "ts")
    folder_table.append(
        spark.createDataFrame(
            [(utc_time(), None, 1), (utc_time(), "a", 2), (utc_time(days=1), "a", 3)],
            SCHEMA,
        )
    )
    return folder_table


def values(table):
    return sorted(n for (n,) in collect_tuples(table.read(), "n"))


def files(table_dir, day):
    return {
        (path, path.stat().st_mtime_ns)
        for path in Path(table_dir, f"day={day}").iterdir()
    }


def add_ten(stored):
    return stored.withColumn("n", F.col("n") + 10)


def test_upsert_matches_null_keys_and_preserves_other_partitions(spark, table):
    files_before = files(table.path, TOMORROW)
    updates_df = spark.createDataFrame(
        [(utc_time(), None, 10), (utc_time(days=2), "b", 20)], SCHEMA
    )
    table.upsert(updates_df, ["ts", "name"])
    assert values(table) == [2, 3, 10, 20]
    assert files(table.path, TOMORROW) == files_before


def test_replace_where_empties_partition_when_all_rows_are_deleted(spark, table):
    empty_df = spark.createDataFrame([], SCHEMA)
    table.replace_where(
        spark.createDataFrame([(utc_time(),)], "ts timestamp"), empty_df
    )
    assert values(table) == [3]


def test_rewrite_is_idempotent_per_change_id(table):
    for change_id in (0, 0, 1, 1):
        table.rewrite({TODAY}, add_ten, change_id)
    assert values(table) == [3, 21, 22]


@pytest.mark.parametrize(
    "next_change, expected", [(0, [11, 12, 13]), (1, [21, 22, 23])]
)
def test_rewrite_recovers_rows_after_interrupted_overwrite(
    spark, table, monkeypatch, next_change, expected
):
    def truncate_partition_and_fail(*args, **kwargs):
        spark.createDataFrame([], SCHEMA).write.parquet(
            f"{table.path}/day={TODAY}", "overwrite"
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(table, "_write", truncate_partition_and_fail)
        table.rewrite({TODAY, TOMORROW}, add_ten, 0)
    table.rewrite({TODAY, TOMORROW}, add_ten, next_change)
    assert values(table) == expected


def test_rewrite_is_retried_when_staged_marker_is_truncated(table):
    table.rewrite({TODAY}, add_ten, 0)
    table._marker("staged").write_text('["1", ["2025-')
    table.rewrite({TODAY}, add_ten, 1)
    assert values(table) == [3, 21, 22]


def test_temporary_files_from_aborted_append_are_never_committed(spark, table):
    new_row_df = spark.createDataFrame([(utc_time(), "b", 4)], SCHEMA)
    new_row_df.write.parquet(
        f"{table.path}/_temporary/0/task_1_0001_m_000000/day={TODAY}"
    )
    table.insert_new(new_row_df, ["ts", "name"])
    assert values(table) == [1, 2, 3, 4]


def test_incremental_merge_resumes_from_previous_watermark(spark, tmp_path):
    append_records(
        tmp_path, PAYMENTS, [make_payment(), make_payment(ingest_ts=utc_time(days=1))]
    )
    upsert_late_kpi(spark, str(tmp_path), out_dir=tmp_path)
    files_before = files(tmp_path / "kpi", TODAY)
    data_dir = append_records(
        tmp_path, PAYMENTS, [make_payment(utc_time(days=1, microseconds=1))]
    )
    merged_df = upsert_late_kpi(spark, data_dir, out_dir=tmp_path)
    assert sorted(collect_tuples(merged_df, "pay_attempts", "merge_action")) == [
        (1, "inserted"),
        (2, "updated"),
    ]
    assert files_before and files(tmp_path / "kpi", TODAY) == files_before


@pytest.mark.parametrize(
    "change, cells, revenue",
    [
        ({"amount": 999.0}, 1, 989),
        ({"provider": "Other"}, 2, 0),
        ({"user_id": "bo"}, 1, 0),
    ],
)
def test_detects_stale_day_even_when_row_counts_match(spark, change, cells, revenue):
    stored_df = kpi.compute_kpi_buckets(make_df(spark, PAYMENTS, [make_payment()] * 2))
    stale_df = quality.find_stale_kpi_days(
        stored_df, make_df(spark, PAYMENTS, [make_payment(), make_payment(**change)])
    )
    assert collect_tuples(stale_df, "stale_cells", "missing_revenue") == [
        (cells, revenue)
    ]


def test_backfill_overwrites_only_requested_partitions(spark, tmp_path):
    store = KpiStore(spark, tmp_path)
    store.build(
        make_df(
            spark, PAYMENTS, [make_payment(utc_time(days=day)) for day in (0, 1, 2)]
        )
    )
    files_before = files(tmp_path, TODAY)
    corrected_df = make_df(
        spark, PAYMENTS, [make_payment(utc_time(days=day)) for day in (0, 0, 1, 1, 1)]
    )
    for _ in range(2):
        store.rebuild_days(corrected_df, TOMORROW, "2025-03-06")
    assert sorted(collect_tuples(store.read(), "bucket_5m", "pay_attempts")) == [
        (utc_time(), 1),
        (utc_time(days=1), 3),
    ]
    assert files(tmp_path, TODAY) == files_before
    with pytest.raises(ValueError, match="after the last"):
        store.rebuild_days(corrected_df, TOMORROW, TODAY)


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = create_scratch_folder(spark)
    second = create_scratch_folder(spark)
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_materialize_writes_checkpoint_files_instead_of_caching(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(5))
    assert set(checkpoint_dir.glob("*/rdd-*")) - checkpoints_before
    assert not materialized_df.is_cached and materialized_df.count() == 5


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_never_falls_back_to_local_dir_on_cluster(master):
    fake_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)

    def resolve_scratch_root(warehouse_dir):
        conf = {"spark.sql.warehouse.dir": warehouse_dir}
        return get_scratch_root(SimpleNamespace(conf=conf, sparkContext=fake_context))

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        resolve_scratch_root("file:/warehouse")
    assert resolve_scratch_root("hdfs://warehouse").startswith("hdfs://warehouse/")
