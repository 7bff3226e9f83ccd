"""Tests for scoped Spark settings and concurrent actions."""

import pytest

from tollbell.session import scoped_settings, run_concurrently


def test_scoped_settings_are_restored_after_exception(spark):
    original_conf = spark.conf.getAll
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    with pytest.raises(InterruptedError), scoped_settings(spark, overrides):
        assert spark.conf.getAll == original_conf | overrides
        raise InterruptedError
    assert spark.conf.getAll == original_conf


def test_run_concurrently_returns_results_in_input_order(spark):
    assert run_concurrently(
        spark, lambda n: spark.range(n).count(), [(10**6,), (1,)]
    ) == [10**6, 1]


def test_run_concurrently_waits_for_remaining_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda n: results.append(spark.range(6 // n).count()), [(0,), (2,)]
        )
    assert results == [3]
