"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest

from tollbell.plans.catalog import get_jobs
from tollbell.session import scoped_settings


@pytest.fixture
def plan_of(spark, messy_dir, capsys):
    def explain(name):
        # Spark would auto-broadcast inputs this small; only explicit broadcasts should appear.
        with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            get_jobs()[name](spark, messy_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "name",
    [
        "error_code_counts",
        "failure_samples",
        "segment_trend",
        "slice_by_region",
        "root_causes",
    ],
)
def test_time_window_filter_is_pushed_down(plan_of, name):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(event_ts.*LessThan\(event_ts",
        plan_of(name),
    )


def test_release_gap_filter_is_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: .*Or\(LessThan\(event_ts", plan_of("release_impact")
    )


def test_anomaly_scoring_scans_three_columns_once_and_aggregates_before_shuffle(
    plan_of,
):
    plan = plan_of("anomaly_scores")
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "event_ts:timestamp,amount:double,payment_status:string"
    ]
    operators = parse_plan_operators(plan)
    assert (
        operators.count("Exchange") == 2
        and operators[operators.index("Exchange") - 1] == "HashAggregate"
    )


def test_failure_samples_use_top_k_instead_of_global_sort(plan_of):
    operators = parse_plan_operators(plan_of("failure_samples"))
    assert "TakeOrderedAndProject" in operators and "Exchange" not in operators


def test_root_causes_use_only_broadcast_hash_joins(plan_of):
    joins = {
        operator
        for operator in parse_plan_operators(plan_of("root_causes"))
        if "Join" in operator
    }
    assert joins == {"BroadcastHashJoin"}


@pytest.mark.parametrize(
    "name",
    [
        "affected_users",
        "device_version_failures",
        "event_volume_scores",
        "failure_log_match",
        "incident_evidence",
        "loss_summary",
        "purchase_funnel",
        "release_impact",
        "silent_buckets",
        "stratified_failure_sample",
        "threshold_backtest",
    ],
)
def test_plan_has_no_cartesian_joins_nested_loops_or_python_udfs(plan_of, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas",
        " ".join(parse_plan_operators(plan_of(name))),
    )
