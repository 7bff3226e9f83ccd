"""Tests for comparing review windows with historical baselines and for root cause analysis."""

import math
from collections import defaultdict
from itertools import combinations

import pytest

from tests.support import (
    assert_same_rows,
    utc_time,
    append_records,
    make_failed_payment,
    make_df,
    make_payment,
    collect_dicts,
    collect_tuples,
    window,
)
from tollbell.operators import aftermath, causes, comparison
from tollbell.plans import diagnosis
from tollbell.schemas import DIMENSIONS, PAYMENTS, PLAYBOOK, REVIEW_WINDOWS


@pytest.fixture
def hour(spark):
    return make_df(spark, REVIEW_WINDOWS, [window(1, utc_time(), utc_time(hours=1))])


@pytest.fixture
def outage(spark):
    """Build a week of payments with a 10% failure rate, then a new version with 6 of 8 failing."""
    baseline_payments = [
        row
        for day in range(-7, 1)
        for row in [make_payment(utc_time(days=day))] * 9
        + [make_failed_payment(utc_time(days=day))]
    ]
    release = {"app_version": "2.0", "region": "WEST", "error_code": "STALE"}
    release_failures = [make_failed_payment(**release)] * 5 + [
        make_failed_payment(**release, provider=None)
    ]
    return make_df(
        spark,
        PAYMENTS,
        baseline_payments + release_failures + [make_payment(**release)] * 2,
    )


def test_injected_root_causes_are_found_and_ranked(outage, hour):
    assert_same_rows(
        collect_tuples(causes.root_causes(outage, hour)),
        [
            (1, 1, "error_code", "STALE", 6.0, "silver_payments"),
            (1, 2, "region", "WEST/Phone/2.0", 5.2, "gold_kpi_5m"),
            (1, 3, "provider", "Pay/Phone/2.0", 4.3, "gold_kpi_5m"),
        ],
    )


def test_new_segment_falls_back_to_overall_baseline(outage, hour):
    comparison_df = comparison.compare_windows(outage, hour, ["app_version"]).drop(
        "window_id"
    )
    assert_same_rows(
        collect_tuples(comparison_df),
        [("1.0", 10, 0.9, 70, 0.9, 0.0), ("2.0", 8, 0.25, 0, 0.9, 5.2)],
    )


def test_no_root_causes_without_history(spark, hour):
    payments_df = make_df(spark, PAYMENTS, [make_failed_payment()])
    assert collect_tuples(causes.root_causes(payments_df, hour)) == []
    assert collect_tuples(comparison.find_error_code_spikes(payments_df, hour)) == [
        (1, "REFUSED", 1, None, None)
    ]


def test_latest_playbook_rule_is_used_even_with_null_fields(spark, outage, hour):
    rules = [
        (1, "region", "Old", "Old"),
        (2, "region", "New", None),
        (3, "Provider", "No", "No"),
    ]
    playbook_df = spark.createDataFrame(rules, PLAYBOOK.schema)
    actions_df = causes.with_recommended_actions(
        causes.root_causes(outage, hour), playbook_df
    )
    assert_same_rows(
        collect_tuples(actions_df, "family", "mitigation", "follow_up"),
        [("region", "New", None), ("provider", None, None), ("error_code", None, None)],
    )


def test_revenue_drop_counts_only_successful_payments(spark, hour):
    history = [
        make_payment(utc_time(days=-1), amount=30.0),
        make_payment(utc_time(days=-3), amount=50.0),
    ]
    payments_df = make_df(
        spark,
        PAYMENTS,
        [*history, make_payment(amount=10.0), make_failed_payment(amount=90.0)],
    )
    assert collect_tuples(comparison.compute_revenue_drop(payments_df, hour)) == [
        (1, 10.0, 2, 40.0, 75.0)
    ]


def test_drop_pct_is_null_when_baseline_revenue_nets_to_zero(spark, hour):
    history = [
        make_payment(utc_time(days=-1), amount=amount) for amount in (0.1, 0.2, -0.3)
    ]
    drops_df = comparison.compute_revenue_drop(make_df(spark, PAYMENTS, history), hour)
    assert collect_tuples(drops_df, "drop_pct") == [(None,)]


def test_revenue_decomposition_isolates_each_driver(spark, hour):
    payments_by_driver = {
        "traffic": [make_payment()],
        "success": [make_payment(), make_failed_payment()],
        "ticket": [make_payment(amount=5.0)] * 2,
    }
    attempts = [
        row | {"region": driver}
        for driver, rows in payments_by_driver.items()
        for row in rows
    ]
    attempts += [
        make_payment(utc_time(days=-day), region=driver)
        for driver in payments_by_driver
        for day in range(1, 8)
    ] * 2
    effects_df = comparison.decompose_revenue_change(
        make_df(spark, PAYMENTS, attempts), hour
    )
    assert_same_rows(
        collect_tuples(effects_df.drop("window_id")),
        [
            ("traffic", -10.0, -10.0, 0.0, 0.0),
            ("success", -10.0, 0.0, -10.0, 0.0),
            ("ticket", -10.0, 0.0, 0.0, -10.0),
        ],
    )


def test_failover_prefers_well_sampled_provider_over_small_perfect_sample(spark, hour):
    standby_payments = [make_payment(provider="Proven")] * 95 + [
        make_failed_payment(provider="Proven")
    ] * 5
    payments_df = make_df(
        spark,
        PAYMENTS,
        [make_failed_payment()] * 10
        + standby_payments
        + [make_payment(provider="Lucky")] * 2,
    )
    (failover,) = collect_dicts(
        aftermath.find_failover_opportunities(payments_df, hour)
    )
    assert (failover["provider"], failover["standby"]) == ("Pay", "Proven")
    assert (failover["standby_rate"], failover["saved_payments"]) == pytest.approx(
        (0.95, 9.5)
    )


def test_no_failover_for_small_sample_or_same_normalized_provider(spark, hour):
    standby_payments = [make_payment(provider="Proven")] * 95 + [
        make_failed_payment(provider="Proven")
    ] * 5
    payments_df = make_df(
        spark, PAYMENTS, [make_failed_payment(), make_payment()] + standby_payments
    )
    assert (
        collect_tuples(aftermath.find_failover_opportunities(payments_df, hour)) == []
    )
    payments_df = make_df(
        spark,
        PAYMENTS,
        [make_failed_payment(provider="PROVEN ")] * 10 + standby_payments,
    )
    assert (
        collect_tuples(aftermath.find_failover_opportunities(payments_df, hour)) == []
    )


def test_purchase_under_shared_user_id_is_not_counted_as_recovered(spark, hour):
    failures = [
        make_failed_payment(),
        make_failed_payment(user_id="bo", amount=3.0),
        make_failed_payment(user_id="guest", amount=7.0),
    ]
    later_successes = [
        make_payment(utc_time(minutes=1)),
        make_payment(utc_time(minutes=1), user_id="guest", amount=7.0),
    ]
    incident_df = hour.withColumnRenamed("window_id", "estimated_impact")
    costs_df = aftermath.compute_incident_costs(
        incident_df, make_df(spark, PAYMENTS, failures + later_successes)
    )
    assert collect_tuples(
        costs_df, "recovered_amount", "lost_amount", "shared_id_amount"
    ) == [(10, 3, 7)]


def reference_disjoint_causes(remaining_rows, failure_rate):
    grouping_sets = [
        dims for size in (1, 2, 3, 4) for dims in combinations(DIMENSIONS, size)
    ]
    for step in (1, 2, 3):
        statuses_by_segment = defaultdict(list)
        for row in remaining_rows:
            for dims in grouping_sets:
                statuses_by_segment[tuple((dim, row[dim]) for dim in dims)].append(
                    row["payment_status"]
                )
        candidates = []
        for segment, statuses in statuses_by_segment.items():
            n = len(statuses)
            failures = len(statuses) - statuses.count("success")
            score = (failures - failure_rate * n) / math.sqrt(n)
            if round(score, 6) > 0 and all(value is not None for _, value in segment):
                label = ",".join(f"{dim}={value}" for dim, value in segment)
                result = (step, label, n, failures, failures - failure_rate * n, score)
                candidates.append(
                    (-round(score, 6), len(segment), label, segment, result)
                )
        if not candidates:
            return
        *_, segment, result = min(candidates)
        yield result
        remaining_rows = [
            row
            for row in remaining_rows
            if any(row[dim] != value for dim, value in segment)
        ]


def test_disjoint_causes_match_exhaustive_search(spark, messy, messy_dir):
    payments = messy[PAYMENTS]
    failure_rate = sum(row["payment_status"] != "success" for row in payments) / len(
        payments
    )
    expected = []
    for review_window in messy[REVIEW_WINDOWS]:
        window_rows = [
            r
            for r in payments
            if review_window["window_start"]
            <= r["event_ts"]
            < review_window["window_end"]
        ]
        expected += [
            (review_window["window_id"], *cause)
            for cause in reference_disjoint_causes(window_rows, failure_rate)
        ]
    assert {row[1] for row in expected} == {1, 2, 3}
    assert_same_rows(
        collect_tuples(diagnosis.disjoint_causes(spark, messy_dir)), expected
    )


def test_affected_player_export_overwrites_previous_export(spark, tmp_path):
    attempts = [make_failed_payment(), make_payment(), make_payment(utc_time(days=30))]
    for window_id in (1, 2):
        data_dir = tmp_path / f"input{window_id}"
        append_records(data_dir, PAYMENTS, attempts)
        append_records(
            data_dir, REVIEW_WINDOWS, [window(window_id, utc_time(), utc_time(hours=1))]
        )
        (player,) = collect_dicts(
            diagnosis.affected_player_list(spark, data_dir, out_dir=tmp_path)
        )
        assert (player["window_id"], player["next_success_ts"]) == (
            window_id,
            utc_time(days=30),
        )
    assert [path.name for path in tmp_path.glob("affected_players/window_id=*")] == [
        "window_id=2"
    ]
