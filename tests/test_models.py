"""Tests for learned baselines and explanations against naive models and brute-force results."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    utc_time,
    append_records,
    make_df,
    make_payment,
    collect_dicts,
    collect_tuples,
    run_sql,
)
from tollbell.models.failure_risk import FailureRiskModel
from tollbell.models.forecast import forecast_revenue
from tollbell.models.joint_anomalies import detect_joint_kpi_anomalies
from tollbell.models.message_clusters import cluster_failure_messages
from tollbell.models.rules import learn_failure_rules
from tollbell.plans import learning
from tollbell.plans.defaults import TRAINED_UNTIL
from tollbell.schemas import GATEWAY_LOGS, PAYMENTS
from tollbell.sources.inputs import read_input

CUTOFF = utc_time(TRAINED_UNTIL)


def log_loss(groups, predict_proba):
    return -sum(
        g["failures"] * math.log(predict_proba(g))
        + (g["attempts"] - g["failures"]) * math.log(1 - predict_proba(g))
        for g in groups
    )


def test_risk_model_outperforms_provider_failure_rate_baseline(spark, sample_dir):
    groups = collect_dicts(learning.failure_risk_model(spark, sample_dir))
    train_groups = [group for group in groups if not group["held_out"]]
    attempts, failures = Counter(), Counter()
    for group in train_groups:
        attempts[group["provider"]] += group["attempts"]
        failures[group["provider"]] += group["failures"]

    def predict_baseline(group):
        if group["provider"] in attempts:
            return (failures[group["provider"]] + 1) / (attempts[group["provider"]] + 2)
        return (failures.total() + 1) / (attempts.total() + 2)

    def loss_ratio(split):
        return log_loss(split, lambda group: group["p_fail"]) / log_loss(
            split, predict_baseline
        )

    assert (
        sum(g["attempts"] for g in groups)
        == run_sql("FROM payments", sample_dir).num_rows
    )
    assert loss_ratio(train_groups) < 1
    assert loss_ratio([group for group in groups if group["held_out"]]) < 1.01


@pytest.mark.parametrize("statuses", [["success"] * 2, [None] * 2, ["success", "fail"]])
def test_risk_model_falls_back_to_smoothed_failure_rate_without_signal(
    spark, tmp_path, statuses
):
    train_ts = utc_time(TRAINED_UNTIL, days=-1)
    attempts = [
        make_payment(train_ts, amount=9.0 + n, payment_status=s)
        for n, s in enumerate(statuses)
    ]
    risks = learning.failure_risk_model(
        spark, append_records(tmp_path, PAYMENTS, attempts)
    )
    assert_same_rows(
        collect_tuples(risks, "p_fail"), [((3 - statuses.count("success")) / 4,)] * 2
    )


def test_risk_model_distinguishes_frequent_versions_at_high_cardinality(spark):
    counts = [("bad", 100_000, 50_000), ("good", 100_000, 1_000)]
    counts += [(f"rare {n}", 4, 1) for n in range(6_000)]
    groups = spark.createDataFrame(
        counts, ["app_version", "attempts", "failures"]
    ).withColumns(
        dict.fromkeys(["provider", "platform", "region"], F.lit("any"))
        | {"amount": F.lit(1.0)}
    )
    risks = dict(
        collect_tuples(
            FailureRiskModel.fit(groups).predict(groups), "app_version", "p_fail"
        )
    )
    predicted = [risks[version] for version in ("bad", "good", "rare 7")]
    assert predicted == pytest.approx([0.5, 0.01, 0.25], abs=0.01)


def test_forecast_uses_full_history_and_ignores_outlier_date(spark):
    def make_daily_payments(days_ago, **fields):
        return [
            make_payment(utc_time(TRAINED_UNTIL, days=-day), **fields)
            for day in days_ago
        ]

    history = make_daily_payments(range(85, 400), region="OLD") + make_daily_payments(
        [*range(1, 400), 20_000], amount=1e4
    )
    forecast_rows = collect_tuples(
        forecast_revenue(make_df(spark, PAYMENTS, history), CUTOFF),
        "region",
        "forecast",
    )
    assert sum(
        amount for region, amount in forecast_rows if region == "OLD"
    ) == pytest.approx(70, rel=0.01)


def test_holdout_payments_do_not_leak_into_training(spark, messy, messy_dir, tmp_path):
    relabeled = [
        r | {"payment_status": "fail"} if r["event_ts"] >= CUTOFF else r
        for r in messy[PAYMENTS]
    ]
    data_dirs = messy_dir, append_records(tmp_path, PAYMENTS, relabeled)
    risks = [
        collect_tuples(learning.failure_risk_model(spark, data_dir).drop("failures"))
        for data_dir in data_dirs
    ]
    assert_same_rows(*risks)
    assert all(0 < row[-1] < 1 for row in risks[0])
    assert_same_rows(
        *[
            collect_tuples(learning.revenue_forecast(spark, d).drop("actual"))
            for d in data_dirs
        ]
    )


def test_forecast_learns_weekly_seasonality_and_ignores_one_off_spike(spark):
    def seasonal_amount(hour):
        return (100.0 + hour % 24) * (1.5 if hour // 24 % 7 == 2 else 1) + 400 * (
            hour % 168 == 100
        )

    history = [
        make_payment(utc_time(TRAINED_UNTIL, hours=hour), amount=seasonal_amount(hour))
        for hour in range(-504, 168)
    ]
    spike = make_payment(utc_time(TRAINED_UNTIL, hours=-200), amount=1e9)
    forecast_rows = collect_tuples(
        forecast_revenue(make_df(spark, PAYMENTS, [*history, spike]), CUTOFF),
        "actual",
        "forecast",
    )
    assert [forecast for _, forecast in forecast_rows] == pytest.approx(
        [actual for actual, _ in forecast_rows], rel=0.05
    )


def squared_error(groups):
    totals = [
        (sum(s["attempts"] for s in segments), sum(s["failures"] for s in segments))
        for segments in groups
    ]
    return sum(
        failures - failures**2 / attempts for attempts, failures in totals if attempts
    )


def test_rule_is_a_sql_predicate_matching_only_its_own_segments(spark):
    special_char_provider = "O'Pay\\"
    segments = spark.createDataFrame(
        [
            (
                1,
                region,
                provider,
                100,
                90 if (region, provider) == (None, special_char_provider) else 2,
            )
            for region in (None, "NULL", "EAST")
            for provider in (special_char_provider, "Pay", None)
        ],
        "window_id long, region string, provider string, attempts long, failures long",
    )
    rules_df = learn_failure_rules(segments, ["region", "provider"])
    segment_counts = Counter(collect_tuples(rules_df, "rule", "rule_failure_rate"))
    assert sorted((rate, n) for (_, rate), n in segment_counts.items()) == [
        (0.02, 2),
        (0.02, 6),
        (0.9, 1),
    ]
    for (rule, _), n in segment_counts.items():
        assert collect_tuples(rules_df.where(F.expr(rule)), "rule") == [(rule,)] * n


def test_anomaly_distance_is_null_for_zero_variance_feature(spark):
    attempts = [
        make_payment(utc_time(TRAINED_UNTIL, days=-day))
        for day in range(6)
        for _ in range(day + 1)
    ]
    scored = detect_joint_kpi_anomalies(make_df(spark, PAYMENTS, attempts), CUTOFF)
    assert collect_tuples(scored) == [(CUTOFF, None, False)]


def test_messages_cluster_by_error_code_and_text_similarity(spark):
    # Synthetic log lines.
    lines = [
        *[("wallet 1 is short of funds", "LOW")] * 3,
        ("  WALLET 77 IS SHORT OF FUNDS\n\tat step 1", None),
        ("残高 5 が足りません", "low "),
        ("wallet 2 is short of coins", None),
        ("purse 3 is short of funds", "CAP"),
        ("adapter gave state 4", "GW_1"),
        ("reply 5 has no result", "GW_2"),
        ("reply 6 has no result", "GW_3"),
        ("disk 1 is nearly full now", None),
        ("disk 2 is nearly full", None),
        (None, "LOW"),
    ]
    logs = [
        {"log_id": log_id, "log_ts": utc_time(), "message": message, "error_code": code}
        for log_id, (message, code) in enumerate(lines)
    ]
    clusters = cluster_failure_messages(make_df(spark, GATEWAY_LOGS, logs))
    assert Counter(
        collect_tuples(clusters, "cluster_id", "label", "own_code", "cluster_entries")
    ) == {
        (0, "wallet # is short of funds", "LOW", 6): 4,
        (6, "purse # is short of funds", "CAP", 1): 1,
        (7, "reply # has no result", None, 3): 2,
        (10, "disk # is nearly full now", None, 2): 2,
        (12, "", "LOW", 1): 1,
    }


def test_clusters_are_recovered_without_error_codes(spark, data_root):
    logs = read_input(spark, str(data_root / "sf0.1"), GATEWAY_LOGS)

    def get_same_cluster_pairs(logs_df):
        assignments = collect_tuples(
            cluster_failure_messages(logs_df), "cluster_id", "wording"
        )
        assignments = [
            (cluster, pattern)
            for cluster, pattern in assignments
            if "\n" not in pattern
        ]
        return {
            (a, b)
            for left, a in assignments
            for right, b in assignments
            if left == right and a < b
        }

    with_codes = get_same_cluster_pairs(logs)
    without_codes = get_same_cluster_pairs(
        logs.withColumn("error_code", F.lit(None).cast("string"))
    )
    assert (
        without_codes <= with_codes and len(without_codes) >= 0.9 * len(with_codes) > 0
    )


def test_messages_with_same_first_line_are_split_by_remaining_text(spark):
    # Synthetic log lines.
    lines = ["Crash 1\ncaused by a full disk", "Crash 2\nthe certificate has expired"]
    logs = [
        {"log_id": n, "log_ts": utc_time(), "message": line}
        for n, line in enumerate(lines)
    ]
    clusters = cluster_failure_messages(make_df(spark, GATEWAY_LOGS, logs))
    assert sorted(collect_tuples(clusters, "cluster_id")) == [(0,), (1,)]
