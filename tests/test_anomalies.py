"""Tests for anomaly scores, flags and incidents, using hand-computed expected values."""

import random
import statistics

import pytest

from tests.support import assert_same_rows, utc_time, collect_dicts, collect_tuples
from tollbell.operators import aftermath, anomalies, incidents

NORMAL, BAD = (100.0, 4, 4), (40.0, 4, 2)


def make_kpi_df(spark, series):
    """Build a KPI DataFrame from daily (revenue, attempts, successes) lists keyed by first bucket."""
    rows = [
        (utc_time(str(start), days=day), *totals, 1)
        for start, daily_totals in series.items()
        for day, totals in enumerate(daily_totals)
        if totals is not None
    ]
    schema = "bucket_5m timestamp, revenue double, pay_attempts long, pay_success long, dau_5m long"
    return spark.createDataFrame(rows, schema)


def get_latest_scores(scores_df):
    rows = collect_dicts(scores_df)
    latest_bucket = max(row["bucket_5m"] for row in rows)
    return {row["metric"]: row for row in rows if row["bucket_5m"] == latest_bucket}


def test_drop_on_twelfth_day_is_flagged_for_both_metrics(spark):
    kpi_df = make_kpi_df(spark, {utc_time(): [NORMAL] * 11 + [BAD]})
    scores_df = anomalies.anomaly_scores(kpi_df)
    assert_same_rows(
        collect_tuples(incidents.get_flagged_buckets(scores_df)),
        [
            (
                utc_time(days=11),
                "pay_success_rate",
                0.5,
                0.958333,
                -3.175426,
                91.666667,
            ),
            (utc_time(days=11), "revenue", 40.0, 95.0, -3.175426, 55.0),
        ],
    )
    expected_summary = [(utc_time(days=11), utc_time(days=11), 146.666667, 1)]
    assert_same_rows(
        collect_tuples(incidents.loss_summary(scores_df, kpi_df)), expected_summary
    )
    expected_incidents = [
        (utc_time(days=11), utc_time(days=11, minutes=5), 1, -3.175426, 91.666667)
    ]
    assert_same_rows(
        collect_tuples(incidents.incident_windows(scores_df)), expected_incidents
    )


@pytest.mark.parametrize(
    "normal_days, z", [(2, -1.154701), (9, -2.846050), (10, -3.015113)]
)
def test_in_sample_baseline_needs_eleven_days_to_flag_anomaly(spark, normal_days, z):
    scores_df = anomalies.anomaly_scores(
        make_kpi_df(spark, {utc_time(): [NORMAL] * normal_days + [BAD]})
    )
    revenue = get_latest_scores(scores_df)["revenue"]
    assert (revenue["z_score"], revenue["is_anomaly"]) == (
        pytest.approx(z),
        normal_days == 10,
    )


def test_upward_spike_is_not_flagged(spark):
    scores_df = anomalies.anomaly_scores(
        make_kpi_df(spark, {utc_time(): [NORMAL] * 11 + [(1000.0, 4, 4)]})
    )
    revenue = get_latest_scores(scores_df)["revenue"]
    assert (revenue["z_score"], revenue["is_anomaly"]) == (
        pytest.approx(3.175426),
        False,
    )


def test_single_bucket_scores_zero_and_null_revenue_is_not_scored(spark):
    kpi_df = make_kpi_df(spark, {utc_time(): [(None, 4, 2)]})
    scores_df = anomalies.anomaly_scores(kpi_df)
    assert_same_rows(
        collect_tuples(scores_df.drop("bucket_5m")),
        [
            ("pay_success_rate", 0.5, 0.5, 0.0, 0.0, False, 0.0),
            ("revenue", None, None, 0.0, *[None] * 3),
        ],
    )
    assert collect_tuples(incidents.loss_summary(scores_df, kpi_df)) == [(None,) * 4]


def test_precomputed_baseline_gives_same_scores(spark):
    kpi_df = make_kpi_df(
        spark, {utc_time(): [NORMAL, (None, 3, 1), BAD], utc_time(minutes=5): [BAD]}
    )
    joined_df = anomalies.join_baseline(
        anomalies.aggregate_metrics(kpi_df), anomalies.compute_seasonal_baseline(kpi_df)
    )
    assert_same_rows(
        collect_tuples(anomalies.score_against_baseline(joined_df)),
        collect_tuples(anomalies.anomaly_scores(kpi_df)),
    )


def test_incidents_span_midnight_and_split_at_gaps(spark):
    starts = [utc_time("2025-03-04 23:55", minutes=minutes) for minutes in (0, 5, 15)]
    kpi_df = make_kpi_df(spark, {start: [NORMAL] * 11 + [BAD] for start in starts})
    incidents_df = incidents.incident_windows(anomalies.anomaly_scores(kpi_df))
    assert_same_rows(
        collect_tuples(incidents_df, "window_start", "window_end", "n_buckets"),
        [
            (utc_time("2025-03-15 23:55"), utc_time("2025-03-16 00:05"), 2),
            (utc_time("2025-03-16 00:10"), utc_time("2025-03-16 00:15"), 1),
        ],
    )


def test_time_filter_does_not_truncate_incidents(spark):
    kpi_df = make_kpi_df(
        spark,
        {utc_time(minutes=minutes): [NORMAL] * 11 + [BAD] for minutes in (0, 5, 10)},
    )
    incidents_df = incidents.incident_windows(anomalies.anomaly_scores(kpi_df))
    ongoing_df = incidents_df.filter(
        incidents_df["window_end"] > utc_time(days=11, minutes=10)
    )
    assert collect_tuples(ongoing_df, "window_start", "n_buckets") == [
        (utc_time(days=11), 3)
    ]


def test_recovery_requires_three_consecutive_healthy_buckets(spark):
    z_scores = [-4.0, -2.0, 0.0, 0.0, None, 0.0, -1.0, 2.0, -5.0, 0.0]
    scores_df = spark.createDataFrame(
        [
            (utc_time(minutes=5 * i), z, z < -3, 1.0)
            for i, z in enumerate(z_scores)
            if z is not None
        ],
        ["bucket_5m", "z_score", "is_anomaly", "impact_estimated"],
    )
    recovery_df = aftermath.compute_incident_recovery(
        incidents.incident_windows(scores_df), scores_df
    )
    assert sorted(
        collect_tuples(recovery_df, "window_start", "minutes_to_recover")
    ) == [
        (utc_time(), 25),
        (utc_time(minutes=40), None),
    ]


def test_trailing_window_uses_calendar_days_not_rows(spark):
    kpi_df = make_kpi_df(
        spark, {utc_time(): [NORMAL] * 5 + [None] + [NORMAL] * 3 + [BAD]}
    )
    revenue = get_latest_scores(anomalies.compute_trailing_scores(kpi_df))["revenue"]
    assert (revenue["n_history"], revenue["z_score"], revenue["is_anomaly"]) == (
        6,
        None,
        False,
    )
    assert get_latest_scores(anomalies.compute_trailing_scores(kpi_df, min_history=6))[
        "revenue"
    ]["is_anomaly"]


def test_trailing_scores_have_no_lookahead(spark):
    daily_totals = [NORMAL, BAD] * 5
    initial_scores = collect_tuples(
        anomalies.compute_trailing_scores(
            make_kpi_df(spark, {utc_time(): daily_totals})
        )
    )
    extended_scores = collect_tuples(
        anomalies.compute_trailing_scores(
            make_kpi_df(spark, {utc_time(): daily_totals + [BAD] * 3})
        )
    )
    assert set(initial_scores) < set(extended_scores)


def test_trailing_median_is_robust_to_earlier_outage(spark):
    kpi_df = make_kpi_df(spark, {utc_time(): [BAD] + [NORMAL] * 7})
    assert (
        get_latest_scores(anomalies.compute_trailing_scores(kpi_df, "median"))[
            "revenue"
        ]["baseline"]
        == 100
    )


def test_min_std_and_min_attempts_suppress_false_positives(spark):
    kpi_df = make_kpi_df(spark, {utc_time(): [NORMAL] * 7 + [(99.0, 4, 4)]})
    assert get_latest_scores(anomalies.compute_trailing_scores(kpi_df))["revenue"][
        "is_anomaly"
    ]
    assert not get_latest_scores(
        anomalies.compute_trailing_scores(kpi_df, min_std=1.0)
    )["revenue"]["is_anomaly"]
    assert not get_latest_scores(
        anomalies.compute_trailing_scores(kpi_df, min_attempts=5)
    )["revenue"]["is_anomaly"]


def reference_sigma_clip(values, threshold):
    inliers, iterations = values, 0
    while True:
        mean, std = statistics.fmean(inliers), (
            statistics.stdev(inliers) if len(inliers) > 1 else 0.0
        )
        remaining = [
            value
            for value in inliers
            if (value - mean) / max(std, 1e-9) >= -threshold - 1e-9
        ]
        if len(remaining) == len(inliers):
            return mean, std, len(inliers), len(values) - len(inliers), iterations
        inliers, iterations = remaining, iterations + 1


@pytest.mark.parametrize("threshold", [1.0, 3.0])
def test_clipped_baseline_matches_iterative_sigma_clipping(spark, threshold):
    rng = random.Random(3)
    revenue_by_minute = {
        minute: [float(rng.randint(95, 99)) for _ in range(rng.choice([1, 40]))]
        + [-(10.0 ** rng.randint(0, 6)) for _ in range(minute // 5)]
        for minute in range(0, 60, 5)
    }
    kpi_df = make_kpi_df(
        spark,
        {
            utc_time(minutes=m): [(v, 1, 1) for v in values]
            for m, values in revenue_by_minute.items()
        },
    )
    clipped_df = anomalies.compute_clipped_baseline(kpi_df, threshold).filter(
        "metric = 'revenue'"
    )
    expected = [
        (minute, *reference_sigma_clip(values, threshold))
        for minute, values in revenue_by_minute.items()
    ]
    assert max(row[-1] for row in expected) >= 4
    assert_same_rows(collect_tuples(clipped_df.drop("metric", "h")), expected)
