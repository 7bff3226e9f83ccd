"""Tests for KPI buckets, totals and the cube, using hand-computed expected values."""

import pytest

from tests.support import (
    assert_same_rows,
    utc_time,
    make_failed_payment,
    make_df,
    make_payment,
    collect_dicts,
    collect_tuples,
)
from tollbell.operators import kpi
from tollbell.operators.cube import build_kpi_cube
from tollbell.schemas import PAYMENTS


def test_revenue_is_gross_and_success_requires_exact_status_match(spark):
    attempts = [make_payment(), make_failed_payment(amount=90.0)]
    attempts += [
        make_payment(amount=None, payment_status=status) for status in ("SUCCESS", None)
    ]
    kpi_buckets = kpi.compute_kpi_buckets(make_df(spark, PAYMENTS, attempts))
    assert collect_tuples(
        kpi_buckets, "revenue", "pay_attempts", "pay_success_rate", "dau_5m"
    ) == [(100, 4, 0.25, 1)]


def test_success_rate_is_rounded_in_buckets_but_not_in_totals(spark):
    kpi_buckets = kpi.compute_kpi_buckets(
        make_df(spark, PAYMENTS, [make_payment()] * 57 + [make_failed_payment()] * 743)
    )
    assert collect_tuples(kpi_buckets, "pay_success_rate") == [(0.0713,)]
    assert collect_tuples(kpi.compute_kpi_totals(kpi_buckets), "pay_success_rate") == [
        (0.07125,)
    ]


def test_totals_weight_rate_by_attempts_and_count_payers_per_segment(spark):
    attempts = [make_payment(provider="A")] * 8 + [
        make_failed_payment(provider="B"),
        make_failed_payment(provider=None),
    ]
    (row,) = collect_dicts(
        kpi.compute_kpi_trend(
            kpi.compute_kpi_buckets(make_df(spark, PAYMENTS, attempts))
        )
    )
    assert row["pay_success_rate_pct"] == pytest.approx(80)
    assert row["dau_5m"] == 3


def test_trend_omits_empty_buckets_and_is_sorted_by_time(spark):
    attempts = [
        make_payment(utc_time(minutes=minutes), amount=None) for minutes in (20, 0, 10)
    ]
    trend = kpi.compute_kpi_trend(
        kpi.compute_kpi_buckets(make_df(spark, PAYMENTS, attempts))
    )
    assert collect_tuples(trend, "time_bucket", "revenue") == [
        (utc_time(minutes=m), None) for m in (0, 10, 20)
    ]


def test_bucket_width_and_dimensions_are_configurable(spark):
    attempts = [
        make_payment(utc_time(minutes=minutes), provider=str(minutes))
        for minutes in (0, 14, 15)
    ]
    kpi_buckets = kpi.compute_kpi_buckets(
        make_df(spark, PAYMENTS, attempts), ["region"], width=900
    )
    assert_same_rows(
        collect_tuples(kpi_buckets, "bucket_5m", "pay_attempts"),
        [(utc_time(), 2), (utc_time(minutes=15), 1)],
    )


def test_window_kpi_includes_full_buckets_starting_in_window(spark):
    payments = make_df(
        spark,
        PAYMENTS,
        [make_payment(utc_time(minutes=minutes)) for minutes in range(20)],
    )
    kpi_buckets = kpi.compute_window_kpi(
        payments, utc_time(minutes=2), utc_time(minutes=11)
    )
    expected = [(utc_time(minutes=5), 5), (utc_time(minutes=10), 5)]
    assert_same_rows(collect_tuples(kpi_buckets, "bucket_5m", "pay_attempts"), expected)


def test_cube_counts_distinct_payers_at_every_rollup_level(spark):
    segments_by_user = {
        "one": ["EP"],
        "line": ["EP", "EQ"],
        "corner": ["EP", "EQ", "WQ"],
    }
    attempts = [
        make_payment(user_id=user, region=region, provider=provider)
        for user, segments in segments_by_user.items()
        for region, provider in segments
    ]
    cube = build_kpi_cube(make_df(spark, PAYMENTS, attempts), ["region", "provider"])
    assert_same_rows(
        collect_tuples(cube, "rolled_up", "region", "provider", "payers"),
        [
            (0, "E", "P", 3),
            (0, "E", "Q", 2),
            (0, "W", "Q", 1),
            (1, "E", None, 3),
            (1, "W", None, 1),
            (2, None, "P", 3),
            (2, None, "Q", 2),
            (3, None, None, 3),
        ],
    )
