"""Tests for drill-down breakdowns of a single time window."""

from datetime import datetime, timedelta, timezone

import pytest

from tests.support import (
    utc_time,
    make_event,
    make_failed_payment,
    make_df,
    make_payment,
    collect_tuples,
)
from tollbell.operators import devices, drilldown
from tollbell.operators.kpi import compute_kpi_buckets
from tollbell.plans import drilldown as jobs
from tollbell.schemas import GAME_EVENTS, PAYMENTS

HOUR_WINDOW = utc_time(), utc_time(hours=1)


def test_recent_window_is_peak_hour_of_previous_day():
    assert drilldown.get_recent_peak_window("2024-03-01") == (
        utc_time("2024-02-29 10:00"),
        utc_time("2024-02-29 11:00"),
    )


def test_recent_window_defaults_to_yesterday():
    date_before_call = datetime.now(timezone.utc).date()
    start, _ = drilldown.get_recent_peak_window()
    assert (
        date_before_call
        <= start.date() + timedelta(days=1)
        <= datetime.now(timezone.utc).date()
    )


def test_slices_sort_by_ascending_success_rate_and_exclude_window_end(spark):
    attempts = [
        make_payment(region="A"),
        make_failed_payment(region=None),
        make_payment(region="B"),
        make_failed_payment(region="B"),
    ]
    kpi_df = compute_kpi_buckets(
        make_df(
            spark,
            PAYMENTS,
            [*attempts, make_failed_payment(utc_time(hours=1), region="C")],
        )
    )
    assert collect_tuples(
        drilldown.compute_slice_rates(kpi_df, ["region"], *HOUR_WINDOW)
    ) == [
        (None, 1, 0, 0.0),
        ("B", 2, 1, 0.5),
        ("A", 1, 1, 1.0),
    ]


def test_null_error_codes_are_grouped_separately_from_literal_success_code(spark):
    attempts = [
        make_failed_payment(error_code=None),
        make_payment(payment_status="pending"),
        make_payment(error_code="SUCCESS"),
    ]
    payments_df = make_df(spark, PAYMENTS, attempts)
    assert collect_tuples(drilldown.error_code_counts(payments_df, *HOUR_WINDOW)) == [
        ("SUCCESS", 2),
        ("SUCCESS", 1),
    ]
    assert collect_tuples(
        drilldown.failure_samples(payments_df, *HOUR_WINDOW), "payment_status"
    ) == [("fail",)]


@pytest.mark.parametrize("partitions", [1, 7])
def test_failure_samples_break_ties_independently_of_partitioning(spark, partitions):
    tied_df = make_df(
        spark,
        PAYMENTS,
        [make_failed_payment(user_id=f"{i:02}") for i in reversed(range(25))],
    )
    sample_df = drilldown.failure_samples(tied_df.repartition(partitions), *HOUR_WINDOW)
    assert collect_tuples(sample_df, "user_id") == [(f"{i:02}",) for i in range(20)]


def test_device_join_uses_latest_known_model_without_fan_out(spark):
    payments_df = make_df(
        spark,
        PAYMENTS,
        [
            make_failed_payment(),
            make_payment(utc_time(minutes=30)),
            make_payment(user_id="bo"),
        ],
    )
    device_history = [
        (utc_time(days=-90), "Old"),
        (utc_time(minutes=20), "New"),
        (utc_time(minutes=20), "Abc"),
    ]
    device_history += [(utc_time(minutes=25), None), (utc_time(hours=1), "Later")]
    events_df = make_df(
        spark,
        GAME_EVENTS,
        [make_event(ts, device_model=model) for ts, model in device_history * 2],
    )
    window_rates_df = devices.slice_by_device(payments_df, events_df, *HOUR_WINDOW)
    assert collect_tuples(window_rates_df) == [("New", 2, 1, 0.5), (None, 1, 1, 1.0)]
    as_of_rates_df = devices.device_version_failures(payments_df, events_df)
    assert dict(collect_tuples(as_of_rates_df, "device_model", "pay_success_rate")) == {
        "Old": 0,
        "New": 1,
        None: 1,
    }


def test_drill_down_rejects_invalid_time_bound_before_writing(
    spark, messy_dir, tmp_path
):
    with pytest.raises(ValueError, match="not a time"):
        jobs.drill_down(spark, messy_dir, end="after lunch", out_dir=tmp_path)
    assert not list(tmp_path.iterdir())
