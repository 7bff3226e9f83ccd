"""Tests for streaming tables with out-of-order batches, restarts and failures."""

import itertools
import random
import threading
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    utc_time,
    append_records,
    make_event,
    make_failed_payment,
    make_payment,
    collect_tuples,
)
from tollbell.operators.anomalies import compute_seasonal_baseline
from tollbell.operators.kpi import compute_bucket_sums
from tollbell.schemas import GAME_EVENTS, LANDING_RECORDS, PAYMENTS
from tollbell.session import scoped_settings
from tollbell.sources.inputs import read_input, stream_input
from tollbell.sources.scratch import materialize
from tollbell.streaming.checkouts import AttemptOutcomes, FailureBursts
from tollbell.streaming.closing import KpiBuckets
from tollbell.streaming.rankings import AlertCauses
from tollbell.streaming.rates import ProviderIncidents


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture(scope="module")
def arguments(spark, messy_dir):
    bucket_sums = compute_bucket_sums(
        read_input(spark, messy_dir, PAYMENTS), ["provider"]
    )
    return {
        None: [],
        "feed": ["game_events"],
        "baseline": [materialize(compute_seasonal_baseline(bucket_sums))],
        "provider baseline": [
            materialize(compute_seasonal_baseline(bucket_sums, ["provider"]))
        ],
    }


def ingest_and_collect(table, records_by_input):
    """Append records to each input, run the streaming table and return its sorted rows."""
    input_dir = Path(table.folder, "input")
    for spec, records in records_by_input.items():
        append_records(input_dir, spec, records)
    return sorted(
        collect_tuples(
            table.run(
                *(
                    stream_input(table.spark, input_dir, spec)
                    for spec in records_by_input
                )
            )
        )
    )


def feed(table, spec, *batches):
    """Lazily ingest each batch and yield the streaming table's rows after each one."""
    return (ingest_and_collect(table, {spec: batch}) for batch in batches)


def test_bucket_is_finalized_ten_minutes_after_it_ends(spark, tmp_path):
    just_before_cutoff = utc_time(minutes=15, microseconds=-1)
    late_payment = make_payment(ingest_ts=utc_time(minutes=15))
    payments = [
        make_payment(),
        late_payment,
        make_payment(just_before_cutoff),
        make_payment(utc_time(minutes=15)),
        make_payment(),
    ]
    snapshots = feed(
        KpiBuckets(spark, tmp_path), PAYMENTS, *[[row] for row in payments]
    )
    attempts = [[(row[0], row[6]) for row in snapshot] for snapshot in snapshots]
    assert attempts == [[], [], [], [(utc_time(), 1)], [(utc_time(), 2)]]


def test_future_dated_payment_does_not_make_on_time_payments_late(spark, tmp_path):
    batches = [make_payment(), make_payment(utc_time(days=400))], [
        make_payment(),
        make_payment(user_id="bo"),
    ]
    *_, ((*_, attempts, _, _, payers),) = feed(
        KpiBuckets(spark, tmp_path), PAYMENTS, *batches
    )
    assert (attempts, payers) == (3, 2)


def test_late_failure_merges_two_bursts_across_midnight(spark, tmp_path):
    times = [
        utc_time("2025-03-04 23:50", minutes=minutes)
        for minutes in (0, 5, 10, 15, 16, 17)
    ]
    null_amount_failure = make_failed_payment(times[2], amount=None)
    batches = (
        [make_failed_payment(time) for time in times if time != times[2]],
        [],
        [null_amount_failure],
    )
    assert list(feed(FailureBursts(spark, tmp_path), PAYMENTS, *batches)) == [
        [("ann", times[3], times[5], 3, 30.0)],
        [("ann", times[3], times[5], 3, 30.0)],
        [("ann", times[0], times[5], 6, 50.0)],
    ]


def test_attempt_is_rematched_to_earliest_payment_across_midnight(spark, tmp_path):
    def copy_for_both_users(records):
        return [
            record | {"user_id": user}
            for record in records
            for user in ("ann", "guest")
        ]

    attempt_ts = "2025-03-04 23:59:30"
    steps = [
        ([], [make_payment(utc_time(attempt_ts, seconds=61))], []),
        (
            [make_event(utc_time(attempt_ts), "purchase_attempt")],
            [],
            [("unanswered", None)],
        ),
        ([], [make_payment(utc_time(attempt_ts, seconds=60))], [("paid", 60)]),
        (
            [],
            [make_failed_payment(utc_time(attempt_ts, seconds=40))],
            [("not_paid", 40)],
        ),
    ]
    table = AttemptOutcomes(spark, tmp_path)
    for events, payments, expected in steps:
        outcomes = ingest_and_collect(
            table,
            {
                GAME_EVENTS: copy_for_both_users(events),
                PAYMENTS: copy_for_both_users(payments),
            },
        )
        assert [outcome[3:] for outcome in outcomes] == expected * 2


def make_constant_baseline(spark):
    slots = [("Pay", h, m, 0.9, 0.1) for h in range(24) for m in range(0, 60, 5)]
    return spark.createDataFrame(
        slots, "provider string, h int, m int, baseline_rate double, std_rate double"
    )


def test_alert_causes_are_retracted_when_success_rate_recovers(spark, tmp_path):
    table = AlertCauses(spark, tmp_path, make_constant_baseline(spark))
    snapshots = feed(table, PAYMENTS, [make_failed_payment()], [make_payment()] * 9)
    assert [len(snapshot) for snapshot in snapshots] == [2, 0]


def test_running_query_opens_merges_shrinks_and_retracts_incidents(spark, tmp_path):
    first, middle, last, end = (
        utc_time("2025-03-04 23:50", minutes=m) for m in (0, 5, 10, 15)
    )
    steps = [
        (
            [make_failed_payment(first), make_failed_payment(last)],
            [(first, middle), (last, end)],
        ),
        ([make_failed_payment(middle)], [(first, end)]),
        ([make_payment(last)] * 9, [(first, last)]),
        ([make_payment(first), make_payment(middle)] * 9, []),
    ]
    table = ProviderIncidents(spark, tmp_path / "out", make_constant_baseline(spark))
    stream = stream_input(spark, append_records(tmp_path, PAYMENTS, []), PAYMENTS)
    query = table.start(stream, every="200 milliseconds")
    try:
        for batch, expected in steps:
            append_records(tmp_path, PAYMENTS, batch)
            # The first call can return after a trigger that listed files just before the append.
            query.processAllAvailable()
            query.processAllAvailable()
            assert (
                sorted(collect_tuples(table.read(), "window_start", "window_end"))
                == expected
            )
    finally:
        query.stop()
