"""Edge-case tests for sessionization, the purchase funnel and checkouts."""

from datetime import date

import pytest

from tests.support import (
    assert_same_rows,
    utc_time,
    make_event,
    make_failed_payment,
    make_df,
    make_payment,
    collect_tuples,
)
from tollbell.operators import checkouts, players
from tollbell.schemas import GAME_EVENTS, PAYMENTS


def test_sessions_split_on_gaps_longer_than_thirty_minutes(spark):
    events = make_df(
        spark,
        GAME_EVENTS,
        [make_event(), make_event(utc_time(minutes=60, microseconds=1))],
    )
    attempts = [
        make_payment(),
        make_failed_payment(utc_time(minutes=30)),
        make_failed_payment(utc_time(minutes=61)),
        make_payment(utc_time(minutes=61)),
    ]
    assert_same_rows(
        collect_tuples(
            players.build_player_sessions(events, make_df(spark, PAYMENTS, attempts))
        ),
        [
            ("ann", utc_time(), utc_time(minutes=30), 1, 2, 1, True),
            (
                "ann",
                utc_time(minutes=60, microseconds=1),
                utc_time(minutes=61),
                1,
                2,
                1,
                False,
            ),
        ],
    )


def test_funnel_counts_only_steps_completed_in_order(spark):
    journeys = {
        "at once": {"login": [0], "purchase_attempt": [0], "purchase_success": [0]},
        "too early": {"login": [5], "purchase_attempt": [4], "purchase_success": [6]},
        "tries again": {
            "login": [5],
            "purchase_attempt": [4, 200, 400],
            "purchase_success": [6],
            "purchase_fail": [300],
        },
        "no login": {"purchase_attempt": [0]},
    }
    events = [
        make_event(utc_time(seconds=offset), event_name, user_id=user)
        for user, steps in journeys.items()
        for event_name, offsets in steps.items()
        for offset in offsets
    ]
    funnel = players.purchase_funnel(make_df(spark, GAME_EVENTS, events))
    assert collect_tuples(
        funnel, "logged_in", "attempted", "succeeded", "failed_only"
    ) == [(3, 2, 1, 1)]


def test_active_users_are_counted_once_per_rolling_seven_day_window(spark):
    events = make_df(spark, GAME_EVENTS, [make_event(), make_event(utc_time(days=2))])
    payments = make_df(
        spark,
        PAYMENTS,
        [
            make_payment(utc_time(days=8), user_id="bo"),
            make_failed_payment(utc_time(days=9)),
        ],
    )
    assert_same_rows(
        collect_tuples(players.count_daily_active_users(events, payments)),
        [
            (date(2025, 3, 4), 1, 1, 1, 0, 0.0, 0.0),
            (date(2025, 3, 6), 1, 1, 0, 0, 0.0, 0.0),
            (date(2025, 3, 12), 0, 1, 0, 1, 10.0, None),
            (date(2025, 3, 13), 0, 0, 0, 0, 0.0, None),
        ],
    )


def test_retry_must_follow_failure_within_window_and_match_amount(spark):
    retries = {
        "same time": (0, 10.0),
        "in time": (1800, 10.0),
        "late": (1801, 10.0),
        "cheaper": (1, 5.0),
    }
    attempts = [make_failed_payment(user_id=user) for user in retries]
    attempts += [
        make_payment(utc_time(seconds=s), user_id=user, amount=a)
        for user, (s, a) in retries.items()
    ]
    attempts += [
        make_failed_payment(amount=None),
        make_payment(utc_time(seconds=1), amount=None),
    ]
    recovery = checkouts.compute_retry_recovery(make_df(spark, PAYMENTS, attempts))
    assert collect_tuples(recovery.drop("day", "provider", "error_code")) == [
        (5, 1, 30.0, 1800.0)
    ]


def test_double_charges_exclude_redeliveries_and_shared_user_ids(spark):
    duplicated_charges = [
        make_payment(),
        make_payment(),
        make_payment(utc_time(seconds=60)),
        make_payment(utc_time(seconds=60)),
    ]
    other_payments = [row | {"user_id": "guest"} for row in duplicated_charges] + [
        make_payment(utc_time(seconds=121))
    ]
    double_charges = checkouts.find_double_charges(
        make_df(spark, PAYMENTS, duplicated_charges + other_payments)
    )
    assert collect_tuples(double_charges) == [
        ("ann", 10.0, utc_time(seconds=60), utc_time(), 60.0)
    ]
