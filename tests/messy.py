"""A small synthetic test dataset made up mostly of edge cases.

It covers nulls, empty and near-duplicate strings, tied timestamps, timestamps on bucket boundaries
and at midnight, duplicate, late and early rows, and a skewed user ID with a third of all rows.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from tests.support import utc_time, window
from tollbell import schemas

DAYS = 14
FIRST_DAY = "2025-02-20"
BUCKET_MINUTES = (0, 5, 595, 600, 605, 610, 655, 660, 1435)
OUTAGES = (
    utc_time("2025-03-04 10:05"),
    utc_time("2025-03-04 10:10"),
    utc_time("2025-03-01 23:55"),
    utc_time("2025-03-02"),
)

USERS = ["guest"] * 5 + [
    "ann",
    "Ann",
    "ann ",
    "",
    "bo",
    "cy",
    "dee",
    "éa",
    "Ａ",
    "\U0001f600",
]
VALUES = {
    "platform": ["Aurel"] * 4 + ["Kestrin", "aurel", "", None],
    "app_version": ["3.10.0"] * 3 + ["3.9.2"] * 2 + [None],
    "region": ["EAST"] * 4 + ["Ａ", "\U0001f600", "(null)", None],
}
PROVIDERS = ["Pay"] * 4 + ["Pay ", "O'Pay\\", "", None]
CODES = ["SLOW", "SLOW", "LOW", "SUCCESS", "GW_1", "", None]
EVENT_NAMES = ["login", "purchase_attempt"] * 2
EVENT_NAMES += ["purchase_success", "purchase_fail", "LOGIN", None]
MESSAGES = [
    "order 12a\tfailed ",
    " order  7 failed\n\tat step 3",
    "\nlate",
    "ÜBER 9ä x1\r",
    "",
    None,
]


def generate_messy_tables(seed: int = 1) -> dict[schemas.TableSpec, list[dict]]:
    """Generate the records for every input table."""
    rng = random.Random(seed)
    buckets = [
        utc_time(FIRST_DAY, days=d, minutes=m)
        for d in range(DAYS)
        for m in BUCKET_MINUTES
    ]
    payments = [
        _random_payment(rng, bucket)
        for bucket in buckets
        for _ in range(_random_row_count(rng, bucket))
    ]
    events = [
        _random_event(rng, bucket)
        for bucket in buckets[9:]
        for _ in range(rng.randint(0, 9))
    ]
    logs = [
        _random_log(rng, i, payment)
        for i, payment in enumerate(rng.choices(payments, k=900))
    ]
    feed_rows = [("payments", row) for row in payments[:60]]
    feed_rows += [("game_events", row) for row in events[:60]]
    landing_records = [
        _random_landing_record(rng, i, feed, row)
        for i, (feed, row) in enumerate(feed_rows)
    ]
    redelivered = [
        row | {"ingest_ts": utc_time(FIRST_DAY, days=DAYS + 1)}
        for row in payments[::100]
    ]
    return {
        schemas.PAYMENTS: payments + rng.sample(payments, 80) + redelivered,
        schemas.GAME_EVENTS: events + rng.sample(events, 40),
        schemas.GATEWAY_LOGS: logs,
        schemas.LANDING_RECORDS: landing_records + rng.sample(landing_records, 30),
        schemas.REVIEW_WINDOWS: _make_windows(),
        schemas.APP_RELEASES: _make_releases(),
        schemas.PLAYBOOK: _make_playbook(),
    }


def _random_row_count(rng: random.Random, bucket: datetime) -> int:
    return (
        0
        if bucket in (utc_time("2025-03-02 23:55"), utc_time("2025-03-03"))
        else rng.randint(8, 14)
    )


def _random_fact(rng: random.Random, bucket: datetime) -> dict:
    offset_seconds = rng.choice(
        [0, 0, 60, 120, 299.999999, rng.randrange(300), rng.uniform(0, 299)]
    )
    event_ts = bucket + timedelta(seconds=offset_seconds)
    lateness_cutoff = bucket + timedelta(minutes=15)
    edge_case_ingest_times = [
        lateness_cutoff,
        lateness_cutoff - timedelta(microseconds=1),
        lateness_cutoff + timedelta(days=2),
        bucket,
    ]
    return {
        "event_ts": event_ts,
        "ingest_ts": rng.choice([event_ts] * 20 + edge_case_ingest_times),
        "user_id": rng.choice(USERS),
        **{name: rng.choice(values) for name, values in VALUES.items()},
    }


def _random_payment(rng: random.Random, bucket: datetime) -> dict:
    provider = rng.choice(PROVIDERS)
    is_outage = bucket in OUTAGES or (
        provider is None and bucket < utc_time(FIRST_DAY, days=2)
    )
    is_failure = rng.random() < (0.97 if is_outage else 0.06)
    is_null_amount_bucket = bucket == utc_time("2025-02-25 10:00")
    amounts = (
        [None] if is_null_amount_bucket else [4.99, 4.99, 5.0, 6.5, 0.0, -1.0, None]
    )
    return _random_fact(rng, bucket) | {
        "amount": -20.0 if bucket == OUTAGES[0] else rng.choice(amounts),
        "currency": rng.choice(["USD", "USD", "usd", None]),
        "provider": provider,
        "payment_status": (
            rng.choice(["fail"] * 6 + ["FAIL", None]) if is_failure else "success"
        ),
        "error_code": rng.choice(CODES if is_failure else [None] * 9 + ["SUCCESS", ""]),
    }


def _random_event(rng: random.Random, bucket: datetime) -> dict:
    device = rng.choice(["Slate", "slate", "Ａ", "\U0001f600", "", None])
    return _random_fact(rng, bucket) | {
        "device_model": device,
        "event_name": rng.choice(EVENT_NAMES),
    }


def _random_log(rng: random.Random, log_id: int, payment: dict) -> dict:
    offset_seconds = rng.choice([-5.000001, -5, -2, 0, 2, 5, 5.000001])
    return {
        "log_id": log_id,
        "log_ts": payment["event_ts"] + timedelta(seconds=offset_seconds),
        "user_id": rng.choice([payment["user_id"]] * 5 + [None]),
        "error_code": payment["error_code"],
        "message": rng.choice(MESSAGES),
    }


def _random_landing_record(
    rng: random.Random, record_id: int, feed: str, row: dict
) -> dict:
    invalid_fields = [
        {"user_id": None},
        {"event_ts": "soon"},
        {"amount": "1"},
        {"app_version": 3},
    ]
    payload = json.dumps(
        row | rng.choice([{}] * 8 + invalid_fields), default=datetime.isoformat
    )
    return {
        "record_id": record_id,
        "received_ts": row["ingest_ts"],
        "feed": rng.choice([feed] * 10 + [feed.upper(), None]),
        "payload": rng.choice(
            [payload] * 12 + [payload[:-5], f"[{payload}]", payload + "x", None]
        ),
    }


def _make_windows() -> list[dict]:
    bounds = [
        ("2025-03-04 10:00", "2025-03-04 11:00"),
        ("2025-03-04 10:00", "2025-03-04 11:00"),
        ("2025-03-04 10:06", "2025-03-04 10:14:59.999999"),
        ("2025-03-01 23:50", "2025-03-02 00:10"),
        ("2025-03-01 10:00", "2025-03-02 00:00"),
        ("2025-02-26 10:02", "2025-03-01 10:01"),
        ("2025-02-20 10:00", "2025-02-20 11:00"),
        ("2025-03-07 10:00", "2025-03-07 11:00"),
        ("2024-01-01 00:00", "2026-01-01 00:00"),
        ("2025-03-04 10:05", "2025-03-04 10:05"),
        ("2025-03-04 11:00", "2025-03-04 10:00"),
    ]
    return [
        window(i - 1, utc_time(start), utc_time(end))
        for i, (start, end) in enumerate(bounds)
    ]


def _make_releases() -> list[dict]:
    releases = [
        ("Aurel", "3.10.0", utc_time("2025-03-04 10:05")),
        ("Aurel", "3.10.0", utc_time("2025-03-05 10:05")),
        ("Aurel", "3.9.2", utc_time("2024-12-01")),
        ("Kestrin", "4.0", utc_time("2025-02-24")),
        ("Kestrin", "3.10.0", None),
    ]
    column_names = schemas.APP_RELEASES.schema.names
    return [
        dict(zip(column_names, (i, *release))) for i, release in enumerate(releases)
    ]


def _make_playbook() -> list[dict]:
    rules = [
        ("region", "Post a notice.", "Ask the desk."),
        ("region", "Halt 100% of the rollout.", None),
        ("error_code", None, "Write a test."),
        ("Provider", "Do not use.", "Do not use."),
        (None, "Gather.", "Review."),
    ]
    return [
        dict(zip(schemas.PLAYBOOK.schema.names, (i, *rule)))
        for i, rule in enumerate(rules)
    ]
