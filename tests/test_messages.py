"""Tests for parsing and loading raw messages. All payloads are synthetic and most are invalid."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    utc_time,
    append_records,
    make_df,
    collect_dicts,
    collect_tuples,
)
from tollbell.operators.messages import validate_messages
from tollbell.plans.ingestion import quarantine_records, replay_quarantine
from tollbell.schemas import LANDING_RECORDS
from tollbell.sources.feeds import FeedLoader


def make_payload(extra="", time='"2025-03-04T10:00:00Z"', user='"ann"'):
    return f'{{"event_ts": {time}, "user_id": {user}{extra and ", "}{extra}}}'


def make_landing_df(spark, payloads, feed="payments", first_id=0):
    messages = [
        {
            "record_id": record_id,
            "received_ts": utc_time(),
            "feed": feed,
            "payload": payload,
        }
        for record_id, payload in enumerate(payloads, first_id)
    ]
    return make_df(spark, LANDING_RECORDS, messages)


INVALID_TIMESTAMPS = [
    "2025-02-30T10:00:00Z",
    "2025-03-04T24:00:00Z",
    "2025-03-04T10:00:60Z",
    "2025-03-04T10:00Z",
    "2025-03-04",
    "2025-3-4 10:00:00",
    "2025-03-04T10:00:00.1234567Z",
    "2025-03-04T10:00:00+0100",
    "2025-03-04T10:00:00Z\\n",
    " 2025-03-04T10:00:00Z",
    "",
]
PAYLOADS_BY_REASON = {
    None: [
        make_payload(user='""'),
        f" \n{make_payload()}\n",
        make_payload('"amount": null'),
        make_payload('"amount": -1e2'),
        make_payload('"extra": {"deep": [1, {"user_id": null}]}'),
        make_payload(f'"extra": "{"x" * 100_000}"'),
    ],
    "malformed": [
        *[
            None,
            "",
            "null",
            "7",
            '"text"',
            "busy",
            make_payload()[:-1],
            f"[{make_payload()}]",
        ],
        *[
            make_payload() + suffix
            for suffix in (
                " x",
                "]}",
                make_payload(),
                f",{make_payload()}",
                f",{make_payload()}]}}",
            )
        ],
        make_payload().replace('"', "'"),
        make_payload('"amount": NaN'),
        make_payload('"region": "\\q"'),
        make_payload('"region": "EAST",'),
    ],
    "missing_field": [
        "{}",
        make_payload(user="null"),
        make_payload(time="null"),
        make_payload().upper(),
    ],
    "bad_time": [make_payload('"amount": "x"', time="1741082400")]
    + [make_payload(time=f'"{time}"') for time in INVALID_TIMESTAMPS],
    "bad_amount": [
        make_payload(f'"amount": {value}')
        for value in ('"9.99"', '"NaN"', "true", "[1]", "{}")
    ],
}


@pytest.mark.parametrize("reason", PAYLOADS_BY_REASON)
def test_validation_reports_first_matching_rejection_reason(spark, reason):
    payloads = PAYLOADS_BY_REASON[reason]
    validated = validate_messages(make_landing_df(spark, payloads))
    assert dict(collect_tuples(validated, "payload", "reason")) == dict.fromkeys(
        payloads, reason
    )


@pytest.mark.parametrize(
    "feed, reason",
    [(None, "unknown_feed"), ("Payments", "unknown_feed"), ("game_events", None)],
)
def test_validation_rules_depend_on_feed(spark, feed, reason):
    validated = validate_messages(
        make_landing_df(spark, [make_payload('"amount": "free"')], feed)
    )
    assert collect_tuples(validated, "reason") == [(reason,)]


def test_timestamps_default_to_utc_and_respect_explicit_offsets(spark):
    times = [
        "2025-03-04 10:00:00.5",
        "2025-03-04T10:00:00.500000Z",
        "2025-03-04T06:30:00.5-03:30",
    ]
    validated = validate_messages(
        make_landing_df(spark, [make_payload(time=f'"{time}"') for time in times])
    )
    assert collect_tuples(validated, "event_ts") == [(utc_time(seconds=0.5),)] * 3


def test_non_string_values_in_string_fields_are_serialized_as_json(spark):
    extra = '"app_version": 3, "region": "Fj\\u00e4ll ", "provider": {"b": [true]}, "amount": 5'
    (row,) = collect_dicts(
        validate_messages(make_landing_df(spark, [make_payload(extra, user="7")]))
    )
    expected = {
        "user_id": "7",
        "app_version": "3",
        "region": "Fjäll ",
        "provider": '{"b":[true]}',
    }
    assert row.items() >= (expected | {"amount": 5.0, "currency": None}).items()


def test_numbers_in_string_fields_keep_original_formatting(spark):
    numbers = [
        "3.10",
        "1e2",
        "12345678.90",
        "-0",
        "1E+999",
        "0.00010",
        '[1.50,{"a 2.0":2e0}]',
    ]
    other_fields = (
        f'"note": "{"x 1.10 " * 20_000}\\" 2.20", "region": "4.50", "amount": 1.50'
    )
    payloads = [
        make_payload(f'{other_fields}, "app_version": {number}') for number in numbers
    ]
    rows = collect_tuples(
        validate_messages(make_landing_df(spark, payloads)),
        "app_version",
        "region",
        "amount",
    )
    assert rows == [(number, "4.50", 1.5) for number in numbers]
    minimal_df = make_landing_df(
        spark, [make_payload(user=number) for number in numbers]
    )
    assert collect_tuples(validate_messages(minimal_df), "user_id") == [
        (number,) for number in numbers
    ]


def test_replay_applies_only_unambiguous_repairs_and_is_idempotent(spark, tmp_path):
    def expected_row(old_reason, reason=None, amount=None, feed="payments"):
        return (
            feed,
            old_reason,
            reason,
            *((None, None) if reason else (utc_time(), "ann")),
            amount,
        )

    mixed_case_payload = '{"EVENT_TS": 1741082400, "User_Id": "ann", "AMOUNT": "-007,5", "App_Version": 3.10}'
    duplicate_key_payload = mixed_case_payload.replace("AMOUNT", "USER_ID")
    cases = [
        (
            "PAYMENTS",
            make_payload('"amount": 2'),
            expected_row("unknown_feed", amount=2.0),
        ),
        (
            "Game_Events",
            make_payload('"amount": 2'),
            expected_row("unknown_feed", feed="game_events"),
        ),
        (None, make_payload(), expected_row("unknown_feed", "unknown_feed", feed=None)),
        (
            "payments",
            f" [ {mixed_case_payload} ]\n",
            expected_row("malformed", amount=-7.5),
        ),
        (
            "payments",
            f"[{make_payload()},{make_payload()}]",
            expected_row("malformed", "malformed"),
        ),
        ("payments", f"[[{make_payload()}]]", expected_row("malformed", "malformed")),
        ("payments", None, expected_row("malformed", "malformed")),
        ("payments", "[{}]", expected_row("malformed", "missing_field")),
        (
            "payments",
            duplicate_key_payload,
            expected_row("missing_field", "missing_field"),
        ),
        (
            "payments",
            make_payload('"x": {"a": ["}:,"]}', "1741082400"),
            expected_row("bad_time"),
        ),
        (
            "payments",
            make_payload(time='"1741082400"'),
            expected_row("bad_time", "bad_time"),
        ),
        (
            "payments",
            make_payload(time="1741082400000"),
            expected_row("bad_time", "bad_time"),
        ),
        (
            "payments",
            make_payload('"amount": "9.99"'),
            expected_row("bad_amount", amount=9.99),
        ),
        (
            "payments",
            make_payload('"amount": "1,000"'),
            expected_row("bad_amount", "bad_amount"),
        ),
    ]
    messages = [
        {"record_id": n, "received_ts": utc_time(), "feed": feed, "payload": payload}
        for n, (feed, payload, _) in enumerate(
            [*cases, ("payments", make_payload(), None)]
        )
    ]
    data_dir = append_records(tmp_path, LANDING_RECORDS, messages * 2)
    out_dir = tmp_path / "out"
    for _ in range(2):
        report = sorted(
            collect_tuples(replay_quarantine(spark, data_dir, out_dir=out_dir))
        )
        assert report == [(n, *expected) for n, (_, _, expected) in enumerate(cases)]
    loaded = collect_tuples(
        FeedLoader(spark, out_dir).tables["payments"].read(), "record_id", "app_version"
    )
    assert sorted(loaded) == [(0, None), (3, "3.10"), (9, None), (12, None), (14, None)]
    replay_log = collect_tuples(
        spark.read.parquet(str(out_dir / "replays")), "original_payload", "replayed"
    )
    assert set(replay_log) == {
        (payload, expected[2] is None) for _, payload, expected in cases
    }


def test_overlapping_loads_deduplicate_records(spark, tmp_path):
    loader = FeedLoader(spark, tmp_path, "payments")
    first_batch = make_landing_df(spark, [make_payload(), "broken"])
    loader.load(first_batch.union(first_batch))
    loader.load(
        first_batch.union(
            make_landing_df(spark, [make_payload(), "broken"], first_id=2)
        )
    )
    assert sorted(collect_tuples(loader.tables["payments"].read(), "record_id")) == [
        (0,),
        (2,),
    ]
    assert sorted(collect_tuples(loader.quarantine.read(), "record_id", "payload")) == [
        (1, "broken"),
        (3, "broken"),
    ]


def test_repaired_record_can_be_replayed_from_quarantine(spark, tmp_path):
    loader = FeedLoader(spark, tmp_path, "payments")
    loader.load(make_landing_df(spark, [make_payload()[:-1]]))
    loader.load(
        loader.quarantine.read().withColumn("payload", F.concat("payload", F.lit("}")))
    )
    assert collect_tuples(loader.tables["payments"].read(), "record_id", "user_id") == [
        (0, "ann")
    ]


def test_quarantine_is_partitioned_by_reason_and_idempotent(spark, messy_dir, tmp_path):
    row_counts = [
        quarantine_records(spark, messy_dir, out_dir=tmp_path).count() for _ in range(2)
    ]
    assert row_counts[0] == row_counts[1]
    partitions = {
        path.name.removeprefix("reason=")
        for path in tmp_path.glob("quarantine/reason=*")
    }
    assert partitions == {"unknown_feed", *filter(None, PAYLOADS_BY_REASON)}
