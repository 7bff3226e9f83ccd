"""Tests for time, rounding and text column expressions."""

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import utc_time, make_df, make_payment, collect_tuples
from tollbell.functions import clock, text
from tollbell.functions.measures import rounded_success_rate
from tollbell.schemas import PAYMENTS


@pytest.mark.parametrize(
    "value",
    [
        "2025-03-04",
        " 2025-03-04 00:00 UTC",
        "2025-03-04T05:45:00+05:45",
        date(2025, 3, 4),
        datetime(2025, 3, 4),
    ],
)
def test_parse_instant_normalizes_to_utc(value):
    assert clock.parse_instant(value).isoformat() == "2025-03-04T00:00:00+00:00"


@pytest.mark.parametrize(
    "value", ["", "soon", "2025-02-30", "2025-03-04' OR 1=1", None, 5]
)
def test_parse_instant_rejects_invalid_values(value):
    with pytest.raises(ValueError, match="not a time"):
        clock.parse_instant(value)


def test_bucket_and_date_truncation_handles_boundaries_and_pre_epoch_times(spark):
    times = ["2025-03-04 10:04:59.999999", "2025-03-04 10:05", "1969-12-31 23:59:59.5"]
    payments = make_df(
        spark, PAYMENTS, [make_payment(utc_time(time)) for time in times]
    )
    time_cols = [
        clock.bucket_start(),
        clock.utc_date(),
        *clock.hour_and_minute("event_ts"),
    ]
    assert collect_tuples(
        payments.select(*time_cols, clock.format_to_minute("event_ts"))
    ) == [
        (utc_time("2025-03-04 10:00"), date(2025, 3, 4), 10, 4, "2025-03-04 10:04"),
        (utc_time("2025-03-04 10:05"), date(2025, 3, 4), 10, 5, "2025-03-04 10:05"),
        (utc_time("1969-12-31 23:55"), date(1969, 12, 31), 23, 59, "1969-12-31 23:59"),
    ]


@pytest.mark.parametrize(
    "time", ["0001-01-02", "1582-10-10", "9999-12-31 23:59:59.999999"]
)
def test_timestamp_literal_is_exact_for_extreme_dates(spark, time):
    assert collect_tuples(spark.range(1).select(clock.timestamp_literal(time))) == [
        (utc_time(time),)
    ]


@pytest.mark.parametrize(
    "max_gaps, kept", [(9, [1, 2, 3, 5, 9]), (1, [1, 2, 3, 4, 5, 9])]
)
def test_span_pruning_filter_excludes_longest_gaps_and_keeps_rows_in_spans(
    spark, max_gaps, kept
):
    micros_per_day = clock.DAY * clock.MICROS_PER_SECOND
    spans = [
        (start * micros_per_day, end * micros_per_day)
        for start, end in ((9, 10), (1, 4), (2, 3), (5, 6))
    ]
    days = spark.range(12).withColumn(
        "ts", F.timestamp_micros(F.col("id") * micros_per_day)
    )
    assert [
        n
        for n, _ in collect_tuples(
            days.filter(clock.span_pruning_filter("ts", spans, max_gaps))
        )
    ] == kept


def test_late_arrival_starts_ten_minutes_after_bucket_end(spark):
    ingest_times = [
        utc_time(minutes=-1),
        utc_time(minutes=15, microseconds=-1),
        utc_time(minutes=15),
    ]
    payments = make_df(
        spark,
        PAYMENTS,
        [make_payment(utc_time(minutes=4), ingest_ts=ts) for ts in ingest_times],
    )
    assert collect_tuples(payments.select(clock.is_late_arrival())) == [
        (False,),
        (False,),
        (True,),
    ]


def test_success_rate_rounds_half_up_exactly(spark):
    pairs = [(s, n) for n in (1, 3, 32, 160, 800) for s in range(n + 1)] + [
        (10**12 - 1, 10**12)
    ]
    counts = spark.createDataFrame([*pairs, (0, 0)], "success bigint, attempts bigint")
    expected = [
        (Decimal(s) / n).quantize(Decimal("0.0001"), ROUND_HALF_UP) for s, n in pairs
    ]
    assert [
        rate for (rate,) in collect_tuples(counts.select(rounded_success_rate()))
    ] == [*map(float, expected), None]


def test_normalize_message_masks_ids_and_collapses_whitespace_in_first_line(spark):
    # Synthetic messages.
    cases = {
        " order  ab12cd\tfailed 3.5 \n\tat step 1": "order # failed #.#",
        "ÜBER 9ä x_1": "ÜBER #ä x_#",
        "a" * 200_000 + " 7": "a" * 200_000 + " #",
        "\nsecond": "",
        None: None,
    }
    messages = spark.createDataFrame(
        [(message,) for message in cases], "message string"
    )
    assert (
        dict(
            collect_tuples(
                messages.select("message", text.normalize_message("message"))
            )
        )
        == cases
    )


def test_fill_template_does_not_expand_placeholders_in_values(spark):
    rendered = text.fill_template("{a} is 100% {b}", a=F.lit("{b} %s"), b=F.lit(2))
    assert collect_tuples(spark.range(1).select(rendered)) == [("{b} %s is 100% 2",)]
