"""Test each execution path of as-of joins, window joins and span merging against brute force."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import utc_time, make_df, make_payment, collect_tuples, window
from tollbell.functions.measures import sum_columns
from tollbell.operators import intervals, joins, skew
from tollbell.operators.asof import BACKWARD, FORWARD, asof_join, nearest_join
from tollbell.operators.runs import merge_spans
from tollbell.schemas import PAYMENTS, REVIEW_WINDOWS
from tollbell.session import scoped_settings


def random_keyed_timestamps(rng, n):
    keys = ["hot"] * 6 + [None] * 3 + ["cold", ""]
    seconds = [
        rng.randrange(0, 4000, 30) + rng.choice([0, 0, 5, -5, 1e-6]) for _ in range(n)
    ]
    return [(rng.choice(keys), utc_time(seconds=second)) for second in seconds]


@pytest.fixture(params=[10**9, 60], ids=["no key is hot", "busy keys are hot"])
def timeline(request, spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", request.param)
    rng = random.Random(5)
    left_rows = (
        random_keyed_timestamps(rng, 300)
        + [("hot", utc_time())] * 20
        + [("lonely", utc_time())]
    )
    right_rows = [
        (key, ts, rng.randrange(50)) for key, ts in random_keyed_timestamps(rng, 90) * 2
    ]
    return (
        left_rows,
        right_rows,
        spark.createDataFrame(left_rows, "key string, event_ts timestamp"),
        spark.createDataFrame(right_rows, "key string, match_ts timestamp, match int"),
    )


def counted(result_df):
    counts = Counter()
    for key, event_ts, copies, *match in collect_tuples(result_df):
        counts[(key, event_ts, *match)] += copies
    return counts


def reference_time_join(left_rows, right_rows, is_valid_gap, preference):
    counts = Counter()
    for key, event_ts in left_rows:
        gaps = [
            ((ts - event_ts).total_seconds(), ts, value)
            for k, ts, value in right_rows
            if k == key
        ]
        candidates = [
            (abs(gap), preference * v, ts, v)
            for gap, ts, v in gaps
            if is_valid_gap(gap)
        ]
        counts[(key, event_ts, *min(candidates, default=(None,) * 4)[2:])] += 1
    return counts


@pytest.mark.parametrize(
    "direction, within, strict",
    [
        (BACKWARD, None, False),
        (BACKWARD, 30, True),
        (BACKWARD, 10, False),
        (FORWARD, 5, True),
        (FORWARD, None, True),
        (FORWARD, 60, False),
        (FORWARD, 150, False),
    ],
)
def test_asof_join(timeline, direction, within, strict):
    left_rows, right_rows, left_df, right_df = timeline

    def is_valid_gap(gap):
        return 0 <= gap * direction <= (within or 10**9) and not (strict and gap == 0)

    result_df = asof_join(
        left_df, right_df, ["key"], direction, within=within, strict=strict
    )
    assert counted(result_df) == reference_time_join(
        left_rows, right_rows, is_valid_gap, preference=-1
    )


@pytest.mark.parametrize("within", [5, None])
def test_nearest_join(timeline, within):
    left_rows, right_rows, left_df, right_df = timeline
    expected = reference_time_join(
        left_rows, right_rows, lambda gap: abs(gap) <= (within or 10**9), preference=1
    )
    assert counted(nearest_join(left_df, right_df, ["key"], within=within)) == expected


def test_find_hot_keys_detects_only_frequent_keys(spark):
    id_col = F.col("id")
    keys_df = spark.range(900_000).select(
        F.when(id_col % 3 == 0, -1).otherwise(id_col).alias("key")
    )
    hot_df, cold_df = skew.split_by_hot_keys(
        keys_df, ["key"], skew.find_hot_keys(keys_df)
    )
    assert collect_tuples(hot_df.distinct()) == [(-1,)] and cold_df.count() == 600_000
    assert skew.find_hot_keys(keys_df.filter("key >= 0")) is None


@pytest.mark.parametrize("limit, hot_rows", [(1_000, 50), (5, 50), (5, 100_000)])
def test_lookup_join_matches_plain_join_for_every_strategy(
    spark, monkeypatch, limit, hot_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", hot_rows)
    facts_df = spark.range(300).selectExpr("if(id % 3 = 0, id, id % 3) AS key", "id")
    lookup_df = spark.range(0, 100, 2).selectExpr("id AS key", "-id AS value")
    joined_df = skew.lookup_join(facts_df, lookup_df, "key", "left")
    assert sorted(collect_tuples(joined_df)) == sorted(
        collect_tuples(facts_df.join(lookup_df, "key", "left"))
    )


def test_find_hot_keys_does_not_cap_key_count(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 3)
    assert (
        skew.find_hot_keys(spark.range(30_000).selectExpr("id % 10000 AS key")).count()
        == 10_000
    )


@pytest.mark.parametrize("limit, kept", [(2, {"a", None}), (1, {"a", "b", None})])
def test_prefilter_never_drops_matching_rows(spark, monkeypatch, limit, kept):
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", limit)
    df = spark.createDataFrame([("a",), ("b",), (None,)], "key string")
    filtered_df = joins.prefilter_by_keys(df, df.filter("NOT key <=> 'b'"))
    assert {key for (key,) in collect_tuples(filtered_df)} == kept


def test_skew_join_keeps_hot_key_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 50)
    facts_df = spark.range(0, 900, 1, 6).selectExpr("if(id % 3 = 0, -1, id) AS key")
    lookup_df = spark.range(-1, 900).selectExpr("id AS key", "-id AS value")
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = skew.skew_join(
            facts_df, lookup_df, "key", skew.find_hot_keys(facts_df)
        )
        rows = collect_tuples(joined_df.select("key", F.spark_partition_id()))
    assert (
        len(rows) == 900
        and len({partition_id for key, partition_id in rows if key == -1}) == 6
    )


def test_expand_copies_adds_no_shuffle_without_duplicates(spark):
    events_df = spark.range(100).selectExpr(
        "id % 7 AS key", "timestamp_seconds(id) AS event_ts"
    )
    joined_df = nearest_join(
        events_df, events_df.withColumnRenamed("event_ts", "match_ts"), ["key"]
    )
    plan = skew.expand_copies(joined_df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_expand_copies_spreads_large_counts_across_partitions(spark):
    copies = {
        "one": 1,
        "a chunk": skew.COPIES_PER_CHUNK,
        None: 40 * skew.COPIES_PER_CHUNK + 1,
    }
    expanded_df = skew.expand_copies(
        spark.createDataFrame(copies.items(), "key string, copies long")
    )
    assert dict(collect_tuples(expanded_df.groupBy("key").count())) == copies
    partition_sizes = collect_tuples(
        expanded_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert max(partition_sizes)[0] < copies[None] / 2


@pytest.mark.parametrize(
    "limit", [joins.MAX_BROADCAST_ROWS, 0], ids=["broadcast", "salted"]
)
def test_facts_join_exactly_their_containing_windows(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    rng = random.Random(7)
    timestamps = [
        utc_time(minutes=m, microseconds=us)
        for m in range(-120, 300, 20)
        for us in (-1, 0)
    ]
    facts = [
        make_payment(rng.choice(timestamps), region=rng.choice(["EAST", None]))
        for _ in range(200)
    ]
    windows = [
        window(n, rng.choice(timestamps), rng.choice(timestamps)) for n in range(30)
    ]
    windows.append(window(30, utc_time("1900-01-01"), utc_time("9999-01-01")))
    expected = Counter(
        (review_window["window_id"], fact["region"])
        for review_window in windows
        for fact in facts
        if review_window["window_start"]
        <= fact["event_ts"]
        < review_window["window_end"]
    )
    input_dfs = make_df(spark, PAYMENTS, facts), make_df(spark, REVIEW_WINDOWS, windows)

    assert (
        Counter(
            collect_tuples(intervals.join_windows(*input_dfs), "window_id", "region")
        )
        == expected
    )
    partial_counts_df = intervals.preaggregate_by_window(
        *input_dfs, ["region"], [F.count("*").alias("n")]
    )
    totals = collect_tuples(
        partial_counts_df.groupBy("window_id", "region").agg(*sum_columns("n"))
    )
    assert {(window_id, region): n for window_id, region, n in totals} == expected


@pytest.mark.parametrize(
    "limit", [joins.MAX_BROADCAST_ROWS, 0], ids=["broadcast", "salted"]
)
def test_join_daily_keys_returns_one_row_per_window_key_and_active_day(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    hours = {"EAST": [3, 3, 23, 24, 30], None: [47], "WEST": [-1, 48]}
    facts = [
        make_payment(utc_time("2025-03-04", hours=h), region=key)
        for key in hours
        for h in hours[key]
    ]
    windows = [
        window(days, utc_time("2025-03-04"), utc_time("2025-03-04", days=days))
        for days in (0, 1, 2)
    ]
    input_dfs = make_df(spark, PAYMENTS, facts), make_df(spark, REVIEW_WINDOWS, windows)

    counts = Counter(
        collect_tuples(
            intervals.join_daily_keys(*input_dfs, ["region"]), "window_id", "region"
        )
    )
    assert counts == {(1, "EAST"): 1, (2, "EAST"): 2, (2, None): 1}


def test_window_ending_at_midnight_excludes_next_day(spark):
    midnight = utc_time("2025-03-05")
    ends = [midnight, utc_time("2025-03-05", microseconds=1), utc_time()]
    windows_df = make_df(
        spark,
        REVIEW_WINDOWS,
        [window(n, utc_time(), end) for n, end in enumerate(ends)],
    )
    assert collect_tuples(
        intervals.select_window_bounds(intervals.expand_to_full_days(windows_df))
    ) == [
        (0, utc_time("2025-03-04"), midnight),
        (1, utc_time("2025-03-04"), utc_time("2025-03-06")),
    ]


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(0, 120), st.sampled_from([0, 0, 3, 25])), max_size=20
    )
)
def test_merge_spans_merges_only_within_max_gap(spark, spans):
    max_gap, expected = 10, []
    for start, length in sorted(spans):
        if expected and start - expected[-1][1] <= max_gap:
            first, last, n = expected.pop()
            expected.append((first, max(last, start + length), n + 1))
        else:
            expected.append((start, start + length, 1))
    spans_df = spark.createDataFrame(
        [
            ("key", utc_time(seconds=start), utc_time(seconds=start + length), 1)
            for start, length in spans
        ],
        "key string, first_ts timestamp, last_ts timestamp, n long",
    )
    merged = collect_tuples(
        merge_spans(spans_df, ["key"], max_gap, sum_columns("n")).drop("key")
    )
    assert sorted(merged) == [
        (utc_time(seconds=a), utc_time(seconds=b), n) for a, b, n in expected
    ]
