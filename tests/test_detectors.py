"""Tests for traffic gap detection, alert grouping, drift and change points."""

import math
import random
from collections import Counter, defaultdict

from tests.support import (
    utc_time,
    make_event,
    make_df,
    make_payment,
    collect_dicts,
    collect_tuples,
    run_sql,
)
from tollbell.operators import blind_spots, skew
from tollbell.operators.components import with_connected_component
from tollbell.operators.kpi import compute_bucket_sums
from tollbell.plans.catalog import load_reference_sql
from tollbell.schemas import GAME_EVENTS, PAYMENTS


def test_traffic_gap_requires_full_week_of_history_and_ends_at_last_bucket(spark):
    full_week = [
        make_payment(utc_time(days=day, minutes=m))
        for day in range(7)
        for m in (0, 1, 5, 10)
    ]
    six_days = [make_payment(utc_time(days=day), provider="New") for day in range(1, 7)]
    last_payment = make_payment(utc_time(days=7, minutes=5), provider=None)
    kpi_df = compute_bucket_sums(
        make_df(spark, PAYMENTS, [*full_week, *six_days, last_payment]), ["provider"]
    )
    assert collect_tuples(blind_spots.silent_buckets(kpi_df)) == [
        ("Pay", utc_time(days=7), utc_time(days=7, minutes=10), 2, 3)
    ]


def test_missing_event_volume_is_scored_as_zero_count(spark):
    events = [make_event(utc_time(days=day)) for day in range(11)] + [
        make_event(utc_time(days=11), None)
    ]
    scores_df = blind_spots.event_volume_scores(make_df(spark, GAME_EVENTS, events))
    assert scores_df.count() == 2 * 12 * 24
    assert collect_tuples(scores_df.filter("is_anomaly"), "event_name", "h", "cnt") == [
        ("login", utc_time(days=11), 0)
    ]


def test_alerts_group_by_shared_region_or_provider_but_not_across_time_gaps(spark):
    alerts = [
        (0, "E", "P"),
        (5, "E", "Q"),
        (10, "W", "Q"),
        (10, "N", "R"),
        (20, "W", "Q"),
    ]
    alerts_df = spark.createDataFrame(
        [
            (utc_time(minutes=minutes), region, provider, 2)
            for minutes, region, provider in alerts
        ],
        "bucket_5m timestamp, region string, provider string, failures long",
    )
    groups = collect_tuples(
        blind_spots.group_related_alerts(alerts_df),
        "group_start",
        "group_region",
        "group_size",
    )
    assert Counter(groups) == {
        (utc_time(), "E", 3): 3,
        (utc_time(minutes=10), "N", 1): 1,
        (utc_time(minutes=20), "W", 1): 1,
    }


def test_connected_components_handle_long_shuffled_chains(spark):
    nodes = random.Random(2).sample(range(300), 300)
    chains = [nodes[:250], nodes[250:299], nodes[299:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    edges_df = spark.createDataFrame(edges + edges[:5] + [(7, 7)], "a long, b long")
    component_by_node = dict(
        collect_tuples(with_connected_component(spark.range(300), "id", edges_df))
    )
    assert component_by_node == {node: min(chain) for chain in chains for node in chain}


def test_connected_components_are_unchanged_by_skew_join(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 40)
    hubs = {50: range(100), 199: range(100, 200), 200: range(200, 300)}
    edges = [(hub, node) for hub, nodes in hubs.items() for node in nodes] + [(299, 99)]
    edges_df = spark.createDataFrame(edges, "a long, b long")
    component_by_node = dict(
        collect_tuples(with_connected_component(spark.range(300), "id", edges_df))
    )
    assert component_by_node == {
        node: 100 if node in hubs[199] else 0 for node in range(300)
    }


def load_series(data_dir, keys_sql, period_sql):
    """Return a time-ordered list of (period, attempts, successes) for each key."""
    counts = run_sql(
        f"SELECT [{keys_sql}] AS key, {period_sql} AS period, count(*) AS n, count(*) FILTER (paid) AS s "
        f"FROM ({load_reference_sql('payment_facts')}) GROUP BY ALL ORDER BY period",
        data_dir,
    )
    series = defaultdict(list)
    for row in collect_dicts(counts):
        series[tuple(row["key"])].append((row["period"], row["n"], row["s"]))
    return series


def reference_alarms(buckets):
    p = sum(n - s for _, n, s in buckets) / sum(n for _, n, _ in buckets)
    cusum, alarms = 0.0, []
    for bucket, n, s in buckets if 0 < p < 1 else []:
        cusum = max(0.0, cusum + (n - s - n * p) / math.sqrt(n * p * (1 - p)) - 0.5)
        if cusum > 5 + 1e-9:
            alarms.append((bucket, cusum, len(alarms) + 1))
            cusum = 0.0
    return alarms


def reference_periods(hours):
    def log_likelihood(segment):
        n = sum(hour[1] for hour in segment)
        s = sum(hour[2] for hour in segment)
        return sum(count * math.log(count / n) for count in (s, n - s) if count)

    unsplit_ll = log_likelihood(hours)
    gains = [
        round(
            log_likelihood(hours[:split]) + log_likelihood(hours[split:]) - unsplit_ll,
            6,
        )
        for split in range(1, len(hours))
    ]
    if max(gains, default=0) > 10:
        split = gains.index(max(gains)) + 1
        return reference_periods(hours[:split]) + reference_periods(hours[split:])
    n = sum(hour[1] for hour in hours)
    s = sum(hour[2] for hour in hours)
    return [(hours[0][0], utc_time(str(hours[-1][0]), hours=1), n, s, s / n)]
