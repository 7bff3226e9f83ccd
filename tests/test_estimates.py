"""Tests that compare sketches and samples with exact results."""

import math

import pytest
from pyspark.sql import functions as F

from tests.support import (
    utc_time,
    make_failed_payment,
    make_df,
    make_payment,
    collect_dicts,
    collect_tuples,
    run_sql,
)
from tollbell.operators import sketches
from tollbell.operators.sampling import stratified_failure_sample
from tollbell.plans.catalog import load_reference_sql
from tollbell.schemas import PAYMENTS


@pytest.fixture
def facts(data_dir):
    return collect_dicts(run_sql(load_reference_sql("payment_facts"), data_dir))


def close(estimate, exact):
    return (
        estimate == exact == 0
        or exact > 0
        and abs(estimate - exact) <= max(0.05 * exact, 2)
    )


def test_payer_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    payments_df = spark.range(600_000).select(
        F.timestamp_seconds(F.col("id") % 7001).alias("event_ts"),
        (F.col("id") % 250_000).cast("string").alias("user_id"),
    )
    sketches_df = sketches.build_payer_sketches(payments_df)
    assert sketches_df.agg(F.max(F.length("users"))).first()[0] < 17_000
    ((payers,),) = collect_tuples(
        sketches.roll_up_payer_sketches(sketches_df, []).filter("grain = 'all'"),
        "payers",
    )
    assert payers == pytest.approx(250_000, rel=0.03)


def test_finds_heavy_hitter_spread_across_partitions(spark):
    user_id = F.when(F.col("id") % 200 == 0, "").otherwise(F.col("id").cast("string"))
    payments_df = spark.range(100_000, numPartitions=16).select(
        user_id.alias("user_id"), F.lit("fail").alias("payment_status")
    )
    assert collect_tuples(sketches.find_failure_heavy_hitters(payments_df)) == [
        ("", 500, 100_000)
    ]


def test_duplicate_rows_are_sampled_independently(spark):
    stratum_rows = [make_failed_payment(user_id="copy")] * 150 + [
        make_failed_payment(user_id=str(i)) for i in range(50)
    ]
    attempts = [
        row | {"provider": str(stratum)}
        for stratum in range(50)
        for row in stratum_rows
    ]
    sample = collect_tuples(
        stratified_failure_sample(make_df(spark, PAYMENTS, attempts)), "user_id"
    )
    assert len(sample) == 1000 and sample.count(("copy",)) == pytest.approx(750, abs=45)


def test_sample_depends_on_seed_not_partitioning(spark):
    payments_df = make_df(
        spark,
        PAYMENTS,
        [
            make_payment(),
            *[make_failed_payment(utc_time(seconds=i)) for i in range(100)],
        ],
    )
    sample = set(collect_tuples(stratified_failure_sample(payments_df)))
    assert sample == set(
        collect_tuples(stratified_failure_sample(payments_df.repartition(5)))
    )
    assert sample != set(collect_tuples(stratified_failure_sample(payments_df, seed=1)))
