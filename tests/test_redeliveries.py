"""Tests for deduplicating redelivered payments with bounded partition sizes."""

from collections import Counter

from pyspark.sql import functions as F

from tests.support import utc_time, make_df, make_payment, collect_tuples
from tollbell.operators import skew
from tollbell.operators.quality import dedupe_payments
from tollbell.schemas import PAYMENTS


def test_partition_size_stays_bounded_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    for num_rows in (1_000, 4_000):
        payments = make_df(
            spark, PAYMENTS, [make_payment(amount=float(n)) for n in range(num_rows)]
        )
        deduped = dedupe_payments(payments.coalesce(1))
        partition_sizes = Counter(
            collect_tuples(deduped.select(F.spark_partition_id()))
        )
        assert (
            partition_sizes.total() == num_rows and max(partition_sizes.values()) < 150
        )


def test_hot_keys_are_deduplicated_like_regular_keys(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 50)
    hot_key_rows = [
        make_payment(amount=None, ingest_ts=utc_time(days=n)) for n in range(200)
    ]
    zero_amount_rows = [make_payment(user_id="bo", amount=zero) for zero in (0.0, -0.0)]
    deduped = dedupe_payments(make_df(spark, PAYMENTS, hot_key_rows + zero_amount_rows))
    assert sorted(
        collect_tuples(deduped, "user_id", "amount", "first_ingest_ts", "copies")
    ) == [
        ("ann", None, utc_time(), 200),
        ("bo", 0.0, utc_time(), 2),
    ]
