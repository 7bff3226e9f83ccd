"""Checkout outcomes: lost checkouts, failures recovered by a retry, and double charges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollbell.functions.clock import MINUTE, utc_date, hour_start, seconds_between
from tollbell.functions.measures import is_failure, is_success, sum_if
from tollbell.operators.asof import BACKWARD, FORWARD, asof_join
from tollbell.operators.players import PURCHASE_ATTEMPT

# Maximum delay between a client-reported attempt and its payment record.
PAYMENT_MATCH_SECONDS = MINUTE
RETRY_WINDOW_SECONDS = 30 * MINUTE

# User IDs shared by many players.
SHARED_USER_IDS = ("guest",)

_PURCHASE_KEY = ("user_id", "amount")


def get_purchase_attempts(events: DataFrame) -> DataFrame:
    """Return the client events that mark the start of a checkout."""
    return events.filter(F.col("event_name") == PURCHASE_ATTEMPT)


def count_lost_checkouts(
    events: DataFrame, payments: DataFrame, within: int = PAYMENT_MATCH_SECONDS
) -> DataFrame:
    """Count attempts with no matching payment of any status, per hour, platform and version.

    These attempts never reach the payments table, so the success rate does not reflect them.
    """
    attempts = get_purchase_attempts(events).select(
        "user_id", "event_ts", "platform", "app_version"
    )
    payment_times = payments.select("user_id", F.col("event_ts").alias("match_ts"))
    joined = asof_join(attempts, payment_times, ["user_id"], FORWARD, within=within)
    is_lost = F.col("match_ts").isNull()
    groups = joined.groupBy(hour_start(), "platform", "app_version").agg(
        F.sum("copies").alias("attempts"),
        sum_if(is_lost, "copies").alias("lost"),
        F.count_distinct(F.when(is_lost, F.col("user_id"))).alias("lost_users"),
    )
    return groups.withColumn("lost_share", F.col("lost") / F.col("attempts"))


def match_attempts_to_payments(
    attempts: DataFrame, payments: DataFrame, within: int = PAYMENT_MATCH_SECONDS
) -> DataFrame:
    """Match each distinct attempt to the next payment, and compute the wait time.

    `attempts` needs `user_id` and `attempt_ts`; `payments` needs `user_id`, `payment_ts` and `paid`.
    Among payments with the same timestamp, a success takes precedence.
    """
    candidates = payments.withColumnsRenamed(
        {"payment_ts": "match_ts", "paid": "match"}
    )
    distinct_attempts = attempts.select("user_id", "attempt_ts").distinct()
    joined = asof_join(
        distinct_attempts,
        candidates,
        ["user_id"],
        FORWARD,
        ts="attempt_ts",
        within=within,
    )
    outcome = F.when(F.col("match"), "paid").when(~F.col("match"), "not_paid")
    return joined.select(
        "user_id",
        "attempt_ts",
        F.col("match_ts").alias("payment_ts"),
        outcome.otherwise("unanswered").alias("outcome"),
        seconds_between("attempt_ts", "match_ts").alias("wait_seconds"),
    )


def with_successful_retry(
    failures: DataFrame, payments: DataFrame, within: int = RETRY_WINDOW_SECONDS
) -> DataFrame:
    """Return failures with their `copies` count and the time of any successful retry as `match_ts`.

    A successful retry is the player's next success of the same amount, at most `within` seconds
    later. One success may recover several failures. A failure with a null amount is never recovered.
    """
    return asof_join(
        failures,
        _get_successful_charges(payments),
        _PURCHASE_KEY,
        FORWARD,
        within=within,
        strict=True,
    )


def compute_retry_recovery(
    payments: DataFrame, within: int = RETRY_WINDOW_SECONDS
) -> DataFrame:
    """Compute failures recovered by a retry and mean recovery time per day, provider and error code."""
    failures = payments.filter(is_failure()).select(
        *_PURCHASE_KEY, "event_ts", "provider", "error_code"
    )
    with_retries = with_successful_retry(failures, payments, within)
    is_recovered = F.col("match_ts").isNotNull()
    row_count = F.col("copies")
    unrecovered_amount = F.sum(F.when(~is_recovered, F.col("amount") * row_count))
    total_recovery_seconds = F.sum(seconds_between("event_ts", "match_ts") * row_count)
    return with_retries.groupBy(utc_date(), "provider", "error_code").agg(
        F.sum(row_count).alias("failures"),
        sum_if(is_recovered, "copies").alias("recovered"),
        F.coalesce(unrecovered_amount, F.lit(0.0)).alias("unrecovered_amount"),
        F.try_divide(total_recovery_seconds, sum_if(is_recovered, "copies")).alias(
            "mean_recovery_seconds"
        ),
    )


def find_double_charges(
    payments: DataFrame,
    within: int = MINUTE,
    shared_ids: Sequence[str] = SHARED_USER_IDS,
) -> DataFrame:
    """Find refund candidates: repeat charges of the same player and amount within `within` seconds.

    Rows with the same timestamp are redeliveries of a single charge. Shared user IDs are excluded
    because a repeat there is another player's purchase.
    """
    eligible_payments = payments.filter(
        (F.col("amount") > 0) & ~F.col("user_id").isin(*shared_ids)
    )
    candidates = _get_successful_charges(eligible_payments)
    charges = candidates.withColumnRenamed("match_ts", "event_ts")
    joined = asof_join(
        charges, candidates, _PURCHASE_KEY, BACKWARD, within=within, strict=True
    )
    double_charges = joined.filter(F.col("match_ts").isNotNull()).select(
        *_PURCHASE_KEY,
        "event_ts",
        F.col("match_ts").alias("previous_ts"),
        seconds_between("match_ts", "event_ts").alias("seconds_apart"),
    )
    return double_charges.distinct()


def _get_successful_charges(payments: DataFrame) -> DataFrame:
    charges = payments.filter(is_success() & F.col("amount").isNotNull())
    return charges.select(*_PURCHASE_KEY, F.col("event_ts").alias("match_ts"))
