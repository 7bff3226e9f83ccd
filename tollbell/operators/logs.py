"""Match the payment service's free-text log entries to failed payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollbell.functions.measures import is_failure
from tollbell.functions.text import first_line, normalize_message
from tollbell.operators.asof import nearest_join
from tollbell.operators.skew import expand_copies

LOG_MATCH_SECONDS = 5


def failure_log_match(
    payments: DataFrame, logs: DataFrame, within: int = LOG_MATCH_SECONDS
) -> DataFrame:
    """Match each failed payment to the player's nearest log entry, at most `within` seconds away.

    Logs carry no payment ID to join on. Ties are broken by the lowest `log_id`, and one entry may
    match several payments.
    """
    failures = payments.filter(is_failure()).select(
        "event_ts", "user_id", "provider", "error_code", "amount"
    )
    return expand_copies(with_nearest_log_entry(failures, logs, within))


def with_nearest_log_entry(
    payments: DataFrame, logs: DataFrame, within: int = LOG_MATCH_SECONDS
) -> DataFrame:
    """Add the nearest entry's `log_id` and `message_summary`, plus the duplicate count `copies`."""
    log_entries = logs.filter(F.col("user_id").isNotNull()).select(
        "user_id",
        F.col("log_ts").alias("match_ts"),
        F.struct("log_id", first_line("message").alias("message_summary")).alias(
            "match"
        ),
    )
    joined = nearest_join(payments, log_entries, ["user_id"], within=within)
    return joined.select(*payments.columns, "match.*", "copies")


def summarize_failure_messages(logs: DataFrame) -> DataFrame:
    """Return entry and user counts and first and last timestamps per error code and message pattern."""
    return logs.groupBy(
        "error_code", normalize_message("message").alias("pattern")
    ).agg(
        F.count("*").alias("entries"),
        F.count_distinct("user_id").alias("users"),
        F.min("log_ts").alias("first_ts"),
        F.max("log_ts").alias("last_ts"),
        F.min("log_id").alias("example_log_id"),
    )
