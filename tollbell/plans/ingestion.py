"""Jobs that ingest raw messages and run data quality checks on the fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollbell.functions.clock import ALLOWED_LATENESS
from tollbell.operators import messages, quality
from tollbell.schemas import GAME_EVENTS, LANDING_RECORDS, PAYMENTS
from tollbell.sources.feeds import RECORD_KEY, FeedLoader, get_quarantine_table
from tollbell.sources.inputs import read_input
from tollbell.sources.outputs import OutputFolder
from tollbell.sources.scratch import materialize


def ingest_payments(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Merge valid payment messages into a typed table and quarantine the invalid ones."""
    loader = FeedLoader(spark, OutputFolder(spark, out_dir).root, "payments")
    loader.load(read_input(spark, data_dir, LANDING_RECORDS))
    return loader.tables["payments"].read()


def quarantine_records(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Quarantine messages that fail schema validation, with the reason, for repair and replay."""
    validated_messages = messages.validate_messages(
        read_input(spark, data_dir, LANDING_RECORDS)
    )
    quarantine = get_quarantine_table(spark, OutputFolder(spark, out_dir).root)
    quarantine.insert_new(
        materialize(messages.get_rejected_records(validated_messages)), RECORD_KEY.names
    )
    return quarantine.read()


def replay_quarantine(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Load both feeds, then replay the rejected messages that can be repaired unambiguously.

    Returns the outcome for each quarantined record: accepted, or the reason it is still rejected.
    The same results are written to the `replays` folder along with the original payloads.
    """
    output_folder = OutputFolder(spark, out_dir)
    loader = FeedLoader(spark, output_folder.root)
    loader.load(read_input(spark, data_dir, LANDING_RECORDS))
    return output_folder.replace("replays", loader.replay()).drop(
        "replayed", "original_payload"
    )


def dedupe_payments(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write deduplicated payments, since redelivered rows inflate attempts and revenue."""
    deduped_payments = quality.dedupe_payments(read_input(spark, data_dir, PAYMENTS))
    return OutputFolder(spark, out_dir).replace("distinct_payments", deduped_payments)


def payment_quality_checks(
    spark: SparkSession, data_dir: str, *, currency: str = "USD"
) -> DataFrame:
    """Count payments with an invalid status, code, amount or dimension, per day and provider."""
    return quality.check_payment_quality(
        read_input(spark, data_dir, PAYMENTS), currency
    )


def late_row_audit(
    spark: SparkSession, data_dir: str, *, lateness: int = ALLOWED_LATENESS
) -> DataFrame:
    """Count fact rows that arrived after their bucket closed, to identify the days to backfill."""
    tables = {
        table.name: read_input(spark, data_dir, table)
        for table in (PAYMENTS, GAME_EVENTS)
    }
    return quality.audit_late_rows(tables, lateness)
