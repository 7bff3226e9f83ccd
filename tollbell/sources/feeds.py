"""Typed tables for raw message feeds, and a quarantine table for rejected messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbell.operators.messages import (
    FEEDS,
    get_accepted_records,
    validate_messages,
    get_rejected_records,
)
from tollbell.operators.repairs import repair_messages
from tollbell.schemas import columns
from tollbell.session import run_concurrently
from tollbell.sources.files import join_path
from tollbell.sources.folder_table import FolderTable
from tollbell.sources.scratch import cached, materialize

RECORD_KEY = columns(record_id="bigint!")
QUARANTINE_SCHEMA = columns(
    RECORD_KEY, feed="string", reason="string!", payload="string"
)


def get_quarantine_table(spark: SparkSession, folder: str) -> FolderTable:
    """Return the table of rejected payloads, partitioned by reason to allow selective replay."""
    return FolderTable(
        spark,
        join_path(folder, "quarantine"),
        QUARANTINE_SCHEMA,
        "reason",
        F.col("reason"),
    )


class FeedLoader:
    """Loads messages into per-feed tables, partitioned by event day and deduplicated by record id.

    If `feed` is given, messages from other feeds are ignored. Otherwise, messages from unknown
    feeds are also quarantined.
    """

    def __init__(
        self, spark: SparkSession, folder: str, feed: str | None = None
    ) -> None:
        self.feed = feed
        self.quarantine = get_quarantine_table(spark, folder)
        self.tables = {
            name: FolderTable.by_day(
                spark,
                join_path(folder, name),
                columns(RECORD_KEY, FEEDS[name].schema),
                "event_ts",
            )
            for name in ([feed] if feed else FEEDS)
        }

    def load(self, records: DataFrame) -> None:
        """Insert new records. The load is idempotent, so it is safe to retry after a failure."""
        feed_records = (
            records.filter(F.col("feed") == self.feed) if self.feed else records
        )
        validated = validate_messages(feed_records, list(self.tables))
        rejected_payload = F.when(F.col("reason").isNotNull(), F.col("payload"))
        with cached(validated.withColumn("payload", rejected_payload)) as parsed:
            self._insert(parsed, (self.quarantine, get_rejected_records(parsed)))

    def replay(self) -> DataFrame:
        """Repair quarantined records, insert those now valid, and return every record's outcome.

        The originals stay in quarantine, so a second replay returns the same result.
        """
        original_cols = {
            "old_reason": F.col("reason"),
            "original_payload": F.col("payload"),
        }
        repaired = repair_messages(self.quarantine.read().withColumns(original_cols))
        validated = materialize(validate_messages(repaired))
        self._insert(validated)
        is_replayed = F.col("reason").isNull()
        return validated.select(
            "record_id",
            "feed",
            "old_reason",
            "reason",
            *(
                F.when(is_replayed, F.col(name)).alias(name)
                for name in ("event_ts", "user_id")
            ),
            F.when(is_replayed & (F.col("feed") == "payments"), F.col("amount")).alias(
                "amount"
            ),
            is_replayed.alias("replayed"),
            "original_payload",
        )

    def _insert(
        self, validated: DataFrame, *extra_writes: tuple[FolderTable, DataFrame]
    ) -> None:
        feed_writes = [
            (table, get_accepted_records(validated, feed))
            for feed, table in self.tables.items()
        ]
        insert_args = [
            (table, df, RECORD_KEY.names) for table, df in (*feed_writes, *extra_writes)
        ]
        run_concurrently(validated.sparkSession, FolderTable.insert_new, insert_args)
