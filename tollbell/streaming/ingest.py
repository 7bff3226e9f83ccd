"""Streaming ingestion of raw messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbell.sources.feeds import FeedLoader
from tollbell.streaming.base import MergedTable


class FeedIngest(MergedTable):
    """Loads a feed's valid messages into a typed table and quarantines the invalid ones.

    Messages are deduplicated against stored IDs rather than streaming state, so duplicates are
    dropped however far apart they arrive and no state accumulates.
    """

    def __init__(self, spark: SparkSession, folder: str, feed: str) -> None:
        super().__init__(spark, folder)
        self.loader = FeedLoader(spark, folder, feed)
        self.table = self.loader.tables[feed]

    def changes(self, records: DataFrame) -> DataFrame:
        return records.filter(F.col("feed") == self.loader.feed)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        self.loader.load(batch)
