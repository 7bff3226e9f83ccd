"""Base class for streaming tables: storage folder, checkpointing and query lifecycle."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tollbell.session import is_local, scoped_settings
from tollbell.sources.change_log import ChangeLog
from tollbell.sources.files import join_path
from tollbell.sources.folder_table import FolderTable
from tollbell.sources.scratch import cached

# State can exceed the executor heap, and each micro-batch updates only a small part of it.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class MergedTable(ABC):
    """A folder-backed table that a streaming query maintains by merging in each micro-batch.

    Restarting with the same folder resumes from the checkpoint.
    """

    output_mode = "append"
    table: FolderTable | ChangeLog

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder)

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to `merge`."""

    @abstractmethod
    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch. Must be idempotent, as batches are replayed after a failure."""

    def read(self) -> DataFrame:
        """Return the table's current contents."""
        return self.table.read()

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval like "1 minute", or `availableNow` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.changes(*streams)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        writer = writer.option(
            "checkpointLocation", join_path(self.folder, "checkpoint")
        )
        with scoped_settings(
            self.spark,
            _ROCKSDB_STATE_SETTINGS | _get_state_partition_settings(self.spark),
        ):
            return writer.foreachBatch(self._merge_batch).start()

    def run(self, *streams: DataFrame, every: str | None = None) -> DataFrame:
        """Start the query, await termination and return the table's contents."""
        query = self.start(*streams, every=every)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()

    def time_table(
        self, name: str, schema: StructType, ts_col: str = "bucket_5m"
    ) -> FolderTable:
        """Return a table under this folder, partitioned by the date of `ts_col`."""
        return FolderTable.by_day(
            self.spark, join_path(self.folder, name), schema, ts_col
        )

    def _merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Stateful queries disable adaptive query execution, but the merge is a regular batch job.
        with scoped_settings(
            batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            if self.output_mode == "append":
                self.merge(batch, batch_id)
                return
            # Cache the aggregate so that each action does not reload its state. The rebalance drops
            # the batch's sort order, which Spark cannot carry through a self-join of cached rows.
            with cached(batch.hint("rebalance")) as cached_batch:
                self.merge(cached_batch, batch_id)


def _get_state_partition_settings(spark: SparkSession) -> dict[str, str]:
    """Cap shuffle partitions at the core count in local mode, where more bring no benefit.

    Spark never coalesces state partitions.
    """
    conf_key = "spark.sql.shuffle.partitions"
    if not is_local(spark):
        return {}
    return {
        conf_key: str(
            min(int(spark.conf.get(conf_key)), spark.sparkContext.defaultParallelism)
        )
    }
