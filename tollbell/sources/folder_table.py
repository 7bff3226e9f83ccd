"""Merge operations on a partitioned Parquet directory, using dynamic partition overwrite.

Parquet has no MERGE, so each change reads and rewrites only the affected partitions.
Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import json
import secrets
import uuid
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tollbell.functions.clock import span_pruning_filter, utc_date, add_seconds
from tollbell.operators.joins import null_safe_join
from tollbell.session import enable_timestamp_stats
from tollbell.sources.files import StoragePath, join_path

_STAGING_DIR = "_staging"


class FolderTable:
    """A path-based Parquet table partitioned by an expression over its columns.

    Partitions are identified by the expression's value as a string. They are days or a fixed
    number of shards, so the partition list does not grow with the row count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_col: str,
        partition_expr: Column,
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self._label = partition_col
        self._partition = partition_expr

    @classmethod
    def by_day(
        cls, spark: SparkSession, path: str, schema: StructType, ts_col: str
    ) -> FolderTable:
        """Return a table partitioned by the UTC date of a timestamp column."""
        return cls(spark, path, schema, "day", utc_date(ts_col))

    @classmethod
    def by_hash(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key_col: str,
        num_shards: int,
    ) -> FolderTable:
        """Return a table hash-partitioned by `key_col`. The number of shards must never change."""
        return cls(
            spark, path, schema, "shard", F.pmod(F.xxhash64(key_col), F.lit(num_shards))
        )

    def partitions(self) -> set[str]:
        """Return the existing partition values."""
        prefix = f"{self._label}="
        names = StoragePath(self.spark, self.path).children()
        return {name.removeprefix(prefix) for name in names if name.startswith(prefix)}

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of the rows in `df`."""
        values = df.select(self._partition.alias("value")).distinct()
        return {
            row[0] for row in values.select(F.col("value").cast("string")).collect()
        }

    def partitions_since(self, first_day: str) -> set[str]:
        """Return the existing day partitions on or after `first_day`."""
        return {partition for partition in self.partitions() if partition >= first_day}

    def batch_sizes(self, partition: str) -> tuple[dict[int, int], int]:
        """Return a partition's size in bytes per batch, and the total size of its other files."""
        sizes = StoragePath(self.spark, self._folder(partition)).child_sizes()
        batch_dirs = [name for name in sizes if name.startswith("batch=")]
        size_by_batch = {
            int(name.removeprefix("batch=")): sizes.pop(name) for name in batch_dirs
        }
        return size_by_batch, sum(sizes.values())

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, or only the given partitions without listing files in the others."""
        existing = self.partitions()
        selected = existing if partitions is None else existing.intersection(partitions)
        if not selected:
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(0).select(*null_cols).limit(0)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        # A partition may mix data files and batch directories, which breaks partition discovery.
        reader = reader.option(
            "recursiveFileLookup", self._label not in self.schema.names
        )
        return reader.parquet(*map(self._folder, sorted(selected))).select(
            *self.schema.names
        )

    def read_around(
        self, ts_col: str, timestamps: DataFrame, before: int = 0, after: int = 0
    ) -> DataFrame:
        """Read a superset of the rows within `before`/`after` seconds of any of `timestamps`.

        The table must be partitioned by the day of `ts_col`. Files outside the range are skipped.
        """
        (col_name,) = timestamps.columns
        start = add_seconds(F.min(col_name), -before)
        end = add_seconds(F.max(col_name), after)
        span_aggs = (
            F.sequence(utc_date(start), utc_date(end))
            .cast("array<string>")
            .alias("days"),
            F.unix_micros(start).alias("first"),
            F.unix_micros(end).alias("last"),
        )
        spans = (
            timestamps.dropna()
            .groupBy(utc_date(col_name))
            .agg(*span_aggs)
            .drop("day")
            .collect()
        )
        df = self.read({day for span in spans for day in span.days})
        return df.filter(
            span_pruning_filter(ts_col, [(span.first, span.last + 1) for span in spans])
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table."""
        self._write(df, "overwrite", overwrite_mode="static")

    def append(self, df: DataFrame) -> None:
        """Append rows. Not idempotent: a repeated call writes duplicates."""
        self._write(df, "append")

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append rows in per-batch subdirectories, so a replayed batch overwrites its own files."""
        self._write(df, "overwrite", batch_id=batch_id)

    def insert_new(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Insert rows whose key does not exist yet. A key must always map to the same partition.

        The first key column must not be null. Files outside its range are skipped, so the
        lookup stays cheap on a large table if that column increases over time.
        """
        if self.partitions():
            min_key, max_key = (
                df.agg(agg_fn(key_cols[0])).scalar() for agg_fn in (F.min, F.max)
            )
            in_range = F.col(key_cols[0]).between(min_key, max_key)
            existing_df = self.read(self.partitions_of(df)).filter(in_range)
            df = null_safe_join(
                df, existing_df.select(*key_cols), key_cols, "left_anti"
            )
        self.append(df)

    def upsert(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Replace existing rows that match `df` on `key_cols`, and insert the rest."""
        self.replace_where(df.select(*key_cols), df)

    def replace_where(self, delete_keys: DataFrame, df: DataFrame) -> None:
        """Delete existing rows that match `delete_keys` on all its columns, and insert `df`.

        Matching is null-safe. `delete_keys` must determine the partition and cover all of `df`.
        """
        self.recover()
        if not self.partitions():
            self.append(df)
            return

        def merge(existing_df: DataFrame) -> DataFrame:
            unmatched_df = null_safe_join(
                existing_df, delete_keys, delete_keys.columns, "left_anti"
            )
            return unmatched_df.unionByName(df.select(*self.schema.names))

        self.rewrite(self.partitions_of(delete_keys), merge)

    def replace_partitions(self, partitions: Collection[str], df: DataFrame) -> None:
        """Overwrite the given partitions with `df`, truncating any for which it has no rows."""
        self.rewrite(partitions, lambda existing_df: df)

    def rewrite(
        self,
        partitions: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        change_id: str | int | None = None,
    ) -> None:
        """Rewrite the given partitions by applying `transform` to their existing rows.

        Spark swaps partitions one at a time, so the new rows are fully staged first: the next
        rewrite completes an interrupted one from that copy. Repeating the latest `change_id`
        is a no-op, which makes additive updates safe to replay.
        """
        change_id = uuid.uuid4().hex if change_id is None else str(change_id)
        if self.recover() == change_id or not partitions:
            return
        updated_df = transform(self.read(partitions)).select(*self.schema.names)
        updated_df.write.parquet(
            join_path(self.path, _STAGING_DIR, "rows"), "overwrite"
        )
        self._marker("staged").write_text(json.dumps([change_id, sorted(partitions)]))
        self.recover()

    def recover(self) -> str | None:
        """Publish the staged change if it is still pending, and return its id."""
        try:
            change_id, partitions = json.loads(self._marker("staged").read_text())
        except json.JSONDecodeError:
            # The marker is missing or truncated, so no partition has been swapped for this change.
            return None
        if self._marker("published").read_text() != change_id:
            self._publish(partitions)
            self._marker("published").write_text(change_id)
        return change_id

    def _publish(self, partitions: Collection[str]) -> None:
        staged_df = self.spark.read.schema(self.schema).parquet(
            join_path(self.path, _STAGING_DIR, "rows")
        )
        replaced_partitions = self.partitions().intersection(partitions)
        self._write(staged_df, "overwrite")
        if replaced_partitions:
            # Dynamic overwrite skips partitions with no new rows, so truncate those explicitly.
            for partition in replaced_partitions - self.partitions_of(staged_df):
                staged_df.limit(0).write.parquet(self._folder(partition), "overwrite")

    def _write(
        self,
        df: DataFrame,
        mode: str,
        overwrite_mode: str = "dynamic",
        batch_id: int | None = None,
    ) -> None:
        partition_cols = {self._label: self._partition}
        if batch_id is not None:
            partition_cols["batch"] = F.lit(batch_id)
        output_df = (
            df.select(*self.schema.names)
            .withColumns(partition_cols)
            .hint("rebalance", self._label)
        )
        writer = output_df.write.partitionBy(*partition_cols).option(
            "partitionOverwriteMode", overwrite_mode
        )
        # Randomize the attempt id, or Hadoop would also commit files left by a killed writer.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        with enable_timestamp_stats(df.sparkSession):
            writer.parquet(self.path, mode)

    def _folder(self, partition: str) -> str:
        return join_path(self.path, f"{self._label}={partition}")

    def _marker(self, name: str) -> StoragePath:
        return StoragePath(self.spark, self.path, _STAGING_DIR, name)
