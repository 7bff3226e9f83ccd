"""Job outputs stored as Parquet folders and overwritten in full."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollbell.session import enable_timestamp_stats, run_concurrently
from tollbell.sources.files import StoragePath, join_path
from tollbell.sources.scratch import create_scratch_folder


class OutputFolder:
    """Root folder for a job's outputs. Defaults to a scratch folder if no path is given."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.root = str(path) if path else create_scratch_folder(spark)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return join_path(self.root, name)

    def replace(
        self, name: str, df: DataFrame, split_by: str | None = None
    ) -> DataFrame:
        """Overwrite the named output with `df` and return the written data.

        If `split_by` is set, the output is partitioned by that column. Rebalancing writes a small
        partition as one file and spreads a large one across many tasks.
        """
        if split_by:
            writer = df.hint("rebalance", split_by).write.partitionBy(split_by)
        else:
            writer = df.write
        with enable_timestamp_stats(df.sparkSession):
            writer.option("partitionOverwriteMode", "static").parquet(
                self.path(name), "overwrite"
            )
        return self._read_like(name, df)

    def replace_all(self, **outputs: DataFrame) -> list[DataFrame]:
        """Overwrite independent outputs concurrently and return the written data in order."""
        return run_concurrently(self.spark, self.replace, outputs.items())

    def store_once(self, name: str, df: DataFrame) -> DataFrame:
        """Return the named output, computing and writing `df` only if no complete output exists."""
        if StoragePath(self.spark, self.path(name), "_SUCCESS").is_file():
            return self._read_like(name, df)
        return self.replace(name, df)

    def _read_like(self, name: str, df: DataFrame) -> DataFrame:
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(*df.columns)
        )
