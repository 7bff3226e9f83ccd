"""Readers for the input tables, each a Parquet file or directory named `<table>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollbell.schemas import TableSpec
from tollbell.sources.files import StoragePath, join_path


def read_input(spark: SparkSession, data_dir: str, table: TableSpec) -> DataFrame:
    """Read an input table with its declared schema, without schema inference."""
    return spark.read.schema(table.schema).parquet(
        join_path(data_dir, f"{table.name}.parquet")
    )


def read_inputs(
    spark: SparkSession, data_dir: str, *tables: TableSpec
) -> list[DataFrame]:
    """Read several input tables, in the given order."""
    return [read_input(spark, data_dir, table) for table in tables]


def stream_input(
    spark: SparkSession,
    data_dir: str,
    table: TableSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    reader = spark.readStream.schema(table.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    name = f"{table.name}.parquet"
    if StoragePath(spark, data_dir, name).is_file():
        # The file stream source needs a directory or a glob, so match a single file with a glob.
        name = f"{{{name}}}"
    return reader.parquet(join_path(data_dir, name))
