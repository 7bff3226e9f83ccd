"""Scratch space on shared storage that all executors can access and that survives executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tollbell.session import is_local, scoped_settings
from tollbell.sources.files import StoragePath, join_path


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; if that is unset, one inside the warehouse."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith("file:") and not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return join_path(warehouse_dir, "tollbell-scratch")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary shared folder for the lifetime of the application and return its path."""
    folder = join_path(get_scratch_root(spark), f"tollbell-{uuid.uuid4().hex}")
    StoragePath(spark, folder).make_transient_folder()
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` and truncate their lineage with a checkpoint that survives executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_scratch_root(spark))
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Like `materialize`, but write Parquet, which is compact and supports column pruning.

    Spark deletes the upstream shuffle files as soon as the write completes.
    """
    spark = rows.sparkSession
    folder = join_path(create_scratch_folder(spark), "rows")
    cleanup_settings = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
    }
    with scoped_settings(spark, cleanup_settings):
        rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within the context. Lost cache blocks are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
