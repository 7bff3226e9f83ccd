"""SparkSession configuration and concurrent execution of actions within a session."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These do not affect results. They improve performance, reduce clutter and keep timestamps readable.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. `master` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("tollbell")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    current = {key: spark.conf.get(key, None) for key in settings}
    to_restore = {
        key: value for key, value in current.items() if value != settings[key]
    }
    for key in to_restore:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key, value in to_restore.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def enable_timestamp_stats(spark: SparkSession) -> AbstractContextManager[None]:
    """Write Parquet timestamps with min/max statistics, which Spark's default encoding lacks."""
    return scoped_settings(
        spark, {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
    )


def run_concurrently(
    spark: SparkSession, action: Callable, arg_tuples: Iterable[tuple]
) -> list:
    """Run `action` once per argument tuple in a thread pool, so cores do not idle between jobs.

    Waits for all calls to finish, then returns their results or raises the first failure.
    """
    # Set this once up front: concurrent writes would otherwise race to set and restore it.
    with enable_timestamp_stats(spark), ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), *args)
            for args in arg_tuples
        ]
    return [future.result() for future in futures]
