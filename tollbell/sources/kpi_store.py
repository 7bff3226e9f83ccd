"""KPI table partitioned by day, supporting late payments and backfills without a full rebuild."""

from __future__ import annotations

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbell.functions.clock import (
    DAY,
    EPOCH,
    MICROS_PER_SECOND,
    Instant,
    bucket_start,
    span_pruning_filter,
    epoch_micros,
    timestamp_literal,
    parse_instant,
)
from tollbell.functions.measures import kpi_sums
from tollbell.operators.joins import prefilter_by_keys, null_safe_join
from tollbell.operators.kpi import aggregate_kpi_cells, compute_kpi_buckets
from tollbell.schemas import DIMENSIONS, GOLD_KPI, KPI_CELL_KEY, columns
from tollbell.sources.files import JsonStateFile, StoragePath
from tollbell.sources.folder_table import FolderTable
from tollbell.sources.scratch import cached

SCHEMA = columns(GOLD_KPI.schema, merge_action="string")


class KpiStore:
    """KPI cells with a `merge_action`: `kept` from a build, `inserted` or `updated` from a merge."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = FolderTable.by_day(spark, path, SCHEMA, "bucket_5m")
        self._built_marker = StoragePath(spark, path, "_BUILT")
        self._progress = JsonStateFile(spark, path, "_progress")

    def is_built(self) -> bool:
        """Return whether a full build has completed."""
        return self._built_marker.is_file()

    def read(self) -> DataFrame:
        """Return the stored KPI cells."""
        return self.table.read()

    def build(self, payments: DataFrame) -> None:
        """Rebuild and overwrite the whole table."""
        self.table.overwrite(_build_kpi_cells(payments))
        self._built_marker.write_text("")

    def catch_up(self, payments: DataFrame, initial_since: Instant) -> None:
        """Merge payments ingested since the saved high-water mark, or `initial_since` if none."""
        since = self._progress.read().get("since", initial_since)
        new_payments = payments.filter(F.col("ingest_ts") >= timestamp_literal(since))
        max_ingest_micros = new_payments.agg(F.unix_micros(F.max("ingest_ts"))).first()[
            0
        ]
        if max_ingest_micros is not None:
            self.merge_arrivals(payments, since)
            self._progress.write(
                {"since": str(EPOCH + timedelta(microseconds=max_ingest_micros + 1))}
            )

    def merge_arrivals(self, payments: DataFrame, since: Instant) -> None:
        """Recompute the cells affected by payments ingested at or after `since`.

        Distinct payer counts are not additive, so each affected cell is recomputed from all of its
        payments. This also makes the merge idempotent.
        """
        is_new = F.col("ingest_ts") >= timestamp_literal(since)
        with cached(
            payments.filter(is_new).select(bucket_start(), *DIMENSIONS).distinct()
        ) as affected_keys:
            days = self.table.partitions_of(affected_keys)
            if not days:
                return
            candidates = _prefilter_by_days(payments, days).select("*", bucket_start())
            candidates = prefilter_by_keys(
                candidates, affected_keys.select("bucket_5m").distinct()
            )
            action = F.when(F.bool_and("is_new"), "inserted").otherwise("updated")
            payer_totals = candidates.groupBy(*KPI_CELL_KEY.names, "user_id").agg(
                *kpi_sums(), F.bool_and(is_new).alias("is_new")
            )
            affected_totals = null_safe_join(
                payer_totals, affected_keys, KPI_CELL_KEY.names, "left_semi"
            )
            cells = aggregate_kpi_cells(
                affected_totals, DIMENSIONS, action.alias("merge_action")
            )
            self.table.replace_where(affected_keys, cells)

    def rebuild_days(
        self, payments: DataFrame, first_day: Instant, last_day: Instant
    ) -> None:
        """Rebuild an inclusive range of UTC days, leaving other partitions untouched."""
        first = parse_instant(first_day).date()
        last = parse_instant(last_day).date()
        if first > last:
            raise ValueError(f"The first day, {first}, is after the last, {last}")
        days = [str(first + timedelta(days=n)) for n in range((last - first).days + 1)]
        self.table.replace_partitions(
            days, _build_kpi_cells(_prefilter_by_days(payments, days))
        )


def _build_kpi_cells(payments: DataFrame) -> DataFrame:
    return compute_kpi_buckets(payments).withColumn("merge_action", F.lit("kept"))


def _prefilter_by_days(payments: DataFrame, days: Collection[str]) -> DataFrame:
    """Filter payments to the given days. May return a superset if the days are not consecutive."""
    spans = [
        (start, start + DAY * MICROS_PER_SECOND) for start in map(epoch_micros, days)
    ]
    return payments.filter(span_pruning_filter("event_ts", spans))
