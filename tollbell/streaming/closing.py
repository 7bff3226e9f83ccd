"""KPI cells and alerts that are published when their bucket closes.

A payment is counted unless it was ingested `lateness` seconds or more after its bucket ended. This
depends only on the row itself, so it is independent of batching. A bucket closes once a counted
payment's event time is `lateness` seconds past the end of the bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbell.functions.clock import (
    ALLOWED_LATENESS,
    BUCKET_SECONDS,
    is_late_arrival,
    bucket_start,
)
from tollbell.functions.measures import kpi_sums, rounded_success_rate, is_success
from tollbell.functions.scoring import Z_THRESHOLD
from tollbell.operators.anomalies import (
    join_baseline,
    score_against_baseline,
    aggregate_metrics,
)
from tollbell.operators.joins import prefilter_by_keys, null_safe_join
from tollbell.operators.skew import aggregate_in_bounded_partitions
from tollbell.schemas import (
    GOLD_ANOMALY,
    GOLD_KPI,
    KPI_CELL_KEY,
    SILVER_PAYMENTS,
    TableSpec,
    columns,
)
from tollbell.sources.change_log import BatchLog, numbered
from tollbell.sources.files import StoragePath, join_path
from tollbell.sources.scratch import materialize
from tollbell.streaming.base import MergedTable

ALERT_KEY = ["bucket_5m", "metric"]


def update_running_cells(
    log: BatchLog, payments: DataFrame, batch_id: int, *extra_aggs: Column
) -> DataFrame:
    """Append a batch to the payment log and return the current values of the affected KPI cells.

    Distinct payer counts are not additive, and keyed state would cost a lookup and a write per
    payer per cell. The batch's buckets are therefore recomputed, along with any `extra_aggs`.
    """

    def aggregate_cells(partitioned_df: DataFrame) -> DataFrame:
        payer_count = F.count_distinct("user_id") + F.bool_or(F.isnull("user_id")).cast(
            "bigint"
        )
        return partitioned_df.groupBy(*KPI_CELL_KEY.names).agg(
            *kpi_sums(),
            rounded_success_rate(F.count_if(is_success()), F.count("*")),
            payer_count.alias("dau_5m"),
            F.max("version").alias("version"),
            *extra_aggs,
        )

    log.files.recover()
    was_empty = not log.files.partitions()
    log.record(payments, batch_id)
    if was_empty:
        candidates = log.files.read().select("*", bucket_start())
    else:
        buckets = materialize(payments.select(bucket_start()).distinct())
        payments_in_range = log.files.read_around(
            "event_ts", buckets, after=BUCKET_SECONDS
        )
        candidates = prefilter_by_keys(
            payments_in_range.select("*", bucket_start()), buckets
        )
    cells = aggregate_in_bounded_partitions(
        candidates, KPI_CELL_KEY.names, aggregate_cells
    )
    return materialize(cells.filter(F.col("version") == batch_id).drop("version"))


class RetractedAlerts:
    """Side table of the alerts that a streaming table published and later retracted."""

    def __init__(self, alerts_table: MergedTable) -> None:
        schema = columns(alerts_table.table.schema, withdrawn_in_batch="bigint")
        self.table = alerts_table.time_table("withdrawn_alerts", schema)

    def record(
        self, old_alerts: DataFrame, new_alerts: DataFrame, batch_id: int
    ) -> None:
        """Record the alerts that a batch retracts. Must be called before they are overwritten."""
        retracted = old_alerts.join(new_alerts, ALERT_KEY, "left_anti")
        with_batch_id = retracted.withColumn(
            "withdrawn_in_batch", F.lit(batch_id).cast("bigint")
        )
        self.table.append_batch(with_batch_id, batch_id)


class ClosedBucketTable(MergedTable):
    """Appends each bucket's result on close, from running sums with a `newest` event time column.

    A watermark would drop a counted payment whose file arrives after its bucket has closed. Here,
    such a payment corrects the published rows. Only the sums of open buckets are buffered in files.
    """

    result: TableSpec
    result_key: Sequence[str]
    sums_key: Sequence[str]

    def __init__(
        self, spark: SparkSession, folder: str, lateness: int = ALLOWED_LATENESS
    ) -> None:
        super().__init__(spark, folder)
        self.lateness = lateness
        self.table = self.time_table(self.result.name, self.result.schema)

    def counted(self, payments: DataFrame) -> DataFrame:
        """Return the payments that arrived within the allowed lateness."""
        return payments.filter(~is_late_arrival(self.lateness))

    def finish(self, sums: DataFrame) -> DataFrame:
        """Convert running sums to result rows."""
        return sums

    def correct(self, sums: DataFrame, batch_id: int) -> None:
        """Replace the published rows whose sums have changed."""
        self.table.replace_where(sums.select(*self.sums_key), self.finish(sums))

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        old_cutoff, new_cutoff = self._advance(
            batch_id, batch.agg(F.max("newest")).first()[0]
        )
        if new_cutoff is None:
            return
        bucket_epoch = F.unix_seconds("bucket_5m")
        unpublished = batch
        if old_cutoff is not None:
            if not (late_sums := batch.filter(bucket_epoch < old_cutoff)).isEmpty():
                self.correct(late_sums, batch_id)
            reader = self.spark.read.schema(batch.schema)
            buffered_sums = reader.parquet(self._left_by(batch_id - 1, "sums"))
            unchanged = null_safe_join(buffered_sums, batch, self.sums_key, "left_anti")
            unpublished = batch.filter(bucket_epoch >= old_cutoff).unionByName(
                unchanged
            )
        open_sums = unpublished.filter(bucket_epoch >= new_cutoff)
        open_sums.write.parquet(self._left_by(batch_id, "sums"), "overwrite")
        self.table.insert_new(
            self.finish(unpublished.filter(bucket_epoch < new_cutoff)), self.result_key
        )

    def _advance(
        self, batch_id: int, max_event_time: int | None
    ) -> tuple[int | None, int | None]:
        """Advance the cutoff (first open bucket); return its old and new values in epoch seconds."""
        previous_path, current_path = (
            StoragePath(self.spark, self._left_by(n, "first"))
            for n in (batch_id - 1, batch_id)
        )
        old_cutoff = new_cutoff = (
            int(text) if (text := previous_path.read_text()) else None
        )
        if max_event_time is not None:
            batch_cutoff = (
                (max_event_time - self.lateness) // BUCKET_SECONDS * BUCKET_SECONDS
            )
            new_cutoff = (
                batch_cutoff if old_cutoff is None else max(old_cutoff, batch_cutoff)
            )
        current_path.write_text("" if new_cutoff is None else str(new_cutoff))
        return old_cutoff, new_cutoff

    def _left_by(self, batch_id: int, name: str) -> str:
        """Return a batch's state path. Even and odd batches alternate so replays see prior state."""
        return join_path(self.folder, "open_buckets", str(batch_id % 2), name)


class KpiBuckets(ClosedBucketTable):
    """KPI cells for closed buckets, with exact distinct payer counts."""

    result = GOLD_KPI
    result_key = sums_key = KPI_CELL_KEY.names

    def __init__(
        self, spark: SparkSession, folder: str, lateness: int = ALLOWED_LATENESS
    ) -> None:
        super().__init__(spark, folder, lateness)
        facts_schema = numbered(SILVER_PAYMENTS.schema)
        self.payments = BatchLog(
            self.time_table("counted_payments", facts_schema, "event_ts")
        )

    def changes(self, payments: DataFrame) -> DataFrame:
        return self.counted(payments)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        super().merge(
            update_running_cells(self.payments, batch, batch_id, _max_event_time()),
            batch_id,
        )


class Alerts(ClosedBucketTable):
    """Alerts for closed buckets whose success rate or revenue is below a stored seasonal baseline."""

    output_mode = "update"

    result = GOLD_ANOMALY
    result_key = ALERT_KEY
    sums_key = ("bucket_5m",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        baseline: DataFrame,
        lateness: int = ALLOWED_LATENESS,
        threshold: float = Z_THRESHOLD,
    ) -> None:
        super().__init__(spark, folder, lateness)
        self.baseline = baseline
        self.threshold = threshold
        self.withdrawals = RetractedAlerts(self)

    def changes(self, payments: DataFrame) -> DataFrame:
        return (
            self.counted(payments)
            .groupBy(bucket_start())
            .agg(*kpi_sums(), _max_event_time())
        )

    def finish(self, sums: DataFrame) -> DataFrame:
        with_baseline = join_baseline(aggregate_metrics(sums), self.baseline)
        return score_against_baseline(with_baseline, threshold=self.threshold).filter(
            "is_anomaly"
        )

    def correct(self, sums: DataFrame, batch_id: int) -> None:
        self.table.recover()
        published = self.table.read(self.table.partitions_of(sums))
        affected_alerts = published.join(sums, "bucket_5m", "left_semi")
        self.withdrawals.record(affected_alerts, self.finish(sums), batch_id)
        super().correct(sums, batch_id)


def _max_event_time() -> Column:
    return F.max(F.unix_seconds("event_ts")).alias("newest")
