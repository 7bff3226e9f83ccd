"""Streaming aggregations for rollout success rates and per-provider incidents.

No watermark is set, so late payments are never dropped. The state holds two counters per window
and segment, so it grows with elapsed time rather than with payment volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbell.functions.clock import BUCKET_SECONDS, MINUTE, bucket_start, utc_date
from tollbell.functions.measures import rounded_success_rate, success_counts
from tollbell.functions.scoring import Z_THRESHOLD, is_below_with_tolerance
from tollbell.operators.anomalies import score_success_rates
from tollbell.operators.incidents import group_into_incidents
from tollbell.schemas import columns
from tollbell.sources.scratch import cached
from tollbell.streaming.base import MergedTable

_WINDOW_SCHEMA = columns(window_start="timestamp!", window_end="timestamp!")
_PROVIDER_KEY = columns(provider="string")


class RolloutRates(MergedTable):
    """Success rate per platform and app version over a window that slides by one bucket."""

    key = columns(_WINDOW_SCHEMA, platform="string", app_version="string")
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, window_seconds: int = 15 * MINUTE
    ) -> None:
        super().__init__(spark, folder)
        self.length = window_seconds
        schema = columns(
            self.key, attempts="bigint", success="bigint", pay_success_rate="double"
        )
        self.table = self.time_table("rollout_rates", schema, "window_start")

    def changes(self, payments: DataFrame) -> DataFrame:
        window = F.window(
            "event_ts", f"{self.length} seconds", f"{BUCKET_SECONDS} seconds"
        )
        counts = payments.groupBy(window, "platform", "app_version").agg(
            *success_counts()
        )
        bounds = {
            "window_start": F.col("window.start"),
            "window_end": F.col("window.end"),
        }
        return (
            counts.select("*", rounded_success_rate())
            .withColumns(bounds)
            .drop("window")
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch, self.key.names)


class ProviderIncidents(MergedTable):
    """Incidents of consecutive buckets where a provider's success rate is anomalously low.

    Each provider is scored against its own baseline. Late payments can flag or clear any bucket,
    which may create, extend, merge, split or delete an incident. Only incidents that end at or
    after the start of the earliest changed bucket are recomputed.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        baseline: DataFrame,
        threshold: float = Z_THRESHOLD,
    ) -> None:
        super().__init__(spark, folder)
        self.baseline = baseline
        self.threshold = threshold
        flags_schema = columns(
            _PROVIDER_KEY,
            bucket_5m="timestamp!",
            z_score="double",
            impact_estimated="double",
        )
        incidents_schema = columns(
            _PROVIDER_KEY,
            _WINDOW_SCHEMA,
            n_buckets="bigint",
            min_z="double",
            estimated_impact="double",
        )
        self.flags = self.time_table("flagged_buckets", flags_schema)
        self.table = self.time_table(
            "provider_incidents", incidents_schema, "window_end"
        )

    def changes(self, payments: DataFrame) -> DataFrame:
        return payments.groupBy(bucket_start(), "provider").agg(*success_counts())

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        earliest_bucket, earliest_day = _get_earliest_time_and_day(
            batch, F.min("bucket_5m")
        )
        if earliest_day is None:
            return
        scores = score_success_rates(batch, self.baseline, by=["provider"])
        flagged = scores.filter(
            is_below_with_tolerance(F.col("z_score"), -self.threshold)
        )
        self.flags.replace_where(batch.select("provider", "bucket_5m"), flagged)
        self._redo_incidents(earliest_bucket, earliest_day)

    def _redo_incidents(self, earliest_bucket: Column, earliest_day: str) -> None:
        self.table.recover()
        is_affected = F.col("window_end") >= earliest_bucket
        partitions = self.table.partitions_since(earliest_day)
        affected_incidents = self.table.read(partitions).filter(is_affected)
        start_ts, start_day = _get_earliest_time_and_day(
            affected_incidents, F.least(F.min("window_start"), earliest_bucket)
        )
        flagged = self.flags.read(self.flags.partitions_since(start_day))
        incidents = group_into_incidents(
            flagged.filter(F.col("bucket_5m") >= start_ts), ["provider"]
        )
        with cached(incidents.filter(is_affected)) as recomputed:
            self.table.rewrite(
                partitions | self.table.partitions_of(recomputed),
                lambda existing: existing.filter(~is_affected).unionByName(recomputed),
            )


def _get_earliest_time_and_day(
    df: DataFrame, min_ts_expr: Column
) -> tuple[Column, str | None]:
    """Evaluate a timestamp aggregate and return it as a literal column and a UTC date string."""
    micros, day = df.agg(
        F.unix_micros(min_ts_expr), utc_date(min_ts_expr).cast("string")
    ).first()
    return F.timestamp_micros(F.lit(micros)), day
