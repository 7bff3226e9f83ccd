"""Per-bucket rankings of top error codes and alert causes, updated as late payments arrive."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tollbell.functions.clock import bucket_start
from tollbell.functions.measures import is_failure, success_counts, sum_columns
from tollbell.functions.scoring import Z_THRESHOLD
from tollbell.operators.anomalies import score_success_rates
from tollbell.operators.causes import (
    SLICE_FAMILIES,
    segment_name,
    order_by_excess_failures,
)
from tollbell.operators.joins import first_per_group, explode_slices, top_n_per_group
from tollbell.schemas import DIMENSIONS, columns
from tollbell.sources.scratch import cached
from tollbell.streaming.base import MergedTable


class RankedBuckets(MergedTable):
    """Base class that accumulates counts per bucket and `cell_key` and re-ranks changed buckets.

    Ranking a bucket also requires its unchanged counts, so all counts are persisted in a table.
    This supports arbitrarily late rows without unbounded growth of the streaming state.
    """

    cell_key: Sequence[str]
    schema: StructType

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        key_types = dict.fromkeys(self.cell_key, "string")
        counts_schema = columns(
            bucket_5m="timestamp!", **key_types, attempts="bigint", success="bigint"
        )
        self.counts = self.time_table("counts", counts_schema)
        self.table = self.time_table("ranking", self.schema)

    @abstractmethod
    def rank(self, counts: DataFrame) -> DataFrame:
        """Return the ranking rows for a set of buckets, given their complete counts."""

    def changes(self, payments: DataFrame) -> DataFrame:
        return payments.select(bucket_start(), *self.cell_key, "payment_status")

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        group_keys = ["bucket_5m", *self.cell_key]
        with cached(batch.groupBy(*group_keys).agg(*success_counts())) as batch_counts:

            def add_batch_counts(existing: DataFrame) -> DataFrame:
                return (
                    existing.unionByName(batch_counts)
                    .groupBy(*group_keys)
                    .agg(*sum_columns("attempts", "success"))
                )

            partitions = self.counts.partitions_of(batch_counts)
            self.counts.rewrite(partitions, add_batch_counts, batch_id)
            changed_buckets = batch_counts.select("bucket_5m").distinct()
            updated_counts = self.counts.read(partitions).join(
                changed_buckets, "bucket_5m", "left_semi"
            )
            self.table.replace_where(changed_buckets, self.rank(updated_counts))


class TopErrors(RankedBuckets):
    """Top `n` error codes per bucket, with their share of its failures that have an error code."""

    cell_key = ("error_code",)
    schema = columns(
        bucket_5m="timestamp!",
        rank="int!",
        error_code="string",
        cnt="bigint",
        share="double",
    )

    def __init__(self, spark: SparkSession, folder: str, n: int = 3) -> None:
        super().__init__(spark, folder)
        self.n = n

    def changes(self, payments: DataFrame) -> DataFrame:
        return super().changes(
            payments.filter(is_failure() & F.col("error_code").isNotNull())
        )

    def rank(self, counts: DataFrame) -> DataFrame:
        share = F.col("attempts") / F.sum("attempts").over(
            Window.partitionBy("bucket_5m")
        )
        error_counts = counts.withColumns({"cnt": F.col("attempts"), "share": share})
        return top_n_per_group(
            error_counts, ["bucket_5m"], [F.desc("cnt"), "error_code"], self.n
        )


class AlertCauses(RankedBuckets):
    """The region and provider slices with the most excess failures in each alerting bucket.

    A bucket's causes are deleted if later payments raise its success rate enough to clear the alert.
    """

    cell_key = DIMENSIONS
    schema = columns(
        bucket_5m="timestamp!",
        family="string!",
        segment="string",
        attempts="bigint",
        excess_failures="double",
    )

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

    def rank(self, counts: DataFrame) -> DataFrame:
        totals = counts.groupBy("bucket_5m").agg(*sum_columns("attempts", "success"))
        alerts = score_success_rates(totals, self.baseline).filter(
            F.col("z_score") < -self.threshold
        )
        alert_counts = counts.join(alerts.select("bucket_5m", "baseline"), "bucket_5m")
        slices = (
            explode_slices(alert_counts, SLICE_FAMILIES, "family")
            .groupBy("bucket_5m", "baseline", "family", "values")
            .agg(*sum_columns("attempts", "success"))
        )
        excess_failures = (
            F.col("attempts") * F.col("baseline") - F.col("success")
        ).alias("excess_failures")
        segments = slices.select(
            "bucket_5m", "family", segment_name(), "attempts", excess_failures
        )
        return first_per_group(
            segments, ["bucket_5m", "family"], order_by_excess_failures("segment")
        )
