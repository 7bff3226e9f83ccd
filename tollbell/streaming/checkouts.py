"""Streaming checkout tables: per-player failure bursts and purchase attempt outcomes.

Spark's session windows and stream-stream outer joins require a watermark and drop late data.
Payments can arrive days late and must all be counted, so these jobs persist their history without
a watermark. Each batch processes only its own players and appends only rows it may have changed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollbell.functions.clock import MINUTE, utc_date, period_number, add_seconds
from tollbell.functions.measures import is_failure, is_success
from tollbell.operators.checkouts import (
    PAYMENT_MATCH_SECONDS,
    match_attempts_to_payments,
    get_purchase_attempts,
)
from tollbell.operators.joins import prefilter_by_keys, null_safe_join
from tollbell.schemas import columns
from tollbell.sources.change_log import BatchLog, ChangeLog, numbered, versioned
from tollbell.sources.scratch import cached, materialize
from tollbell.streaming.base import MergedTable

_PLAYER_KEY = columns(user_id="string!")
_PAYMENT_OUTCOME_SCHEMA = columns(_PLAYER_KEY, payment_ts="timestamp!", paid="boolean!")

# A failure run: first and last epoch microsecond, failure count, count and sum of non-null amounts.
_FAILURE_RUN_SCHEMA = "first long, last long, failures long, priced long, amount double"


class FailureBursts(MergedTable):
    """Per-player runs of at least `min_failures` failures, each at most `gap` seconds apart.

    A second table also stores shorter runs, since a late failure can extend or merge them. It is
    partitioned by run end date, so a batch can prune the days before its earliest failure.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap: int = 5 * MINUTE,
        min_failures: int = 3,
    ) -> None:
        super().__init__(spark, folder)
        self.gap = gap
        self.min_failures = min_failures
        key = columns(_PLAYER_KEY, first_ts="timestamp!")
        schema = columns(
            key, last_ts="timestamp!", failures="bigint", failed_amount="double"
        )
        bursts_table = self.time_table("failure_bursts", versioned(schema), "first_ts")
        self.table = ChangeLog(bursts_table, key.names)
        runs_table = self.time_table("failure_runs", versioned(schema), "last_ts")
        self.runs = ChangeLog(runs_table, ["user_id", "last_ts"])

    def changes(self, payments: DataFrame) -> DataFrame:
        partial_runs = _preaggregate_failure_runs(payments, self.gap).filter(
            F.isnotnull("first")
        )
        return partial_runs.select(
            "user_id",
            F.timestamp_micros("first").alias("first_ts"),
            F.timestamp_micros("last").alias("last_ts"),
            "failures",
            F.when(F.col("priced") > 0, F.col("amount")).alias("failed_amount"),
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        old_runs = batch.limit(0)
        self.runs.files.recover()
        if self.runs.files.partitions():
            batch = materialize(batch)
            old_runs = materialize(self._reached_by(batch, batch_id))

        is_burst = F.col("failures") >= self.min_failures
        with cached(_merge_runs(old_runs.unionByName(batch), self.gap)) as new_runs:
            self.runs.record(_diff_runs(old_runs, new_runs, self.runs.key), batch_id)
            burst_changes = _diff_runs(
                old_runs.filter(is_burst), new_runs.filter(is_burst), self.table.key
            )
            self.table.record(burst_changes, batch_id)

    def _reached_by(self, partial_runs: DataFrame, batch_id: int) -> DataFrame:
        """Return a superset of the runs from earlier batches that `partial_runs` can extend or merge."""
        (since,) = partial_runs.agg(
            utc_date(add_seconds(F.min("first_ts"), -self.gap)).cast("string")
        ).first()
        days = self.runs.files.partitions_since(since) if since else set()
        candidates = prefilter_by_keys(
            self.runs.files.read(days), partial_runs.select("user_id").distinct()
        )
        return self.runs.before_batch(candidates, batch_id)


class AttemptOutcomes(MergedTable):
    """Matches each purchase attempt to its payment, regardless of which stream is ahead.

    An attempt is `unanswered` until its payment arrives. Most payments match no attempt, so they
    are buffered in a narrow table partitioned by day; keyed state would cost a lookup and a write
    per payment. Each batch resolves its own attempts and any earlier ones its payments can match.
    """

    def __init__(
        self, spark: SparkSession, folder: str, within: int = PAYMENT_MATCH_SECONDS
    ) -> None:
        super().__init__(spark, folder)
        self.within = within
        key = columns(_PLAYER_KEY, attempt_ts="timestamp!")
        schema = columns(
            key, payment_ts="timestamp", outcome="string", wait_seconds="double"
        )
        outcomes_table = self.time_table(
            "attempt_outcomes", versioned(schema), "attempt_ts"
        )
        self.table = ChangeLog(outcomes_table, key.names)
        self.answers = BatchLog(
            self.time_table("answers", numbered(_PAYMENT_OUTCOME_SCHEMA), "payment_ts")
        )

    def changes(self, events: DataFrame, payments: DataFrame) -> DataFrame:
        event_ts = F.col("event_ts")
        attempts = get_purchase_attempts(events).select(
            "user_id", event_ts.alias("attempt_ts")
        )
        payment_outcomes = payments.select(
            "user_id", event_ts.alias("payment_ts"), is_success().alias("paid")
        )
        return attempts.unionByName(payment_outcomes, allowMissingColumns=True)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        new_payments = batch.filter(F.isnotnull("payment_ts")).select(
            *_PAYMENT_OUTCOME_SCHEMA.names
        )
        self.answers.record(new_payments, batch_id)
        attempts = batch.filter(F.isnotnull("attempt_ts")).select(*self.table.key)
        self.table.files.recover()
        if self.table.files.partitions():
            attempts = attempts.unionByName(self._reached_by(new_payments))
        attempts = materialize(attempts)

        attempt_times = attempts.select("attempt_ts")
        payments_in_range = self.answers.files.read_around(
            "payment_ts", attempt_times, after=self.within
        )
        candidates = prefilter_by_keys(
            payments_in_range, materialize(attempts.select("user_id").distinct())
        )
        self.table.record(
            match_attempts_to_payments(attempts, candidates, self.within), batch_id
        )

    def _reached_by(self, payments: DataFrame) -> DataFrame:
        """Return the keys of stored attempts followed by one of `payments` within the match window."""
        payment_times = payments.select("payment_ts")
        stored_attempts = self.table.files.read_around(
            "attempt_ts", payment_times, before=self.within
        )
        outcomes = match_attempts_to_payments(stored_attempts, payments, self.within)
        return outcomes.filter(F.isnotnull("payment_ts")).select(*self.table.key)


def _preaggregate_failure_runs(payments: DataFrame, gap: int) -> DataFrame:
    """Pre-aggregate failures by player and `gap`-second window within each Arrow batch.

    This is stateless and reduces a hot key's failures to a few rows before the shuffle.
    """

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        aggregations = {
            "first": ("at", "min"),
            "last": ("at", "max"),
            "failures": ("at", "count"),
            "priced": ("amount", "count"),
            "amount": ("amount", "sum"),
        }
        for batch in batches:
            aggregated = (
                pa.table(batch)
                .group_by(["user_id", "stretch"])
                .aggregate([*aggregations.values()])
            )
            runs = aggregated.select(["user_id", *map("_".join, aggregations.values())])
            yield from runs.rename_columns(["user_id", *aggregations]).to_batches()

    failures = payments.filter(is_failure()).select(
        "user_id",
        period_number("event_ts", gap).alias("stretch"),
        F.unix_micros("event_ts").alias("at"),
        "amount",
    )
    return failures.mapInArrow(
        aggregate_batches, f"user_id string, {_FAILURE_RUN_SCHEMA}"
    ).fillna({"amount": 0.0})


def _merge_runs(runs: DataFrame, gap: int) -> DataFrame:
    """Merge each player's runs that overlap or are at most `gap` seconds apart."""
    user_window = Window.partitionBy("user_id").orderBy("first_ts")
    prev_max_end = F.max("last_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = prev_max_end.isNull() | (
        F.col("first_ts") > add_seconds(prev_max_end, gap)
    )
    flagged = runs.withColumn("opened", F.when(is_run_start, F.col("first_ts")))
    sessionized = flagged.withColumn("first_ts", F.max("opened").over(user_window))

    run_window = Window.partitionBy("user_id", "first_ts")
    totals = {
        "last_ts": F.max("last_ts").over(run_window),
        "failures": F.sum("failures").over(run_window),
        "failed_amount": F.sum("failed_amount").over(run_window),
    }
    # Repartition by run so each task buffers only one sort and a hot key's runs are spread out.
    with_totals = sessionized.repartition("user_id", "first_ts").withColumns(totals)
    return with_totals.filter(F.isnotnull("opened")).drop("opened")


def _diff_runs(
    old_runs: DataFrame, new_runs: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return runs that are new or gained failures, plus `deleted` tombstones for removed keys."""
    upserts = null_safe_join(
        new_runs, old_runs.select(*key, "failures"), [*key, "failures"], "left_anti"
    )
    removed = null_safe_join(old_runs, new_runs.select(*key), key, "left_anti")
    tombstones = removed.withColumn("deleted", F.lit(True))
    return upserts.withColumn("deleted", F.lit(False)).unionByName(tombstones)
