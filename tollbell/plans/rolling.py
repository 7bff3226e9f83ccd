"""Incremental anomaly monitoring against a rolling seven-day baseline.

Facts, KPIs and scores are partitioned by day, and a run rewrites only the partitions affected by
newly ingested rows. Every step is idempotent and the ingestion watermarks are committed last, so
an interrupted run can simply be restarted.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tollbell.functions.clock import (
    NOW,
    Instant,
    utc_date,
    expand_dates,
    epoch_micros,
    timestamp_literal,
    add_seconds,
)
from tollbell.functions.scoring import FLOAT_TOLERANCE, Z_THRESHOLD
from tollbell.operators import anomalies, incidents, kpi, reports
from tollbell.operators.intervals import HISTORY_DAYS
from tollbell.plans import defaults
from tollbell.schemas import (
    GAME_EVENTS,
    GOLD_ANOMALY,
    GOLD_KPI,
    INCIDENT_CAUSES,
    INCIDENT_HISTORY,
    INCIDENT_REPORTS,
    INCIDENTS,
    PAYMENTS,
    PLAYBOOK,
    SILVER_GAME_EVENTS,
    SILVER_PAYMENTS,
    TableSpec,
    columns,
)
from tollbell.sources.inputs import read_input
from tollbell.sources.scratch import materialize
from tollbell.sources.warehouse import Warehouse


def _make_rolling_spec(table: TableSpec, **partition_types: str) -> TableSpec:
    """Derive a `rolling_` table spec, which can share a namespace with the full-rebuild tables."""
    schema = columns(table.schema, **partition_types)
    return replace(
        table,
        name=f"rolling_{table.name}",
        schema=schema,
        split_by=tuple(partition_types),
    )


ROLLING_PAYMENTS = _make_rolling_spec(SILVER_PAYMENTS, day="date", run="bigint")
ROLLING_EVENTS = _make_rolling_spec(SILVER_GAME_EVENTS, day="date", run="bigint")
ROLLING_KPI = _make_rolling_spec(GOLD_KPI, day="date")
ROLLING_SCORES = _make_rolling_spec(GOLD_ANOMALY, day="date")
ROLLING_INCIDENTS = _make_rolling_spec(INCIDENTS)
ROLLING_CAUSES = _make_rolling_spec(INCIDENT_CAUSES)
ROLLING_REPORTS = _make_rolling_spec(INCIDENT_REPORTS)

_WINDOW_COLUMNS = ["window_start", "window_end"]


@dataclass(frozen=True)
class RollingMonitor:
    """Updates a namespace incrementally. Assumes `ingest_ts` increases as input rows arrive."""

    warehouse: Warehouse
    data_dir: str
    drafted_at: Instant = NOW

    def progress(self) -> dict:
        """Return the last completed run's number, cutoff and `ingest_ts` watermark per input."""
        return self.warehouse.note("rolling_monitor").read()

    def run(self, until: Instant | None = None) -> None:
        """Process new rows, optionally only those ingested before `until`. A rerun is a no-op."""
        last_state = self.progress()
        new_state = last_state | {"until": until and epoch_micros(until)}
        payments, events = (
            self._arrivals(table, last_state.get(table.name), until)
            for table in (PAYMENTS, GAME_EVENTS)
        )
        timestamped_dfs = (
            df.filter(F.isnotnull("ingest_ts")) for df in (payments, events)
        )
        if new_state == last_state and not any(map(_has_rows, timestamped_dfs)):
            return
        new_state["run"] = run = last_state.get("run", 0) + 1

        payment_days, payment_watermark = self._load(ROLLING_PAYMENTS, payments, run)
        rescored_days = self._refresh_scores(payment_days)
        event_days, event_watermark = self._load(ROLLING_EVENTS, events, run)
        self._refresh_incidents(rescored_days | event_days)
        self._report(run)
        for table, watermark in (
            (PAYMENTS, payment_watermark),
            (GAME_EVENTS, event_watermark),
        ):
            new_state[table.name] = (
                last_state.get(table.name) if watermark is None else watermark
            )
        self.warehouse.note("rolling_monitor").write(new_state)

    def _arrivals(
        self, table: TableSpec, watermark: int | None, until: Instant | None
    ) -> DataFrame:
        """Read the input rows ingested after `watermark` (epoch microseconds) and before `until`."""
        df = read_input(self.warehouse.spark, self.data_dir, table)
        ingest_ts = F.col("ingest_ts")
        if watermark is not None:
            df = df.filter(ingest_ts > F.timestamp_micros(F.lit(watermark)))
        if until:
            df = df.filter(ingest_ts < timestamp_literal(until))
        return df

    def _load(
        self, table: TableSpec, rows: DataFrame, run: int
    ) -> tuple[set[str], int | None]:
        """Write facts to this run's partitions and return their days and maximum `ingest_ts`.

        Both metrics are observed during the write. Task retries cannot distort a set or a maximum.
        """
        if not _has_rows(rows):
            # Spark optimizes away an empty input along with its observation.
            return set(), None
        observation = Observation()
        observed_df = rows.select("*", utc_date(), F.lit(run).alias("run")).observe(
            observation,
            F.collect_set("day").alias("days"),
            F.unix_micros(F.max("ingest_ts")).alias("newest"),
        )
        self.warehouse.replace_partitions(table, observed_df)
        return {str(day) for day in observation.get["days"]}, observation.get["newest"]

    def _refresh_scores(self, changed_days: set[str]) -> set[str]:
        """Rebuild the KPIs for `changed_days`, then rescore and return all affected days."""
        kpi_df = kpi.compute_kpi_buckets(
            self._read_days(ROLLING_PAYMENTS, changed_days)
        )
        self.warehouse.replace_partitions(
            ROLLING_KPI, kpi_df.select("*", utc_date("bucket_5m"))
        )
        affected_days = expand_dates(changed_days, after=HISTORY_DAYS)
        history = self._read_days(
            ROLLING_KPI, expand_dates(affected_days, before=HISTORY_DAYS)
        )
        scores = anomalies.compute_trailing_scores(
            history, threshold=Z_THRESHOLD + FLOAT_TOLERANCE
        )
        scores = scores.select("*", utc_date("bucket_5m")).filter(
            F.col("day").isin(affected_days)
        )
        self.warehouse.replace_partitions(ROLLING_SCORES, scores)
        return affected_days

    def _refresh_incidents(self, changed_days: set[str]) -> None:
        """Detect all incidents, rereading facts only for those new or overlapping `changed_days`."""
        read = self.warehouse.read
        detected = materialize(incidents.incident_windows(read(ROLLING_SCORES)))
        window_days = F.sequence(
            utc_date("window_start"), utc_date(add_seconds("window_end", -1))
        )
        is_affected = F.exists(window_days, lambda day: day.isin(changed_days))
        unchanged = (
            read(ROLLING_INCIDENTS)
            .join(detected, _WINDOW_COLUMNS, "left_semi")
            .filter(~is_affected)
        )
        pending = materialize(detected.join(unchanged, _WINDOW_COLUMNS, "left_anti"))

        days = {
            str(day)
            for (day,) in pending.select(F.explode(window_days)).distinct().collect()
        }
        payments = self._read_days(
            ROLLING_PAYMENTS, expand_dates(days, before=HISTORY_DAYS)
        )
        playbook = read_input(self.warehouse.spark, self.data_dir, PLAYBOOK)
        causes = read(ROLLING_CAUSES).join(unchanged, "window_start", "left_semi")
        causes = causes.unionByName(
            incidents.find_incident_causes(pending, payments, playbook)
        )
        enriched = incidents.with_affected_users(
            pending, payments, self._read_days(ROLLING_EVENTS, days)
        )
        # Write causes first: a stored incident is treated as processed, so its causes must exist.
        self.warehouse.swap(ROLLING_CAUSES, causes)
        self.warehouse.swap(ROLLING_INCIDENTS, unchanged.unionByName(enriched))

    def _report(self, run: int) -> None:
        """Draft reports for the current incidents and update every status in the incident history."""
        detected, causes, history = map(
            self.warehouse.read, (ROLLING_INCIDENTS, ROLLING_CAUSES, INCIDENT_HISTORY)
        )
        drafts = reports.build_incident_reports(detected, causes, self.drafted_at)
        self.warehouse.swap(ROLLING_REPORTS, drafts)

        active = history.filter(F.col("status") != "withdrawn").select(
            *_WINDOW_COLUMNS, "found_in_run"
        )
        current = reports.summarize_incidents(detected, causes).join(
            active, _WINDOW_COLUMNS, "left"
        )
        current = current.fillna({"found_in_run": run}).withColumn(
            "status", F.when(F.col("found_in_run") == run, "new").otherwise("kept")
        )
        withdrawn = history.join(detected, _WINDOW_COLUMNS, "left_anti").withColumn(
            "status", F.lit("withdrawn")
        )
        self.warehouse.swap(
            INCIDENT_HISTORY, withdrawn.unionByName(current.select(*withdrawn.columns))
        )

    def _read_days(self, table: TableSpec, days: set[str]) -> DataFrame:
        return (
            self.warehouse.read(table)
            .filter(F.col("day").isin(days))
            .drop(*table.split_by)
        )


def incremental_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str | None = None,
    table_format: str = "parquet",
    loaded_until: str = defaults.LOADED_UNTIL,
    drafted_at: str = NOW,
) -> DataFrame:
    """Update the rolling scores, incidents, causes and reports with newly ingested rows.

    A namespace with no previous run is first bootstrapped as of `loaded_until`. The result lists
    every incident as `new` in the latest run, `kept` from the previous run, or `withdrawn`.
    """
    warehouse = Warehouse.named_or_scratch(spark, namespace, table_format)
    monitor = RollingMonitor(warehouse, data_dir, drafted_at)
    if not monitor.progress():
        monitor.run(loaded_until)
    monitor.run()
    return warehouse.read(INCIDENT_HISTORY).drop("found_in_run")


def _has_rows(rows: DataFrame) -> bool:
    """Check for any row, stopping at the first non-empty file; `isEmpty` opens every file."""
    return bool(rows.select().take(1))
