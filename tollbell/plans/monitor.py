"""Resumable end-to-end pipeline: facts, KPIs, anomalies, incidents, root causes and reports."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tollbell.functions.clock import NOW, Instant
from tollbell.operators import incidents, kpi, reports
from tollbell.plans.layers import load_facts, write_anomalies, write_kpi
from tollbell.schemas import (
    GAME_EVENTS,
    GOLD_ANOMALY,
    GOLD_KPI,
    INCIDENT_CAUSES,
    INCIDENT_REPORTS,
    INCIDENT_SUMMARY,
    INCIDENTS,
    PAYMENTS,
    PLAYBOOK,
    SILVER_GAME_EVENTS,
    SILVER_PAYMENTS,
    TableSpec,
)
from tollbell.session import run_concurrently
from tollbell.sources.inputs import read_input, read_inputs
from tollbell.sources.scratch import materialize
from tollbell.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Monitor:
    """Pipeline whose stages share data only through tables and fully overwrite their outputs."""

    warehouse: Warehouse
    data_dir: str
    drafted_at: Instant = NOW

    def stages(self) -> list[tuple[Callable[[], None], Sequence[TableSpec]]]:
        """Return the stages in execution order, each paired with its output tables."""
        return [
            (self.load_silver, [SILVER_GAME_EVENTS, SILVER_PAYMENTS]),
            (self.build_kpi, [GOLD_KPI]),
            (self.score_buckets, [GOLD_ANOMALY]),
            (self.find_incidents, [INCIDENTS]),
            (self.find_causes, [INCIDENT_CAUSES]),
            (self.draft_reports, [INCIDENT_REPORTS, INCIDENT_SUMMARY]),
        ]

    def run(self, run_id: str | None = None) -> None:
        """Run all stages, or resume an interrupted `run_id` from its first incomplete stage."""
        run_id = run_id or uuid.uuid4().hex
        self.warehouse.create_tables(
            table for _, tables in self.stages() for table in tables
        )
        skip_stage = True
        for stage, tables in self.stages():
            skip_stage = skip_stage and all(
                self.warehouse.completed_by(t) == run_id for t in tables
            )
            log.info(
                "Run %s %s %s",
                run_id,
                "skips" if skip_stage else "starts",
                stage.__name__,
            )
            if not skip_stage:
                stage()
                for table in tables:
                    self.warehouse.mark_completed(table, run_id)

    def load_silver(self) -> None:
        """Validate the input facts and write them to the silver tables."""
        facts = read_inputs(self.warehouse.spark, self.data_dir, GAME_EVENTS, PAYMENTS)
        load_facts(self.warehouse, *facts)

    def build_kpi(self) -> None:
        """Aggregate the silver payments into the KPI table."""
        write_kpi(
            self.warehouse,
            kpi.compute_kpi_buckets(self.warehouse.read(SILVER_PAYMENTS)),
        )

    def score_buckets(self) -> None:
        """Compute anomaly scores from the KPI table and write them to the anomaly table."""
        write_anomalies(self.warehouse)

    def find_incidents(self) -> None:
        """Merge flagged buckets into incidents and count the users affected by each."""
        scores, payments, events = self._read(
            GOLD_ANOMALY, SILVER_PAYMENTS, SILVER_GAME_EVENTS
        )
        incidents_df = materialize(incidents.incident_windows(scores))
        self.warehouse.overwrite(
            INCIDENTS, incidents.with_affected_users(incidents_df, payments, events)
        )

    def find_causes(self) -> None:
        """Rank each incident's root causes and look up the recommended actions in the playbook."""
        playbook = read_input(self.warehouse.spark, self.data_dir, PLAYBOOK)
        cause_cards = incidents.find_incident_causes(
            *self._read(INCIDENTS, SILVER_PAYMENTS), playbook
        )
        self.warehouse.overwrite(INCIDENT_CAUSES, cause_cards)

    def draft_reports(self) -> None:
        """Write a postmortem draft and a summary row per incident."""
        incidents_df, cause_cards = self._read(INCIDENTS, INCIDENT_CAUSES)
        writes = [
            (
                INCIDENT_REPORTS,
                reports.build_incident_reports(
                    incidents_df, cause_cards, self.drafted_at
                ),
            ),
            (INCIDENT_SUMMARY, reports.summarize_incidents(incidents_df, cause_cards)),
        ]
        run_concurrently(self.warehouse.spark, self.warehouse.overwrite, writes)

    def _read(self, *tables: TableSpec) -> list[DataFrame]:
        return [self.warehouse.read(table) for table in tables]


def monitor_end_to_end(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str | None = None,
    table_format: str = "parquet",
    run_id: str | None = None,
    drafted_at: str = NOW,
) -> DataFrame:
    """Run the pipeline from raw facts to reports and return one summary row per incident."""
    warehouse = Warehouse.named_or_scratch(spark, namespace, table_format)
    Monitor(warehouse, data_dir, drafted_at).run(run_id)
    return warehouse.read(INCIDENT_SUMMARY)
