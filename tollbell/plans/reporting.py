"""Jobs that collect incident evidence and generate reports."""

from __future__ import annotations

import pkgutil

from pyspark.sql import DataFrame, SparkSession

from tollbell.functions.clock import NOW
from tollbell.operators import (
    aftermath,
    anomalies,
    causes,
    evidence,
    incidents,
    kpi,
    narratives,
    reports,
)
from tollbell.operators.reports import PLACEHOLDER_TEXT
from tollbell.plans.detection import anomaly_scores, incident_windows
from tollbell.plans.layers import (
    read_current_payments,
    get_gold_warehouse,
    get_serving_warehouse,
)
from tollbell.schemas import (
    GAME_EVENTS,
    GOLD_ANOMALY,
    GOLD_KPI,
    PAYMENTS,
    PLAYBOOK,
    REVIEW_WINDOWS,
)
from tollbell.sources.inputs import read_input, read_inputs
from tollbell.sources.scratch import materialize
from tollbell.sources.warehouse import Warehouse


def recent_evidence(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: str = NOW,
    namespace: str | None = None,
) -> DataFrame:
    """Run the five read-only evidence queries for the peak hour of the day before `as_of`."""
    warehouse = get_gold_warehouse(spark, data_dir, namespace)
    scores = warehouse.read(GOLD_ANOMALY)
    kpi_cells = warehouse.read(GOLD_KPI)
    return evidence.collect_recent_evidence(
        scores, kpi_cells, read_current_payments(warehouse, data_dir), as_of
    )


def incident_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the five evidence texts that an analysis must cite for each review window."""
    payments, windows = read_inputs(spark, data_dir, PAYMENTS, REVIEW_WINDOWS)
    return evidence.incident_evidence(
        anomaly_scores(spark, data_dir), payments, windows
    )


def postmortem_draft(
    spark: SparkSession,
    data_dir: str,
    *,
    root_causes: str = PLACEHOLDER_TEXT,
    mitigation: str = PLACEHOLDER_TEXT,
    follow_up: str = PLACEHOLDER_TEXT,
    drafted_at: str = NOW,
    namespace: str | None = None,
) -> DataFrame:
    """Summarize the anomaly table as one time range and draft a postmortem with the findings."""

    def write_scores(scratch_warehouse: Warehouse) -> None:
        scratch_warehouse.overwrite(GOLD_ANOMALY, anomaly_scores(spark, data_dir))

    warehouse = get_serving_warehouse(spark, namespace, write_scores, GOLD_ANOMALY)
    summary = incidents.summarize_impact(warehouse.read(GOLD_ANOMALY))
    return reports.postmortem_draft(
        summary, root_causes, mitigation, follow_up, drafted_at
    )


def incident_reports(
    spark: SparkSession, data_dir: str, *, drafted_at: str = NOW
) -> DataFrame:
    """Draft a postmortem for each detected incident, deriving causes and actions from the data."""
    payments, events, playbook = read_inputs(
        spark, data_dir, PAYMENTS, GAME_EVENTS, PLAYBOOK
    )
    incidents_df = materialize(incident_windows(spark, data_dir))
    return reports.build_incident_reports(
        incidents.with_affected_users(incidents_df, payments, events),
        incidents.find_incident_causes(incidents_df, payments, playbook),
        drafted_at,
    )


def incident_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute when the KPIs recovered after each incident, for the postmortem timeline."""
    scores = materialize(anomaly_scores(spark, data_dir))
    return aftermath.compute_incident_recovery(
        incidents.incident_windows(scores), scores
    )


def incident_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each incident's flat-rate loss estimate with the unrecovered failed amount."""
    incidents_df = materialize(incident_windows(spark, data_dir))
    return aftermath.compute_incident_costs(
        incidents_df, read_input(spark, data_dir, PAYMENTS)
    )


def root_cause_narratives(
    spark: SparkSession, data_dir: str, *, model: str | None = None
) -> DataFrame:
    """Generate narratives for each review window's root-cause cards, with citations and actions.

    `model` is the import path of an LLM callable, as `module:function`. If omitted, each card gets
    a templated sentence and includes the prompt that would have been sent to the model.
    """
    inputs = read_inputs(spark, data_dir, PAYMENTS, REVIEW_WINDOWS, PLAYBOOK)
    payments, windows, playbook = inputs
    bucket_sums = materialize(kpi.compute_bucket_sums(payments))
    cause_cards, *context_dfs = _build_prompt_inputs(
        anomalies.anomaly_scores(bucket_sums), bucket_sums, payments, windows
    )
    prompts = narratives.build_window_prompts(
        cause_cards, *context_dfs, windows, narratives.EXPLANATION_INSTRUCTION
    )
    model_fn = pkgutil.resolve_name(model) if model else None
    cards_with_actions = causes.with_recommended_actions(cause_cards, playbook)
    return narratives.generate_root_cause_narratives(
        cards_with_actions, prompts, model_fn
    )


def incident_prompts(
    spark: SparkSession, data_dir: str, *, namespace: str | None = None
) -> DataFrame:
    """Build an LLM prompt for each detected incident, along with the figures it cites."""
    warehouse = get_gold_warehouse(spark, data_dir, namespace, with_payments=True)
    scores = warehouse.read(GOLD_ANOMALY)
    kpi_cells = warehouse.read(GOLD_KPI)
    windows = incidents.to_review_windows(
        materialize(incidents.incident_windows(scores))
    )
    prompt_inputs = _build_prompt_inputs(
        scores, kpi_cells, read_current_payments(warehouse, data_dir), windows
    )
    prompts = narratives.build_prompts_with_citations(*prompt_inputs, windows)
    return prompts.withColumnRenamed("window_id", "window_start")


def _build_prompt_inputs(
    scores: DataFrame, kpi_cells: DataFrame, payments: DataFrame, windows: DataFrame
) -> list[DataFrame]:
    """Return the root-cause card descriptions, anomaly descriptions and evidence for prompts."""
    return [
        materialize(
            narratives.describe_cards(
                causes.build_cause_cards(payments, windows), windows
            )
        ),
        materialize(narratives.describe_anomalies(scores, kpi_cells, windows)),
        evidence.incident_evidence(scores, payments, windows),
    ]
