"""Reproducible versions of time-dependent jobs, pinned to the example scenario's timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollbell.plans import drilldown, reporting
from tollbell.plans.defaults import AS_OF, DRAFTED_AT


def recent_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the evidence queries as of the morning after the outage."""
    return reporting.recent_evidence(spark, data_dir, as_of=AS_OF)


def recent_slice_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slice the outage hour by platform and version, as of the next morning."""
    return drilldown.recent_slice_by_version(spark, data_dir, as_of=AS_OF)


def recent_slice_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slice the outage hour by region, platform and version, as of the next morning."""
    return drilldown.recent_slice_by_region(spark, data_dir, as_of=AS_OF)


def recent_slice_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slice the outage hour by provider, platform and version, as of the next morning."""
    return drilldown.recent_slice_by_provider(spark, data_dir, as_of=AS_OF)


def recent_error_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the error codes in the outage hour, as of the next morning."""
    return drilldown.recent_error_code_counts(spark, data_dir, as_of=AS_OF)


def postmortem_draft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft the postmortem, dated two days after the outage."""
    return reporting.postmortem_draft(spark, data_dir, drafted_at=DRAFTED_AT)


def incident_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft a report for each incident, dated two days after the outage."""
    return reporting.incident_reports(spark, data_dir, drafted_at=DRAFTED_AT)
