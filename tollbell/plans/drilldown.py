"""Drill-down jobs for a single time window. Bounds are UTC strings; the end is exclusive.

If `namespace` is set, slices and trends are read from its KPI table instead of being computed
from the payments.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tollbell.functions.clock import NOW, Instant, parse_instant
from tollbell.operators import (
    devices,
    drilldown,
    incidents,
    kpi,
    logs,
    sampling,
    top_causes,
)
from tollbell.operators.drilldown import SAMPLE_SIZE, SLICES, get_recent_peak_window
from tollbell.plans.defaults import SEGMENT, WINDOW_END, WINDOW_START
from tollbell.plans.layers import (
    read_current_payments,
    get_gold_warehouse,
    read_gold,
    get_serving_warehouse,
    write_kpi,
)
from tollbell.schemas import GAME_EVENTS, GATEWAY_LOGS, GOLD_ANOMALY, GOLD_KPI, PAYMENTS
from tollbell.sources.inputs import read_input, read_inputs
from tollbell.sources.outputs import OutputFolder
from tollbell.sources.scratch import materialize
from tollbell.sources.warehouse import Warehouse


def drill_down(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = WINDOW_START,
    end: str = WINDOW_END,
    namespace: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Break a window down by version, region and provider, lowest success rate first.

    Slices are read from the namespace's KPI table or, without a namespace, from a scratch KPI table
    built for the window. `error_code_counts` and `failure_samples` are written to `out_dir`.
    """
    window = parse_instant(start), parse_instant(end)

    def write_window_kpi(scratch_warehouse: Warehouse) -> None:
        write_kpi(
            scratch_warehouse,
            kpi.compute_window_kpi(read_input(spark, data_dir, PAYMENTS), *window),
        )

    warehouse = get_serving_warehouse(spark, namespace, write_window_kpi, GOLD_KPI)
    payments = read_current_payments(warehouse, data_dir)
    OutputFolder(spark, out_dir).replace_all(
        error_code_counts=drilldown.error_code_counts(payments, *window),
        failure_samples=drilldown.failure_samples(payments, *window),
    )
    return drilldown.compute_standard_slices(warehouse.read(GOLD_KPI), *window)


def incident_drill_down(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str | None = None,
    n: int = SAMPLE_SIZE,
) -> DataFrame:
    """Return the trend, players and sample failures for each detected incident's top cause."""
    warehouse = get_gold_warehouse(spark, data_dir, namespace, with_payments=True)
    return top_causes.build_incident_drill_down(
        materialize(incidents.incident_windows(warehouse.read(GOLD_ANOMALY))),
        warehouse.read(GOLD_KPI),
        read_current_payments(warehouse, data_dir),
        read_input(spark, data_dir, GATEWAY_LOGS),
        n,
    )


def slice_by_version(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = WINDOW_START,
    end: str = WINDOW_END,
    namespace: str | None = None,
) -> DataFrame:
    """Compute a window's success rate per platform and version, lowest first."""
    return _slice(spark, data_dir, namespace, "version", start, end)


def slice_by_region(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = WINDOW_START,
    end: str = WINDOW_END,
    namespace: str | None = None,
) -> DataFrame:
    """Compute a window's success rate per region, platform and version, lowest first."""
    return _slice(spark, data_dir, namespace, "region", start, end)


def slice_by_provider(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = WINDOW_START,
    end: str = WINDOW_END,
    namespace: str | None = None,
) -> DataFrame:
    """Compute a window's success rate per provider, platform and version, lowest first."""
    return _slice(spark, data_dir, namespace, "provider", start, end)


def slice_by_device(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = WINDOW_START,
    end: str = WINDOW_END,
) -> DataFrame:
    """Compute a window's success rate per device model, using each payer's latest known device."""
    return devices.slice_by_device(
        *read_inputs(spark, data_dir, PAYMENTS, GAME_EVENTS), start, end
    )


def error_code_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = WINDOW_START,
    end: str = WINDOW_END,
) -> DataFrame:
    """Count a window's payment attempts per error code, most frequent first."""
    return drilldown.error_code_counts(
        read_input(spark, data_dir, PAYMENTS), start, end
    )


def failure_samples(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = WINDOW_START,
    end: str = WINDOW_END,
    n: int = SAMPLE_SIZE,
) -> DataFrame:
    """Return the earliest failed payments in a window."""
    return drilldown.failure_samples(
        read_input(spark, data_dir, PAYMENTS), start, end, n
    )


def segment_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    segment: Mapping[str, str | None] = SEGMENT,
    start: str = WINDOW_START,
    end: str = WINDOW_END,
    namespace: str | None = None,
) -> DataFrame:
    """Return the five-minute KPI time series for one segment within a window."""
    kpi_cells = _load_kpi_cells(spark, data_dir, namespace, start, end)
    return drilldown.segment_trend(kpi_cells, segment, start, end)


def recent_slice_by_version(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: str = NOW,
    namespace: str | None = None,
) -> DataFrame:
    """Slice the peak hour of the day before `as_of` by platform and version."""
    return _slice(spark, data_dir, namespace, "version", *get_recent_peak_window(as_of))


def recent_slice_by_region(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: str = NOW,
    namespace: str | None = None,
) -> DataFrame:
    """Slice the peak hour of the day before `as_of` by region, platform and version."""
    return _slice(spark, data_dir, namespace, "region", *get_recent_peak_window(as_of))


def recent_slice_by_provider(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: str = NOW,
    namespace: str | None = None,
) -> DataFrame:
    """Slice the peak hour of the day before `as_of` by provider, platform and version."""
    return _slice(
        spark, data_dir, namespace, "provider", *get_recent_peak_window(as_of)
    )


def recent_error_code_counts(
    spark: SparkSession, data_dir: str, *, as_of: str = NOW
) -> DataFrame:
    """Count the error codes in the peak hour of the day before `as_of`."""
    return drilldown.error_code_counts(
        read_input(spark, data_dir, PAYMENTS), *get_recent_peak_window(as_of)
    )


def device_version_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find device-specific version failures by matching payments to the device used at the time."""
    return devices.device_version_failures(
        *read_inputs(spark, data_dir, PAYMENTS, GAME_EVENTS)
    )


def failure_log_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each failed payment to the log message closest in time."""
    return logs.failure_log_match(*read_inputs(spark, data_dir, PAYMENTS, GATEWAY_LOGS))


def failure_message_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the gateway logs as message patterns per error code."""
    return logs.summarize_failure_messages(read_input(spark, data_dir, GATEWAY_LOGS))


def stratified_failure_sample(
    spark: SparkSession, data_dir: str, *, n: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Draw a weighted random sample of failures, stratified by provider and error code."""
    return sampling.stratified_failure_sample(
        read_input(spark, data_dir, PAYMENTS), n=n, seed=seed
    )


def _slice(
    spark: SparkSession,
    data_dir: str,
    namespace: str | None,
    name: str,
    *window: Instant,
) -> DataFrame:
    return drilldown.compute_slice_rates(
        _load_kpi_cells(spark, data_dir, namespace, *window), SLICES[name], *window
    )


def _load_kpi_cells(
    spark: SparkSession, data_dir: str, namespace: str | None, *window: Instant
) -> DataFrame:
    if namespace:
        return read_gold(spark, namespace, GOLD_KPI)
    return kpi.compute_window_kpi(read_input(spark, data_dir, PAYMENTS), *window)
