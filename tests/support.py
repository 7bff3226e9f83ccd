"""Test data builders and result assertion helpers."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type

from tollbell.functions.clock import parse_instant
from tollbell.plans.catalog import load_reference_sql
from tollbell.schemas import INPUT_TABLES, TableSpec

START = "2025-03-04 10:00"


def utc_time(timestamp: str = START, **offset: float) -> datetime:
    """Parse a UTC timestamp and shift it by the given `timedelta` keyword arguments."""
    return parse_instant(timestamp) + timedelta(**offset)


def make_payment(event_ts: datetime | None = utc_time(), **overrides) -> dict:
    """Build a successful, on-time payment record with optional field overrides."""
    return {
        "event_ts": event_ts,
        "user_id": "ann",
        "amount": 10.0,
        "currency": "USD",
        "provider": "Pay",
        "payment_status": "success",
        "platform": "Phone",
        "app_version": "1.0",
        "region": "EAST",
        "ingest_ts": event_ts,
    } | overrides


def make_failed_payment(event_ts: datetime = utc_time(), **overrides) -> dict:
    """Build a failed payment record with optional field overrides."""
    return make_payment(
        event_ts, **{"payment_status": "fail", "error_code": "REFUSED"} | overrides
    )


def make_event(
    event_ts: datetime | None = utc_time(),
    event_name: str | None = "login",
    **overrides,
) -> dict:
    """Build an on-time game event record with optional field overrides."""
    return {
        "event_ts": event_ts,
        "user_id": "ann",
        "region": "EAST",
        "platform": "Phone",
        "device_model": "Slate",
        "app_version": "1.0",
        "event_name": event_name,
        "ingest_ts": event_ts,
    } | overrides


def window(window_id: int, start: datetime, end: datetime) -> dict:
    """Build a review window record."""
    return {"window_id": window_id, "window_start": start, "window_end": end}


def make_arrow_table(table: TableSpec, records: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from records using the table's schema; missing fields are null."""
    schema = pa.schema(
        [(field.name, to_arrow_type(field.dataType)) for field in table.schema]
    )
    return pa.Table.from_pylist(list(records), schema)


def make_df(
    spark: SparkSession, table: TableSpec, records: Iterable[dict]
) -> DataFrame:
    """Build a DataFrame from records using the table's schema."""
    return spark.createDataFrame(make_arrow_table(table, records))


def append_records(data_dir: Path, table: TableSpec, records: Iterable[dict]) -> str:
    """Append records to an input table as a new Parquet file and return `data_dir` as a string."""
    table_dir = data_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    filename = f"{len(list(table_dir.iterdir()))}.parquet"
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    pq.write_table(make_arrow_table(table, records), table_dir / f".{filename}")
    (table_dir / f".{filename}").rename(table_dir / filename)
    return str(data_dir)


def collect_dicts(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC."""
    rows = _to_arrow(result).to_pylist()
    return [{name: _as_utc(value) for name, value in row.items()} for row in rows]


def collect_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples of the given columns, or of all columns by default."""
    return [
        tuple(record[name] for name in columns or record)
        for record in collect_dicts(result)
    ]


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, comparing floats within a tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} != {want}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(data_dir) / f"{table.name}.parquet"
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(file_pattern)).create_view(table.name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    result: DataFrame | pa.Table, name: str, data_dir: str | Path
) -> int:
    """Assert that the schema and rows match the named reference SQL, and return the row count."""
    actual = _to_arrow(result)
    expected = run_sql(load_reference_sql(name), data_dir)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))
    return actual.num_rows


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of rows it read from storage, per Spark's stage metrics."""
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).replace(", tz=UTC", "")) for field in table.schema
    ]


def _as_utc(value):
    return value.replace(tzinfo=timezone.utc) if isinstance(value, datetime) else value


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 4) for value in row if isinstance(value, float)]
