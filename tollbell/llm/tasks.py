"""Helpers for running a Python generator over each partition's rows in size-bounded Arrow batches."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

_UNPACK_BATCH_ROWS = 256
_BATCH_BYTES = 4 << 20


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema_ddl: str
) -> DataFrame:
    """Apply `func` to each partition's rows as tuples, returning a DataFrame with the given schema."""
    schema = arrow_schema(schema_ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for row in func(_iter_tuples(iter_releasing_memory(batches))):
            buffer.append(row)
            buffered_bytes += sum(map(sys.getsizeof, row))
            if buffered_bytes >= _BATCH_BYTES:
                yield from to_arrow_table(buffer, schema).to_batches()
                buffer, buffered_bytes = [], 0
        yield from to_arrow_table(buffer, schema).to_batches()

    return df.mapInArrow(process_partition, schema_ddl)


def iter_releasing_memory(batches: Iterable) -> Iterator:
    """Yield each batch, then release Arrow's unused memory to the operating system.

    Spark reuses its Python workers, which would otherwise retain that memory even when idle.
    """
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()


def arrow_schema(schema_ddl: str) -> pa.Schema:
    """Convert a DDL string such as "a int, b string" to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def to_arrow_table(rows: Sequence[tuple], schema: pa.Schema) -> pa.Table:
    """Convert row tuples to an Arrow table."""
    columns = [
        pa.array([row[i] for row in rows], field.type) for i, field in enumerate(schema)
    ]
    return pa.table(columns, schema=schema)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _iter_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, _UNPACK_BATCH_ROWS):
            batch_slice = batch.slice(start, _UNPACK_BATCH_ROWS)
            yield from zip(*(column.to_pylist() for column in batch_slice.columns))
