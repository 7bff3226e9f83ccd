"""Silver and gold tables, stored in a single Spark catalog namespace."""

from __future__ import annotations

import functools
import operator
import re
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tollbell.schemas import CORE_TABLES, TableSpec
from tollbell.session import enable_timestamp_stats, scoped_settings
from tollbell.sources.files import JsonStateFile, StoragePath, join_path
from tollbell.sources.scratch import create_scratch_folder

NAMESPACE_COMMENT = (
    "Payment monitoring: facts, five-minute KPIs, anomalies and incidents"
)

_QUALIFIED_NAME_PATTERN = re.compile(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)*", re.ASCII)
_REQUIRED_COLUMNS_PROPERTY = "tollbell.required_columns"
_INCOMPLETE_MARKER = "(unfinished)"
_UNNAMED_RUN = "(unnamed)"

# Formats whose partitions must be registered in the catalog explicitly.
_FILE_FORMATS = ("avro", "csv", "json", "orc", "parquet")


class MissingValueError(ValueError):
    """Raised when input data contains a null in a required column."""


class IncompleteTableError(RuntimeError):
    """Raised when a table is being overwritten or its last overwrite was interrupted."""


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match `schema`. A null in a non-nullable column fails the job."""

    def cast_field(field: StructField) -> Column:
        value = F.col(field.name).cast(field.dataType)
        if not field.nullable:
            value = F.coalesce(
                value, F.raise_error(f"{field.name} is required but is null")
            )
        return value.alias(field.name)

    return rows.select(*map(cast_field, schema))


def check_required(table: TableSpec, rows: DataFrame) -> None:
    """Raise if a required column has nulls. Parquet null counts make this cheap for valid data."""
    has_null = functools.reduce(
        operator.or_, [F.isnull(name) for name in table.required]
    )
    invalid_row = rows.select(*table.required).filter(has_null).first()
    if invalid_row is not None:
        raise MissingValueError(
            f"{table.name} requires {table.required}, but got {invalid_row}"
        )


class Warehouse:
    """Manages a catalog namespace and its tables.

    Each table's format and folder are recorded under the namespace location, so a new application
    whose catalog lacks the tables recovers the existing data when it recreates them.

    `table_format` applies to new tables and can be any data source available to the session. File
    formats do not enforce NOT NULL, so the write methods do. After an interrupted `overwrite`, a
    table is unreadable until the job is rerun; `swap` avoids this by using a staging folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        location: str | None = None,
        table_format: str = "parquet",
    ) -> None:
        for name in (namespace, table_format):
            if not _QUALIFIED_NAME_PATTERN.fullmatch(name):
                raise ValueError(
                    f"{name!r} must be made of letters, digits and underscores"
                )
        self.spark = spark
        self.namespace = namespace
        self.location = location
        self.table_format = table_format
        self._notes: dict[str, JsonStateFile] = {}

    @classmethod
    def named_or_scratch(
        cls,
        spark: SparkSession,
        namespace: str | None = None,
        table_format: str = "parquet",
    ) -> Warehouse:
        """Return a warehouse for `namespace`, or a temporary one scoped to the application."""
        if namespace:
            return cls(spark, namespace, table_format=table_format)
        return cls(
            spark,
            f"tollbell_{uuid.uuid4().hex}",
            create_scratch_folder(spark),
            table_format,
        )

    def create_namespace(self, comment: str = NAMESPACE_COMMENT) -> None:
        """Create the namespace if it does not exist."""
        statement = f"CREATE NAMESPACE IF NOT EXISTS {self.namespace} COMMENT :comment"
        sql_args = {"comment": comment}
        if self.location:
            statement += " LOCATION :location"
            sql_args["location"] = str(self.location)
        self.spark.sql(statement, sql_args)

    def create_tables(self, tables: Iterable[TableSpec] = CORE_TABLES) -> None:
        """Create the namespace and any missing tables, preserving existing data."""
        self.create_namespace()
        for table in tables:
            self._declare(table)

    def list_tables(self) -> list[str]:
        """Return the sorted names of the non-temporary tables in the namespace."""
        table_rows = self.spark.sql(f"SHOW TABLES IN {self.namespace}").collect()
        return sorted(row.tableName for row in table_rows if not row.isTemporary)

    def inventory(self) -> DataFrame:
        """Return one row per column of each table, including the table's row count."""
        descriptions = [self._describe(name) for name in self.list_tables()]
        return functools.reduce(DataFrame.unionByName, descriptions)

    def is_filled(self, table: TableSpec) -> bool:
        """Return whether a table has been written, by these jobs or by an external writer."""
        if self.completed_by(table):
            return True
        return self._is_declared(table) and not self.read(table).isEmpty()

    def read(self, table: TableSpec) -> DataFrame:
        """Read a table. Raise `IncompleteTableError` if its last overwrite has not completed."""
        if self.completed_by(table) == _INCOMPLETE_MARKER:
            raise IncompleteTableError(
                f"The last write to {table.name} has not finished"
            )
        self._declare(table)
        storage = self._home(table)
        if storage["folder"] != table.name:
            # Another application may have swapped folders, leaving the catalog's location stale.
            return self._load(table, storage)
        # Another application may have replaced the files since this session last listed them.
        self.spark.catalog.refreshTable(self._qualified(table.name))
        return self.spark.table(self._qualified(table.name))

    def overwrite(self, table: TableSpec, rows: DataFrame) -> None:
        """Overwrite a table's data, creating it if missing. An existing definition is preserved."""
        conformed = conform_to_schema(rows, table.schema)
        self._declare(table)
        self.mark_completed(table, _INCOMPLETE_MARKER)
        with enable_timestamp_stats(rows.sparkSession):
            conformed.write.insertInto(self._qualified(table.name), overwrite=True)
        self.mark_completed(table, _UNNAMED_RUN)

    def replace_partitions(self, table: TableSpec, rows: DataFrame) -> None:
        """Overwrite only the partitions present in `rows` (dynamic partition overwrite)."""
        rebalanced = conform_to_schema(rows, table.schema).hint(
            "rebalance", *table.split_by
        )
        sorted_df = rebalanced.sortWithinPartitions(
            *table.split_by, table.schema.names[0]
        )
        self._declare(table)
        settings = {
            "spark.sql.sources.partitionOverwriteMode": "dynamic",
            # Otherwise shuffle files from successive writes accumulate until garbage collection.
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        }
        with scoped_settings(self.spark, settings), enable_timestamp_stats(self.spark):
            sorted_df.write.insertInto(self._qualified(table.name), overwrite=True)

    def stage(self, table: TableSpec, rows: DataFrame) -> DataFrame:
        """Write `rows` to the table's staging folder, hidden from readers, and return that data."""
        self._declare(table)
        staging = self._spare_home(table)
        writer = (
            conform_to_schema(rows, table.schema)
            .write.format(staging["format"])
            .mode("overwrite")
        )
        with enable_timestamp_stats(rows.sparkSession):
            writer.save(join_path(self._folder, staging["folder"]))
        return self._load(table, staging)

    def promote(self, table: TableSpec) -> None:
        """Atomically switch the table to its most recently staged data."""
        staging = self._spare_home(table)
        self.note(table.name).write(staging)
        self.spark.sql(
            f"ALTER TABLE {self._qualified(table.name)} SET LOCATION :location",
            {"location": join_path(self._folder, staging["folder"])},
        )
        self.mark_completed(table, _UNNAMED_RUN)

    def swap(self, table: TableSpec, rows: DataFrame) -> None:
        """Atomically replace a table's data. `rows` may be derived from its current contents."""
        self.stage(table, rows)
        self.promote(table)

    def note(self, name: str) -> JsonStateFile:
        """Return the named JSON state file stored under the namespace location."""
        if name not in self._notes:
            self._notes[name] = JsonStateFile(self.spark, self._folder, "_notes", name)
        return self._notes[name]

    def mark_completed(self, table: TableSpec, run_id: str) -> None:
        """Record the run that finished writing a table. The next overwrite replaces this marker."""
        self._run_note(table).write_text(run_id)

    def completed_by(self, table: TableSpec) -> str:
        """Return the ID of the run that wrote a table, or an empty string if none was recorded."""
        return self._run_note(table).read_text()

    @functools.cached_property
    def _folder(self) -> str:
        self.create_namespace()
        return self.spark.catalog.getDatabase(self.namespace).locationUri

    def _is_declared(self, table: TableSpec) -> bool:
        return self.spark.catalog.tableExists(self._qualified(table.name))

    def _declare(self, table: TableSpec) -> None:
        if self._is_declared(table):
            return
        name = self._qualified(table.name)
        storage = self._home(table)
        folder = StoragePath(self.spark, self._folder, storage["folder"])
        folder.make_folder()
        partition_clause = (
            f"PARTITIONED BY ({', '.join(table.split_by)})" if table.split_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({table.schema.toDDL()}) USING {storage['format']} "
            f"{partition_clause} LOCATION :location COMMENT :comment "
            f"TBLPROPERTIES ('{_REQUIRED_COLUMNS_PROPERTY}' = :required)",
            {
                "location": join_path(self._folder, storage["folder"]),
                "comment": table.comment,
                "required": ",".join(table.required),
            },
        )
        if (
            partition_clause
            and storage["format"] in _FILE_FORMATS
            and folder.children()
        ):
            self.spark.catalog.recoverPartitions(name)

    def _home(self, table: TableSpec) -> dict[str, str]:
        """Return a table's storage `format` and `folder`, persisting defaults on first access."""
        if not (storage := self.note(table.name).read()):
            storage = {"format": self.table_format, "folder": table.name}
            self.note(table.name).write(storage)
        return storage

    def _spare_home(self, table: TableSpec) -> dict[str, str]:
        storage = self._home(table)
        return storage | {
            "folder": table.name + (".b" if storage["folder"].endswith(".a") else ".a")
        }

    def _load(self, table: TableSpec, storage: dict[str, str]) -> DataFrame:
        folder = join_path(self._folder, storage["folder"])
        return self.spark.read.load(folder, storage["format"], table.schema)

    def _run_note(self, table: TableSpec) -> StoragePath:
        return StoragePath(self.spark, self._folder, "_runs", table.name)

    def _qualified(self, name: str) -> str:
        return f"{self.namespace}.{name}"

    def _describe(self, name: str) -> DataFrame:
        table_df = self.spark.table(self._qualified(name))
        fields = [
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(ordinal).alias("ordinal"),
                F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
            )
            for ordinal, field in enumerate(table_df.schema, start=1)
        ]
        row_count_df = table_df.agg(F.count("*").alias("row_count"))
        return row_count_df.select(F.inline(F.array(*fields)), "row_count")
