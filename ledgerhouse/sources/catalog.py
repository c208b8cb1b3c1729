"""Declared schemas and helpers for registering folders as external catalog tables."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from ledgerhouse.errors import ConfigurationError
from ledgerhouse.functions.columns import quoted, text_literal
from ledgerhouse.storage import Storage
from ledgerhouse.workspace import collect_control_rows, new_folder, unique_name

# The result schema of table T's source procedure is declared in the catalog as this prefix plus T.
RESULT_PREFIX = "latest_"
_FOLDER_PROPERTY = "ledgerhouse.folder"


class DeclaredSchemas:
    """Declared column types for each table, as ``{table: {column: type}}``."""

    def __init__(self, tables: Mapping[str, Mapping[str, str]]):
        self._tables = tables

    @classmethod
    def from_rows(cls, catalog_df: DataFrame) -> DeclaredSchemas:
        """Build from rows of ``table_name``, ``column_no``, ``column_name`` and ``data_type``."""
        columns_df = catalog_df.select(
            "table_name", "column_no", "column_name", "data_type"
        )
        tables: dict[str, dict[str, str]] = defaultdict(dict)
        for table, _, column, data_type in sorted(
            collect_control_rows(columns_df, "declared columns")
        ):
            tables[table][column.lower()] = data_type
        return cls(tables)

    @classmethod
    def from_database(cls, spark: SparkSession, database: str) -> DeclaredSchemas:
        """Build from the tables of a database in Spark's catalog."""
        tables_df = spark.sql(f"SHOW TABLES IN {quoted(database)}").filter(
            "NOT isTemporary"
        )
        names = [row.tableName for row in collect_control_rows(tables_df, "tables")]
        return cls(
            {
                name: dict(spark.table(qualified_table_name(database, name)).dtypes)
                for name in names
            }
        )

    def data_types(self) -> set[str]:
        """Return the distinct column types declared across all tables."""
        return {
            data_type
            for columns in self._tables.values()
            for data_type in columns.values()
        }

    def result_types(self, table_name: str) -> dict[str, str]:
        """Return the declared result types of a table's procedure, or an empty dict if none."""
        declared_types = self._tables.get(RESULT_PREFIX + table_name, {})
        return {
            column.lower(): data_type for column, data_type in declared_types.items()
        }


def to_catalog_type(data_type: DataType) -> str:
    """Return the catalog's name for a Spark type. The catalog has only one timestamp type."""
    return data_type.simpleString().replace("timestamp_ntz", "timestamp")


def qualified_table_name(database: str, table: str) -> str:
    return f"{quoted(database)}.{quoted(table)}"


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create a database if it does not exist. Its managed tables are stored under ``location``."""
    location_clause = f"LOCATION {text_literal(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)} {location_clause}")


def create_unique_database(spark: SparkSession, label: str) -> str:
    """Create an empty database in shared storage and return its name."""
    database = unique_name(label)
    create_database(spark, database, new_folder(spark, label))
    return database


def register_folder(
    spark: SparkSession,
    database: str,
    table: str,
    folder: str,
    partition_by: Sequence[str] = (),
    schema: StructType | None = None,
) -> str:
    """Register a Parquet folder as an external table and return its qualified name.

    The schema is inferred from the files unless ``schema`` is given, in which case the folder need
    not exist yet. An existing table is refreshed, or recreated if its location or schema has
    changed. Data files are never copied or modified.
    """
    qualified_name = qualified_table_name(database, table)
    if schema is None:
        schema = spark.read.parquet(folder).schema
    else:
        Storage(spark, folder).make_folder(folder)
    create_database(spark, database)
    if spark.catalog.tableExists(qualified_name):
        types = {field.name: field.dataType.simpleString() for field in schema}
        column_order = [
            *(column for column in types if column not in partition_by),
            *partition_by,
        ]
        _refresh_or_drop_table(
            spark,
            qualified_name,
            folder,
            [(column, types.get(column)) for column in column_order],
        )
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {qualified_name} {build_table_definition(schema, partition_by)}
            LOCATION {text_literal(folder)}
            TBLPROPERTIES ('{_FOLDER_PROPERTY}' = {text_literal(folder)})"""
    )
    if partition_by:
        refresh_partitions(spark, qualified_name)
    return qualified_name


def _refresh_or_drop_table(
    spark: SparkSession, table: str, folder: str, expected_dtypes: list[tuple[str, str]]
) -> None:
    metadata = _describe(spark, table)
    if metadata["type"] != "EXTERNAL":
        raise ConfigurationError(
            f"{table} holds data of its own and cannot name a folder"
        )
    is_same_folder = (
        metadata.get("table_properties", {}).get(_FOLDER_PROPERTY) == folder
    )
    if is_same_folder and spark.table(table).dtypes == expected_dtypes:
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"DROP TABLE {table}")


def define_view(spark: SparkSession, view: str, query: str) -> None:
    """Create or alter a view. Unlike ``CREATE OR REPLACE``, this never temporarily drops it."""
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(view) else 'CREATE'} VIEW {view} AS {query}"
    )


def _describe(spark: SparkSession, table: str) -> dict[str, Any]:
    return json.loads(spark.sql(f"DESCRIBE EXTENDED {table} AS JSON").first()[0])


def build_table_definition(schema: StructType, partition_by: Sequence[str] = ()) -> str:
    """Build the column, format and partition clauses of a Parquet ``CREATE TABLE`` statement."""
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
        if partition_by
        else ""
    )
    return f"({schema.toNullable().toDDL()}) USING parquet {partition_clause}"


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    return _describe(spark, table).get("partition_columns", [])


def is_plain_parquet(spark: SparkSession, table: str) -> bool:
    """Return whether the table is unbucketed Parquet, so same-schema files can replace its data."""
    metadata = _describe(spark, table)
    return (
        metadata.get("provider", "").lower() == "parquet"
        and "num_buckets" not in metadata
    )


def get_table_location(spark: SparkSession, table: str) -> str:
    return _describe(spark, table)["location"].rstrip("/")


def refresh_partitions(spark: SparkSession, table: str) -> None:
    """Sync the catalog with partition folders that were added or removed directly in storage."""
    spark.sql(f"REPAIR TABLE {table} SYNC PARTITIONS")


def list_partitions(spark: SparkSession, table: str) -> list[dict[str, int | None]]:
    """List the registered partitions of a table that is partitioned by integer columns."""
    partition_rows = collect_control_rows(
        spark.sql(f"SHOW PARTITIONS {table}"), "partitions"
    )
    specs = (
        [part.split("=") for part in row.partition.split("/")] for row in partition_rows
    )
    return [
        {
            column: int(value) if value.lstrip("-").isdigit() else None
            for column, value in spec
        }
        for spec in specs
    ]
