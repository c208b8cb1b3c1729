"""Warehouse tables in Spark's catalog: full reloads for dimensions, per-month loads for facts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    ShortType,
    StructField,
    StructType,
)

from ledgerhouse.errors import SchemaError, ValidationError
from ledgerhouse.functions.columns import quoted, text_literal
from ledgerhouse.sinks.versions import write_then_switch
from ledgerhouse.sources.catalog import (
    is_plain_parquet,
    partition_columns,
    build_table_definition,
    get_table_location,
)
from ledgerhouse.workspace import collect_distinct_values

# Table names cannot contain hyphens, so this suffix cannot collide with another table's folder.
_STANDBY_SUFFIX = "-spare-version"


def with_warehouse_types(rows: DataFrame, decode_binary: bool = False) -> DataFrame:
    """Cast smallint columns to int and serialize nested columns as JSON strings.

    With ``decode_binary`` (used for dimensions), binary columns are decoded as UTF-8 and each
    invalid byte sequence is replaced with U+FFFD.
    """

    def build_conversion_expr(field: StructField) -> str:
        name = quoted(field.name)
        if isinstance(field.dataType, ShortType):
            return f"CAST({name} AS int) AS {name}"
        if isinstance(field.dataType, ArrayType | MapType | StructType):
            return f"to_json({name}) AS {name}"
        if isinstance(field.dataType, BinaryType) and decode_binary:
            return f"make_valid_utf8(CAST({name} AS string)) AS {name}"
        return name

    return rows.selectExpr(*map(build_conversion_expr, rows.schema))


def require_non_null_months(
    rows: DataFrame, month_column: str, dataset_name: str
) -> None:
    """Raise if any month is null, because no later load could overwrite those rows.

    The check is cheap on Parquet input, whose row group statistics include null counts.
    """
    if not rows.filter(F.col(month_column).isNull()).isEmpty():
        raise ValidationError(dataset_name, ["null_month"])


def ensure_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
) -> None:
    """Create the table if it is missing; if it exists, check that it is partitioned as required."""
    if not spark.catalog.tableExists(table):
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} {build_table_definition(schema, partition_by)}"
        )
    elif partition_by:
        _require_partitioning(table, partition_columns(spark, table), partition_by)


def reload_table(rows: DataFrame, table: str) -> None:
    """Create the table if it is missing, then overwrite it with ``rows``, matching columns by name.

    A rerun recovers from an interrupted load, provided ``rows`` is not read from the table itself.
    """
    ensure_table(rows.sparkSession, table, rows.schema)
    _overwrite(rows, table, "static")


def rewrite_table(rows: DataFrame, table: str) -> None:
    """Overwrite an unpartitioned Parquet table with ``rows``, which may be derived from it.

    The table location alternates between two sibling folders, so read it by name, not by path.
    """
    spark = rows.sparkSession
    if partition_columns(spark, table) or not is_plain_parquet(spark, table):
        raise SchemaError(
            table, ["is partitioned or not plain Parquet, so it cannot be switched"]
        )
    current_path = get_table_location(spark, table)
    standby_path = (
        current_path.removesuffix(_STANDBY_SUFFIX)
        if current_path.endswith(_STANDBY_SUFFIX)
        else current_path + _STANDBY_SUFFIX
    )
    existing_df = spark.table(table)
    write_then_switch(
        existing_df.limit(0).unionByName(rows).to(existing_df.schema),
        standby_path,
        lambda: spark.sql(
            f"ALTER TABLE {table} SET LOCATION {text_literal(standby_path)}"
        ),
    )


def replace_table_partitions(
    rows: DataFrame, table: str, partition_by: Sequence[str]
) -> None:
    """Create the table if it is missing, then overwrite only the partitions present in ``rows``.

    Dynamic partition overwrite finishes writing the new files before deleting the old ones. Other
    partitions are neither read nor written.
    """
    ensure_table(rows.sparkSession, table, rows.schema, partition_by)
    _overwrite(rows.hint("rebalance", *partition_by), table, "dynamic")


def replace_table_months(
    rows: DataFrame, table: str, month_column: str, rebalance: bool = True
) -> None:
    """Overwrite the months present in ``rows``, creating a month-partitioned table if needed.

    An unpartitioned table requires a full rewrite, and any other partitioning raises an error.
    Disable ``rebalance`` to skip the shuffle when the input is already partitioned by month.
    """
    spark = rows.sparkSession
    output_df = rows.hint("rebalance", month_column) if rebalance else rows
    if not spark.catalog.tableExists(table):
        ensure_table(spark, table, rows.schema, [month_column])
        _overwrite(output_df, table, "dynamic")
    elif partitioning := partition_columns(spark, table):
        _require_partitioning(table, partitioning, [month_column])
        _overwrite(output_df, table, "dynamic")
    elif months := collect_distinct_values(rows, month_column):
        retained_df = spark.table(table).filter(
            ~F.col(month_column).isin(months).eqNullSafe(True)
        )
        rewrite_table(retained_df.unionByName(rows), table)


def delete_table_partitions(
    spark: SparkSession, table: str, partitions: Iterable[Mapping[str, int | None]]
) -> None:
    """Drop the given partitions, ignoring any that do not exist."""
    specs = [
        ", ".join(
            f"{quoted(column)} = {'NULL' if value is None else int(value)}"
            for column, value in partition.items()
        )
        for partition in partitions
    ]
    if specs:
        partition_clauses = ", ".join(f"PARTITION ({spec})" for spec in specs)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {partition_clauses}")


def _require_partitioning(
    table: str, actual: Sequence[str], expected: Sequence[str]
) -> None:
    """Raise if the partition columns differ, since an overwrite would delete unrelated rows."""
    if [name.lower() for name in actual] != [name.lower() for name in expected]:
        raise SchemaError(table, [f"is not partitioned by {', '.join(expected)}"])


def _overwrite(rows: DataFrame, table: str, mode: str) -> None:
    # DataFrameWriter.insertInto ignores this option and would use the session config instead.
    rows.sparkSession.sql(
        f"INSERT OVERWRITE TABLE {table} WITH ('partitionOverwriteMode' = '{mode}') "
        "BY NAME SELECT * FROM {rows}",
        rows=rows,
    )
