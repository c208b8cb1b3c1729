"""Publish analytics tables to the warehouse."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.errors import ValidationError
from ledgerhouse.functions.columns import all_not_null
from ledgerhouse.operators.changes import upsert_rows
from ledgerhouse.sinks.folders import replace_folder
from ledgerhouse.sinks.warehouse import (
    delete_table_partitions,
    reload_table,
    replace_table_months,
    require_non_null_months,
    rewrite_table,
    with_warehouse_types,
)
from ledgerhouse.sources.catalog import qualified_table_name
from ledgerhouse.workspace import (
    collect_control_rows,
    collect_distinct_values,
    materialize,
)


def publish_dimension(
    spark: SparkSession, source_database: str, source_table: str, target_table: str
) -> None:
    """Fully reload a warehouse dimension from a catalog table, replacing all existing data."""
    publish_dimension_rows(
        spark.table(qualified_table_name(source_database, source_table)), target_table
    )


def publish_dimension_rows(df: DataFrame, target_table: str) -> None:
    reload_table(with_warehouse_types(df, decode_binary=True), target_table)


def publish_fact(
    spark: SparkSession,
    source_table: DataFrame | str,
    target_table: str,
    month_column: str,
    rebalance: bool = True,
) -> None:
    """Overwrite only the fact table's month partitions that are present in ``source_table``.

    A null month raises a ``ValidationError`` before anything is written. If the source is already
    partitioned by month, pass ``rebalance=False`` to avoid a shuffle.
    """
    df = spark.table(source_table) if isinstance(source_table, str) else source_table
    require_non_null_months(df, month_column, f"load of {target_table}")
    publish_fact_rows(df, target_table, month_column, rebalance)


def publish_fact_rows(
    df: DataFrame, target_table: str, month_column: str, rebalance: bool = True
) -> None:
    """Like :func:`publish_fact`, but assumes that the month column contains no nulls."""
    replace_table_months(
        with_warehouse_types(df), target_table, month_column, rebalance
    )


def delete_empty_months(
    df: DataFrame, target_table: str, month_column: str, rebuilt_months: Iterable[int]
) -> None:
    """Delete partitions for ``rebuilt_months`` with no rows in ``df``, which an overwrite skips."""
    empty_months = set(rebuilt_months) - set(collect_distinct_values(df, month_column))
    partitions = [{month_column: month} for month in empty_months]
    delete_table_partitions(df.sparkSession, target_table, partitions)


def verify_row_count(
    source_df: DataFrame, target_table: str, month_column: str | None = None
) -> int:
    """Return the source row count, raising a ``ValidationError`` if the target count differs.

    With a ``month_column``, counts are compared per month, ignoring months not in ``source_df``.
    """
    group_key = F.col(month_column) if month_column else F.lit("all")
    source_counts = dict(
        collect_control_rows(source_df.groupBy(group_key).count(), "published months")
    )
    target_df = source_df.sparkSession.table(target_table)
    if month_column:
        target_df = target_df.filter(group_key.isin(list(source_counts)))
    if (
        dict(
            collect_control_rows(
                target_df.groupBy(group_key).count(), "published months"
            )
        )
        != source_counts
    ):
        raise ValidationError(f"load of {target_table}", ["row_count"])
    return sum(source_counts.values())


def quarantine_incomplete_keys(
    df: DataFrame, keys: Sequence[str], folder: str
) -> DataFrame:
    """Quarantine rows with a null merge key in ``folder`` and return the remaining rows."""
    replace_folder(df.filter(~all_not_null(keys)), folder)
    return df.filter(all_not_null(keys))


def upsert_table(
    source_df: DataFrame, target_table: str, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``source_df`` on unique ``keys`` and return the merged rows with ``merge_action``.

    The target table is not modified until the merged result is fully materialized.
    """
    merged_df = materialize(
        upsert_rows(source_df.sparkSession.table(target_table), source_df, keys)
    )
    rewrite_table(merged_df.drop("merge_action"), target_table)
    return merged_df
