"""Jobs that write dimension and fact tables to the analytics layer."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.analytics.fact import FactRules, FactSources, build_ledger_fact
from ledgerhouse.operators.cleansing import trim_columns
from ledgerhouse.sinks.folders import read_with_schema_of, replace_folder
from ledgerhouse.sources.catalog import qualified_table_name
from ledgerhouse.storage import child_folder


def overwrite_output(
    df: DataFrame, output_location: str, output_name: str
) -> DataFrame:
    """Overwrite the output folder with ``df`` and read the result back."""
    folder = child_folder(output_location, output_name)
    replace_folder(df, folder)
    return read_with_schema_of(df, folder)


def build_dimension(
    spark: SparkSession,
    database: str,
    table: str,
    output_location: str,
    output_name: str,
    trim: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Copy a catalog table to a dimension folder, trimming and then renaming the given columns."""
    df = trim_columns(spark.table(qualified_table_name(database, table)), trim)
    return overwrite_output(
        df.withColumnsRenamed(dict(rename or {})), output_location, output_name
    )


def build_fact(
    sources: FactSources,
    output_location: str,
    output_name: str,
    rules: FactRules = FactRules(),
) -> DataFrame:
    """Build the ledger fact table and write it to the output folder."""
    return overwrite_output(
        build_ledger_fact(sources, rules), output_location, output_name
    )
