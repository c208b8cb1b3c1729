"""Create-table statements for an outside warehouse database."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerhouse.sources.catalog import to_catalog_type

# The warehouse's column type for each catalog type.
WAREHOUSE_TYPES = {
    "binary": "BYTEA",
    "boolean": "BOOLEAN",
    "tinyint": "SMALLINT",
    "smallint": "SMALLINT",
    "short": "SMALLINT",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "long": "BIGINT",
    "float": "REAL",
    "double": "DOUBLE PRECISION",
    "decimal": "DECIMAL",
    "timestamp": "TIMESTAMP",
    "date": "DATE",
    "string": "VARCHAR",
}
FALLBACK_TYPE = "VARCHAR"
# A decimal keeps its precision and scale; a bare DECIMAL would cut off the cents.
_SIZED_DECIMAL_PATTERN = r"decimal\([0-9]+, ?[0-9]+\)"


def build_create_table_statement(table: str, schema: StructType) -> str:
    """The statement that creates a warehouse table for one frame, with quoted column names."""

    def warehouse_type(data_type: str) -> str:
        if re.fullmatch(_SIZED_DECIMAL_PATTERN, data_type):
            return data_type.upper()
        return WAREHOUSE_TYPES.get(data_type, FALLBACK_TYPE)

    columns = ", ".join(
        f"{identifier(field.name)} {warehouse_type(to_catalog_type(field.dataType))}"
        for field in schema
    )
    return f"CREATE TABLE IF NOT EXISTS {table} ({columns})"


def identifier(name: str) -> str:
    """``name`` quoted as standard SQL does it."""
    return '"' + name.replace('"', '""') + '"'


def build_create_table_statements(catalog_columns: DataFrame) -> DataFrame:
    """The ``ddl`` of every declared table, and how many of its columns fell back to text."""
    data_type = F.col("data_type")
    known = F.map_from_arrays(
        F.lit(list(WAREHOUSE_TYPES)), F.lit(list(WAREHOUSE_TYPES.values()))
    )
    sized = F.replace(data_type, F.lit("decimal"), F.lit(WAREHOUSE_TYPES["decimal"]))
    mapped = F.when(data_type.rlike(rf"^{_SIZED_DECIMAL_PATTERN}\z"), sized).otherwise(
        known[data_type]
    )
    definition = F.concat_ws(
        " ", "column_name", F.coalesce(mapped, F.lit(FALLBACK_TYPE))
    )
    columns = F.sort_array(
        F.collect_list(
            F.struct("column_no", "column_name", definition.alias("definition"))
        )
    )
    return catalog_columns.groupBy("table_name").agg(
        F.format_string(
            "CREATE TABLE IF NOT EXISTS %s (%s)",
            "table_name",
            F.array_join(columns["definition"], ", "),
        ).alias("ddl"),
        F.count("*").alias("column_count"),
        F.count_if(mapped.isNull()).alias("fallback_columns"),
    )
