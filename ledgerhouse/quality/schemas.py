"""Validate stored tables and procedure results against their catalog schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.errors import SchemaError
from ledgerhouse.sources.catalog import to_catalog_type
from ledgerhouse.sources.recordings import Recording
from ledgerhouse.workspace import collect_control_rows, create_small_dataframe


def compare_schemas(
    tables: Mapping[str, DataFrame], catalog_columns: DataFrame, enforce: bool = False
) -> DataFrame:
    """Return a ``finding`` for every stored or declared column: ok, missing, extra or type_changed.

    Case, column order and nullability are ignored. With ``enforce``, any finding other than ok
    raises a ``SchemaError`` listing all mismatches.
    """
    stored_columns = create_small_dataframe(
        catalog_columns.sparkSession,
        (
            {
                "table_name": table_name,
                "column_name": field.name.lower(),
                "actual_type": to_catalog_type(field.dataType),
            }
            for table_name, df in tables.items()
            for field in df.schema
        ),
        "table_name string, column_name string, actual_type string",
    )
    expected = F.col("expected_type")
    actual = F.col("actual_type")
    findings = (
        catalog_columns.filter(F.col("table_name").isin(*tables))
        .select("table_name", "column_name", F.col("data_type").alias("expected_type"))
        .join(stored_columns, ["table_name", "column_name"], "full")
        .withColumn(
            "finding",
            F.when(actual.isNull(), "missing")
            .when(expected.isNull(), "extra")
            .when(expected != actual, "type_changed")
            .otherwise("ok"),
        )
    )
    if enforce and (
        mismatches := collect_control_rows(
            findings.filter("finding <> 'ok'"), "schema findings"
        )
    ):
        messages = sorted(
            f"{row.table_name}.{row.column_name} {row.finding}" for row in mismatches
        )
        raise SchemaError("stored tables differ from the catalog", messages)
    return findings


def detect_result_column_drift(recording: Recording) -> DataFrame:
    """Report each run's duplicate, extra, missing and moved columns, with affected row counts."""
    runs = recording.counted_runs().filter("size(column_names) > 0")
    actual_columns = (
        recording.run_columns()
        .groupBy("run_id", "column_name")
        .agg((F.min("position") + 1).alias("actual_no"), F.count("*").alias("uses"))
    )
    expected_columns = recording.runs.join(
        recording.declared_columns(), "table_name"
    ).select("run_id", "column_name", F.col("column_no").alias("expected_no"))
    issue = (
        F.when(F.col("uses") > 1, "duplicate")
        .when(F.col("expected_no").isNull(), "extra")
        .when(F.col("actual_no").isNull(), "missing")
        .when(F.col("actual_no") != F.col("expected_no"), "moved")
    )
    return (
        actual_columns.join(expected_columns, ["run_id", "column_name"], "full")
        .select(
            "run_id", "column_name", issue.alias("issue"), "actual_no", "expected_no"
        )
        .filter("issue IS NOT NULL")
        .join(runs.selectExpr("run_id", "row_count AS affected_rows"), "run_id")
    )
