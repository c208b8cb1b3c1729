"""Completeness checks for missing values and row counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.functions.months import is_valid_month
from ledgerhouse.ledger import filter_valid_months
from ledgerhouse.operators.per_column import compute_column_metrics

# Row count thresholds for a delivered month, as percentages of the version it replaces.
SHORT_PERCENT, GROWN_PERCENT = 90, 110


def count_nulls(
    df: DataFrame, group_by: Sequence[str], required_cols: Sequence[str]
) -> DataFrame:
    """Count nulls and blank strings per group and column. Required columns fail on any null."""

    def build_metrics(column: str, data_type: str) -> dict[str, str]:
        return {
            "row_count": "count(*)",
            "null_count": f"count(*) - count({column})",
            "blank_count": (
                f"count_if(trim({column}) = '')" if data_type == "string" else "0L"
            ),
        }

    return (
        compute_column_metrics(df, group_by, build_metrics)
        .withColumn("is_required", F.col("column_name").isin(*required_cols))
        .withColumn("passed", F.expr("NOT is_required OR null_count = 0"))
    )


def _count_stored_rows(ledger: DataFrame) -> DataFrame:
    return (
        filter_valid_months(ledger)
        .groupBy("process_month")
        .agg(F.count("*").alias("stored_rows"))
    )


def compare_row_counts(ledger: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compare each delivered month's row count to its previous version: new, short, grown or ok."""
    previous_delivery_count = F.lag("delivered_rows").over(
        Window.partitionBy("process_month").orderBy("delivery_id")
    )
    delivered_count = F.col("delivered_rows")
    previous_count = F.col("previous_rows")
    return (
        filter_valid_months(deliveries)
        .groupBy("delivery_id", "process_month")
        .agg(
            F.count("*").alias("delivered_rows"),
            F.count_distinct("line_id").alias("delivered_lines"),
        )
        .join(_count_stored_rows(ledger), "process_month", "left")
        .select(
            "delivery_id",
            "process_month",
            "delivered_rows",
            "delivered_lines",
            F.coalesce(previous_delivery_count, "stored_rows", F.lit(0)).alias(
                "previous_rows"
            ),
        )
        .withColumn(
            "verdict",
            F.when(previous_count == 0, "new")
            .when(delivered_count * 100 < previous_count * SHORT_PERCENT, "short")
            .when(delivered_count * 100 > previous_count * GROWN_PERCENT, "grown")
            .otherwise("ok"),
        )
    )


def compute_delivery_metrics(ledger: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count total rows, invalid-month rows, null amounts and undersized months per delivery."""
    month_rows = F.col("month_rows")
    is_short = month_rows * 100 < F.col("stored_rows") * SHORT_PERCENT
    invalid_month_rows = F.when(is_valid_month("process_month"), 0).otherwise(
        month_rows
    )
    return (
        deliveries.groupBy("delivery_id", "process_month")
        .agg(
            F.count("*").alias("month_rows"),
            F.count("amount_balance").alias("amount_rows"),
        )
        .join(_count_stored_rows(ledger), "process_month", "left")
        .groupBy("delivery_id")
        .agg(
            F.sum(month_rows).alias("row_count"),
            F.sum(invalid_month_rows).alias("bad_month_rows"),
            F.sum(month_rows - F.col("amount_rows")).alias("null_amount_rows"),
            F.count_if(is_short).alias("short_months"),
        )
    )
