"""Exact column profiling."""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType, LongType

from ledgerhouse.functions.columns import quoted
from ledgerhouse.operators.per_column import compute_column_metrics

# Warehouse text column widths in bytes, from the default to the maximum.
TEXT_WIDTHS = (256, 1024, 4096, 16384, 65535)


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, distinct count, top value frequency and numeric range.

    Each column is read once. Metrics are derived from value counts, computed in one aggregation per
    data type. Partial aggregation reduces a frequent value to one row per task.
    """
    columns_by_type = defaultdict(list)
    for field in df.schema:
        is_integer = isinstance(field.dataType, IntegralType)
        columns_by_type[LongType() if is_integer else field.dataType].append(field.name)
    profiles = (
        _profile_same_type_columns(df, names, data_type)
        for data_type, names in columns_by_type.items()
    )
    names = df.sparkSession.tvf.explode(F.lit(df.columns)).toDF("column_name")
    return names.join(reduce(DataFrame.union, profiles), "column_name", "left").fillna(
        0, ["null_count", "distinct_count", "top_count"]
    )


def _profile_same_type_columns(
    df: DataFrame, columns: list[str], data_type: DataType
) -> DataFrame:
    stack_args = ", ".join(
        f"{position}, CAST({quoted(name)} AS {data_type.simpleString()})"
        for position, name in enumerate(columns)
    )
    value, count = F.col("value"), F.col("count")
    numeric_value = (
        value if isinstance(data_type, LongType | DecimalType) else F.lit(None)
    )
    return (
        df.selectExpr(f"stack({len(columns)}, {stack_args}) AS (position, value)")
        .groupBy("position", "value")
        .count()
        .groupBy(F.lit(columns)[F.col("position")].alias("column_name"))
        .agg(
            F.sum(F.when(value.isNull(), count)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.when(value.isNotNull(), count)).alias("top_count"),
            F.min(numeric_value).cast("decimal(38,2)").alias("min_number"),
            F.max(numeric_value).cast("decimal(38,2)").alias("max_number"),
        )
    )


def measure_text_widths(df: DataFrame) -> DataFrame:
    """Compute each string column's maximum length, overflow counts and smallest width that fits."""

    def build_metrics(column: str, _data_type: str) -> dict[str, str]:
        return {
            "max_chars": f"coalesce(max(length({column})), 0)",
            "max_bytes": f"coalesce(max(octet_length({column})), 0)",
            "rows_over_default": f"count_if(octet_length({column}) > {TEXT_WIDTHS[0]})",
            "rows_over_limit": f"count_if(octet_length({column}) > {TEXT_WIDTHS[-1]})",
        }

    string_df = df.select(
        *(quoted(name) for name, data_type in df.dtypes if data_type == "string")
    )
    candidate_widths = (
        F.when(F.col("max_bytes") <= width, width) for width in TEXT_WIDTHS
    )
    return compute_column_metrics(string_df, [], build_metrics).withColumn(
        "suggested_width", F.coalesce(*candidate_widths)
    )
