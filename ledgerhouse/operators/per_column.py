"""Compute the same metrics for every column of a wide table in a single pass."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.functions.columns import quoted, text_literal


def compute_column_metrics(
    df: DataFrame,
    group_by: Sequence[str],
    metrics_fn: Callable[[str, str], Mapping[str, str]],
) -> DataFrame:
    """Return one row per group and column of ``df``: group keys, ``column_name`` and the metrics.

    ``metrics_fn`` takes a quoted column name and its type, and returns SQL aggregate expressions
    keyed by output name. Only the aggregated rows are unpivoted, never the input table.
    """

    def metrics_struct_sql(name: str, data_type: str) -> str:
        fields = (
            f"{sql} AS {alias}"
            for alias, sql in metrics_fn(quoted(name), data_type).items()
        )
        return f"struct({text_literal(name)} AS column_name, {', '.join(fields)})"

    structs_sql = ", ".join(
        metrics_struct_sql(name, data_type) for name, data_type in df.dtypes
    )
    return (
        df.groupBy(*group_by)
        .agg(F.expr(f"array({structs_sql})").alias("_measured"))
        .select(*group_by, F.inline("_measured"))
    )
