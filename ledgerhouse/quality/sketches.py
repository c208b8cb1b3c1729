"""Approximate profiles for routine use. Each scans once and shuffles only bounded-size sketches."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.operators.per_column import compute_column_metrics

# 2^13 HyperLogLog registers estimate a distinct count with a standard error of about 1.2%.
DISTINCT_PRECISION = 13
# A KLL sketch of this size has a normalized rank error of about 0.03%.
QUANTILE_SKETCH_SIZE = 8192
# This many counters bound the error in a frequent item's count to 0.05% of the total rows.
FREQUENT_ITEMS_SKETCH_SIZE = 6000


def estimate_distinct_values(df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute exact ``filled_rows`` and a HyperLogLog ``distinct_estimate`` per group and column."""

    def build_metrics(column: str, data_type: str) -> dict[str, str]:
        # Hash first to support all data types and count empty strings, which the sketch would skip.
        hashed = f"if({column} IS NULL, NULL, xxhash64({column}))"
        value = column if data_type in ("int", "bigint") else hashed
        sketch = f"hll_sketch_agg({value}, {DISTINCT_PRECISION})"
        return {
            "filled_rows": f"count({column})",
            "distinct_estimate": f"hll_sketch_estimate({sketch})",
        }

    return compute_column_metrics(df, group_by, build_metrics)


def estimate_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    amount_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Estimate the named quantiles of a decimal column per group, with an exact ``row_count``.

    The KLL sketch stores integer cents rather than floats, so each estimate is an observed amount.
    """
    amount_type = df.schema[amount_col].dataType
    factor = 10**amount_type.scale
    sketch = F.kll_sketch_agg_bigint(
        (F.col(amount_col) * factor).cast("bigint"), QUANTILE_SKETCH_SIZE
    )
    estimates = F.kll_sketch_get_quantile_bigint(
        sketch, F.lit(list(quantiles.values()))
    )
    return (
        df.filter(F.col(amount_col).isNotNull())
        .groupBy(*group_by)
        .agg(F.count("*").alias("row_count"), estimates.alias("estimates"))
        .select(
            *group_by,
            "row_count",
            *(
                (F.col("estimates")[i].cast("decimal(20,0)") / factor)
                .cast(amount_type)
                .alias(name)
                for i, name in enumerate(quantiles)
            ),
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find integer column values occurring in at least ``min_share`` of rows, with estimated counts.

    The reporting threshold is 90% of ``min_share`` to avoid false negatives.
    """
    threshold = 0.9 * min_share
    top_k = math.ceil(1 / threshold) + 1

    def build_metrics(column: str, _data_type: str) -> dict[str, str]:
        return {
            "all_rows": "count(*)",
            "frequent": f"approx_top_k(bigint({column}), {top_k}, {FREQUENT_ITEMS_SKETCH_SIZE})",
        }

    return (
        compute_column_metrics(df.select(*columns), [], build_metrics)
        .selectExpr(
            "column_name", "all_rows", "inline(frequent) AS (key_value, estimated_rows)"
        )
        .filter(F.col("estimated_rows") >= F.col("all_rows") * threshold)
        .filter("key_value IS NOT NULL")
        .drop("all_rows")
    )
