"""Exact medians for groups of any size, without a full sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.operators.joins import skew_safe_join
from ledgerhouse.workspace import materialize

# Values within a bucket differ by less than 0.1%.
_BUCKETS_PER_LOG_UNIT = 1024


def lower_median(
    df: DataFrame, keys: Sequence[str], value_col: str, id_col: str
) -> DataFrame:
    """Return each group's ``median`` and ``group_size``. Keys and values must be non-null.

    Rows with the same ``id_col`` count once, and even-sized groups use the lower middle value. The
    first pass builds a log-scale histogram to find the bucket containing the median. The second
    counts the values in that bucket only. Windows run over these counts, never over input rows.
    """
    bucket = F.floor(
        F.signum(value_col) * F.log1p(F.abs(value_col)) * _BUCKETS_PER_LOG_UNIT
    )
    bucketed = df.withColumn("_band", bucket)
    row_count = F.count_distinct(id_col).alias("_count")
    histogram = (
        bucketed.groupBy(*keys, "_band")
        .agg(row_count)
        .withColumn("group_size", F.sum("_count").over(Window.partitionBy(*keys)))
        .withColumn("_place", F.expr("(group_size + 1) div 2"))
    )
    median_buckets = materialize(_find_bucket_at_rank(histogram, keys, "_band"))
    value_counts = (
        skew_safe_join(bucketed, median_buckets, [*keys, "_band"])
        .groupBy(*keys, F.col(value_col).alias("median"), "group_size", "_place")
        .agg(row_count)
    )
    return _find_bucket_at_rank(value_counts, keys, "median").drop("_place")


def _find_bucket_at_rank(
    counts: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Return each group's bucket containing rank ``_place``, with the rank made relative to it."""
    offset = F.sum("_count").over(Window.partitionBy(*keys).orderBy(order_col)) - F.col(
        "_count"
    )
    return (
        counts.withColumn("_place", F.col("_place") - offset)
        .filter("_place BETWEEN 1 AND _count")
        .drop("_count")
    )
