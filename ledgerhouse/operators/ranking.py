"""Select the top-ranked rows of each group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_cols: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies a rank limit of up to 1000 within each task before the shuffle, so a hot key
    shuffles at most ``n`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_key(df, keys, order_cols, 1, "_rank").drop("_rank")


def mode_per_key(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's most frequent non-null ``value_col``; ties go to the lowest value."""
    value_counts = (
        df.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    return first_per_key(value_counts, keys, [F.desc("count"), value_col]).drop("count")
