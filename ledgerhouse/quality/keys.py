"""Checks for duplicate keys, which inflate amounts in joins, and orphan keys, which drop rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.functions.columns import key_text, all_not_null, row_digest
from ledgerhouse.operators.joins import skew_safe_join


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with total and distinct row counts, ignoring keys that contain nulls.

    Rows are compared by a 128-bit digest, so only the key and 16 bytes per row are shuffled.
    """
    high, low = row_digest(df.columns)
    return (
        df.filter(all_not_null(key))
        .groupBy(*key, high.alias("_high"), low.alias("_low"))
        .count()
        .groupBy(*key)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("variant_count"))
        .filter("row_count > 1")
        .select(key_text(key).alias("key_text"), "row_count", "variant_count")
    )


def count_orphans(
    df: DataFrame, reference_df: DataFrame, key: Sequence[str], group_by: Sequence[str]
) -> DataFrame:
    """Count rows with a null key column and rows with no match in ``reference_df``, per group.

    Rows are pre-aggregated by key, so a hot key contributes only one row per group to the join.
    """
    reference_keys = (
        reference_df.select(*key).distinct().withColumn("_is_known", F.lit(True))
    )
    is_orphan = all_not_null(key) & F.col("_is_known").isNull()
    return (
        skew_safe_join(df.groupBy(*group_by, *key).count(), reference_keys, key, "left")
        .groupBy(*group_by)
        .agg(
            F.sum("count").alias("checked_rows"),
            F.sum(F.when(all_not_null(key), 0).otherwise(F.col("count"))).alias(
                "null_key_rows"
            ),
            F.sum(F.when(is_orphan, F.col("count")).otherwise(0)).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
        )
    )
