"""Equi-joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.functions.columns import quoted, unique_column_name

_MAX_HOT_KEYS = 1000
_COPIES_PER_BLOCK = 1 << 16


def skew_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` without sending a hot key to a single task. Null keys never match.

    Spark broadcasts a side that is under the broadcast threshold. Otherwise it shuffles, and
    adaptive query execution (AQE) splits skewed partitions (of the left side for outer, semi and
    anti joins) across tasks. However, AQE silently skips the split whenever it can reuse a
    partitioning: when an input was just grouped or joined on the same keys, or the result is
    grouped by them next. Those cases are common here, so a hash of the keys is added as an extra
    join key. It matches the same rows, and no adjacent operator is partitioned by it.
    """
    key_schema = left.select(*keys).union(right.select(*keys)).schema
    key_hash = F.hash(*(F.col(field.name).cast(field.dataType) for field in key_schema))
    hash_col = unique_column_name("_key_hash", left, right)
    return (
        left.withColumn(hash_col, key_hash)
        .join(right.withColumn(hash_col, key_hash), [*keys, hash_col], how)
        .drop(hash_col)
    )


def skew_safe_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join on keys that may also be skewed on the right side.

    AQE can split both sides only for an inner join, so unmatched rows are unioned in separately.
    """
    unmatched = skew_safe_join(left, right.select(*keys).distinct(), keys, "left_anti")
    return skew_safe_join(left, right, keys).unionByName(
        unmatched, allowMissingColumns=True
    )


def salted_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_part: int = 1000
) -> DataFrame:
    """Join like :func:`skew_safe_left_join` when the left side is too expensive to compute twice.

    Right rows must be distinct. A hot key's right rows are hashed into salt buckets, and its left
    rows are replicated to every bucket. Only the 1000 hottest keys are salted, so Spark knows that
    the list is small. Any other key has under 0.1% of the right rows and uses a single bucket.
    """
    num_salts_col, salt_col, matched_col = (
        unique_column_name(name, left, right) for name in ("_parts", "_part", "_found")
    )
    hot_keys = (
        right.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.ceil(F.count("*") / rows_per_part).alias(num_salts_col))
        .filter(F.col(num_salts_col) > 1)
        .orderBy(F.desc(num_salts_col), *keys)
        .limit(_MAX_HOT_KEYS)
    )
    num_salts = F.coalesce(num_salts_col, F.lit(1))
    replicated_left = skew_safe_join(left, hot_keys, keys, "left").withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    salted_right = skew_safe_join(right, hot_keys, keys, "left").withColumns(
        {
            salt_col: F.pmod(F.xxhash64(*map(quoted, right.columns)), num_salts),
            matched_col: F.lit(True),
        }
    )
    return (
        skew_safe_join(
            replicated_left, salted_right.drop(num_salts_col), [*keys, salt_col], "left"
        )
        .filter(F.col(matched_col) | F.isnull(num_salts_col))
        .drop(num_salts_col, salt_col, matched_col)
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Emit each row ``count_col`` times, but at least once, and drop that column.

    Rows are exploded in two steps to keep the intermediate arrays small for large counts.
    """
    block_col = unique_column_name("_block", df)
    copy_col = unique_column_name("_copy", df)
    count = F.greatest(F.col(count_col), F.lit(1))
    block_end = F.least(F.col(block_col) + _COPIES_PER_BLOCK - 1, count)
    return (
        df.withColumn(
            block_col, F.explode(F.sequence(F.lit(1), count, F.lit(_COPIES_PER_BLOCK)))
        )
        .withColumn(copy_col, F.explode(F.sequence(block_col, block_end)))
        .drop(count_col, block_col, copy_col)
    )
