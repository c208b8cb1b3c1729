"""Cleansing steps for the transformed layer."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.functions.text import trim_to_null
from ledgerhouse.operators.ranking import first_per_key


def trim_columns(
    df: DataFrame, columns: Sequence[str], empty_to_null: bool = False
) -> DataFrame:
    """Trim leading and trailing spaces from the given string columns."""
    trim_fn = trim_to_null if empty_to_null else F.trim
    return df.withColumns({name: trim_fn(name) for name in columns})


def deduplicate_keep_first(df: DataFrame, key: str, sequence_col: str) -> DataFrame:
    """Deduplicate on ``key``, keeping the row with the lowest value of the unique ``sequence_col``.

    Rows with a null key are not duplicates: all are kept, and they are spread across all tasks.
    """
    null_key_salt = F.when(F.col(key).isNull(), F.col(sequence_col))
    return first_per_key(df, [key, null_key_salt], [sequence_col])


def cleanse(df: DataFrame, trim: Sequence[str], rename: Mapping[str, str]) -> DataFrame:
    """Drop exact duplicates, trim the given columns (empty strings become null) and rename columns.

    Adds ``copies``, the row's count in the input, and ``was_changed``, true if trimming altered it.
    """
    change_flags = (~trim_to_null(name).eqNullSafe(F.col(name)) for name in trim)
    deduplicated = (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
        .withColumn("was_changed", reduce(or_, change_flags, F.lit(False)))
    )
    return trim_columns(deduplicated, trim, empty_to_null=True).withColumnsRenamed(
        dict(rename)
    )
