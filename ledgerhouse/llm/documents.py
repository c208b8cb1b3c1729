"""Column expressions for a documents table with at least ``doc_id`` and ``text`` columns."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def document_key() -> Column:
    """Build a key that distinguishes documents even when ids are duplicated or null.

    The key sorts by id, with nulls last.
    """
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def deduplicate_and_join(
    docs: DataFrame, key_expr: Column, right_df: DataFrame, how: str
) -> DataFrame:
    """Deduplicate ``docs`` by ``key_expr`` and join to ``right_df`` on its first column.

    The deduplication and the join share a single shuffle.
    """
    key = right_df.schema[0]
    # Match the key type exactly: even a nullability mismatch makes the join reshuffle the texts.
    keyed_df = docs.withColumn(key.name, key_expr.cast(key.dataType))
    return (
        keyed_df.dropDuplicates([key.name]).join(right_df, key.name, how).drop(key.name)
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``num_folds`` is ``fold``; false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
