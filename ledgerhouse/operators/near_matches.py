"""Fuzzy matching of strings within edit distance 1, without pairwise comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.operators.joins import skew_safe_join

_BLOCK_SIZE = 64


def link_within_one_edit(
    df: DataFrame, node_col: str, text_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return ``(source, target)`` edges connecting nodes whose strings are at most one edit apart.

    An edit inserts, deletes or substitutes one code point, and only rows with equal ``within``
    columns (the blocking keys) are linked. Two strings are within one edit if and only if both
    match "prefix, at most one character, suffix" for the same prefix and suffix. All strings that
    share such a pattern match each other, so linking each to the minimum node keeps them connected,
    and the edge count grows with total string length instead of with the number of pairs. Strings
    are deduplicated first, which bounds a pattern's group by the size of the alphabet.
    """
    texts = df.select(
        *within, F.col(text_col).alias("text"), F.col(node_col).alias("source")
    ).dropna()
    distinct_texts = texts.groupBy(*within, "text").agg(F.min("source").alias("target"))
    exact_edges = skew_safe_join(texts, distinct_texts, [*within, "text"]).select(
        "source", "target"
    )

    pattern_window = Window.partitionBy("pattern_high", "pattern_low")
    fuzzy_edges = _build_edit_patterns(
        distinct_texts.withColumnRenamed("target", "source"), within
    ).select("source", F.min("source").over(pattern_window).alias("target"))
    return exact_edges.union(fuzzy_edges).filter("source <> target")


def _build_edit_patterns(texts: DataFrame, within: Sequence[str]) -> DataFrame:
    """Return one row per string and wildcard pattern, with the pattern as a 128-bit hash.

    The wildcard either replaces one character or is inserted between two. Everything outside the
    block of positions containing the wildcard is hashed once per block instead of once per
    position, which limits the cost for very long strings.
    """
    outer_hash_inputs = [
        *within,
        "width",
        F.expr("left(text, block_start)"),
        F.expr("right(text, width - block_start - block_width)"),
    ]
    blocks = (
        texts.withColumn("hidden", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumn("width", F.expr("length(text) + 1 - hidden"))
        .filter("width > 0")
        .withColumn(
            "block_start", F.explode(F.expr(f"sequence(0, width - 1, {_BLOCK_SIZE})"))
        )
        .withColumn("block_width", F.expr(f"least({_BLOCK_SIZE}, width - block_start)"))
        .select(
            "source",
            "hidden",
            "block_width",
            F.expr("substring(text, block_start + 1, block_width - 1 + hidden)").alias(
                "block"
            ),
            F.xxhash64(F.lit("high"), *outer_hash_inputs).alias("outside_high"),
            F.xxhash64(F.lit("low"), *outer_hash_inputs).alias("outside_low"),
        )
    )
    inner_hash_inputs = [
        F.expr("left(block, gap)"),
        F.expr("substring(block, gap + 1 + hidden)"),
    ]
    return blocks.withColumn(
        "gap", F.explode(F.expr("sequence(0, block_width - 1)"))
    ).select(
        "source",
        F.xxhash64("outside_high", *inner_hash_inputs).alias("pattern_high"),
        F.xxhash64("outside_low", *inner_hash_inputs).alias("pattern_low"),
    )
