"""Detection and removal of documents that contain benchmark items."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.errors import ConfigurationError
from ledgerhouse.functions.columns import unique_column_name
from ledgerhouse.llm.batches import with_text_columns
from ledgerhouse.llm.containment import ContainmentIndex
from ledgerhouse.llm.documents import document_key, text_or_empty
from ledgerhouse.operators.joins import skew_safe_join
from ledgerhouse.operators.ordered import running_sum, with_running_aggregates
from ledgerhouse.workspace import collect_distinct_values, materialize

# Index overhead per item, in addition to its text.
_ITEM_BYTES = 2048


@dataclass(frozen=True)
class ContaminationConfig:
    """Match criteria and execution settings for contamination detection.

    A document matches an item if it contains at least a ``threshold`` fraction of the item's
    distinct shingles of ``shingle_words`` words, ignoring position, case and punctuation. An item
    shorter than a shingle must appear in full; raise ``min_words`` to skip items too short to
    indicate contamination. A match is missed with probability at most ``miss_rate``. The benchmark
    index is sent to tasks in blocks of about ``block_bytes``. The corpus is scanned once per block
    and never shuffled.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    min_words: int = 1
    miss_rate: float = 1e-9
    block_bytes: int = 128 << 20

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
            and self.shingle_words > 0
        ):
            raise ConfigurationError(f"no search is possible with {self}")


def find_contamination(
    docs_df: DataFrame,
    items_df: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return ``(doc_id, item_id, containment)`` for each ``(item_id, text)`` found in a document.

    Texts are never truncated. Null texts and texts without words never match. Rows with the same
    ID and text count once in either input, and IDs may be null. Other columns are ignored. The
    result is empty if either input is empty.
    """
    return _find_matches(docs_df, items_df, config).select(
        "key.doc_id", "item_id", "containment"
    )


def contamination_report(
    docs_df: DataFrame,
    items_df: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return ``(doc_id, contaminated, n_items, containment, best_item)`` per row of ``docs_df``.

    Summarizes :func:`find_contamination`. The best item has the highest containment, with ties
    broken by lowest ID. Clean documents have a null best item and a containment of 0.
    """
    summary_df = (
        _find_matches(docs_df, items_df, config)
        .groupBy("key")
        .agg(
            F.count("*").alias("n_items"),
            F.max("containment").alias("containment"),
            F.min(F.struct(-F.col("containment"), "item_id"))["item_id"].alias(
                "best_item"
            ),
        )
    )
    return skew_safe_join(
        docs_df.select(document_key().alias("key")), summary_df, ["key"], "left"
    ).select(
        "key.doc_id",
        F.isnotnull("n_items").alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        F.zeroifnull("containment").alias("containment"),
        "best_item",
    )


def drop_contaminated(
    docs_df: DataFrame,
    items_df: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop rows flagged by :func:`find_contamination`, preserving duplicates among the rest."""
    join_key = unique_column_name("_key", docs_df)
    matched_keys_df = materialize(
        _find_matches(docs_df, items_df, config)
        .select(F.col("key").alias(join_key))
        .distinct()
    )
    return skew_safe_join(
        docs_df.withColumn(join_key, document_key()),
        matched_keys_df,
        [join_key],
        "left_anti",
    ).drop(join_key)


def _find_matches(
    docs_df: DataFrame, items_df: DataFrame, config: ContaminationConfig
) -> DataFrame:
    distinct_items_df = items_df.select(
        "item_id", text_or_empty().alias("text")
    ).distinct()
    cumulative_bytes = running_sum(F.octet_length("text").cast("long") + _ITEM_BYTES)
    blocks_df = materialize(
        with_running_aggregates(
            distinct_items_df,
            [],
            ["item_id", "text"],
            include_current=False,
            before=cumulative_bytes,
        )
    ).withColumn("block", F.floor(F.col("before") / config.block_bytes))
    keyed_df = docs_df.select(document_key().alias("key"), "text")
    match_dfs = [
        materialize(
            _search_block(
                keyed_df, blocks_df.filter(F.col("block") == block_id), config
            )
        )
        for block_id in collect_distinct_values(blocks_df, "block") or [0]
    ]
    return reduce(DataFrame.union, match_dfs).distinct()


def _search_block(
    keyed_df: DataFrame, block_df: DataFrame, config: ContaminationConfig
) -> DataFrame:
    items = block_df.toArrow()
    item_ids = items["item_id"].to_pylist()
    id_type = block_df.schema["item_id"].dataType
    index = ContainmentIndex(
        items["text"].combine_chunks(),
        config.shingle_words,
        config.min_words,
        config.threshold,
        config.miss_rate,
    )

    def match_items(texts: pa.Array) -> list[list]:
        return [
            [
                [(item_ids[i], score) for i, score in matches]
                for matches in index.search(texts)
            ]
        ]

    schema = (
        f"matches array<struct<item_id: {id_type.simpleString()}, containment: double>>"
    )
    return with_text_columns(keyed_df, match_items, schema).select(
        "key", F.inline("matches")
    )
