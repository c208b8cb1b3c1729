"""Near-duplicate detection using the Hamming distance between SimHash fingerprints."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerhouse.functions.columns import unique_column_name
from ledgerhouse.llm.ball_hashing import find_hamming_edges
from ledgerhouse.llm.batches import with_text_columns
from ledgerhouse.llm.documents import document_key, deduplicate_and_join
from ledgerhouse.llm.words import group_indices, concat_ranges, split_words
from ledgerhouse.operators.graph import connected_components
from ledgerhouse.operators.joins import skew_safe_join
from ledgerhouse.workspace import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_HASH_SEED = 42
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def with_simhash(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint``, a 64-bit long with the bits set in over half of the shingle hashes.

    Shingles are ASCII-lowercased word n-grams, including duplicates, hashed with XXH64. Texts
    shorter than ``shingle_words`` form one shingle, and long texts are not truncated. Null texts
    and texts without words get fingerprint 0. All rows and other columns are preserved; an existing
    ``fingerprint`` column is replaced.
    """
    return with_text_columns(
        docs, partial(_compute_simhashes, width=shingle_words), "fingerprint long"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row, including duplicates.

    Fingerprints within Hamming distance ``max_distance`` are linked. ``component_id`` is the lowest
    id in the connected component, and is null only if all its ids are null. Texts without words
    are grouped like any others. Other columns are ignored, and empty input returns an empty result.
    """
    fingerprints = _materialize_fingerprints(docs, shingle_words)
    representatives = _find_representatives(fingerprints, max_distance).drop("key")
    return skew_safe_join(fingerprints, representatives, ["fingerprint"]).select(
        "key.doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to one row per group from :func:`near_duplicate_groups`, keeping all columns.

    The row with the lowest id is kept (nulls last). Ties are broken by a hash of the text.
    """
    representatives = _find_representatives(
        _materialize_fingerprints(docs, shingle_words), max_distance
    ).filter("key = keeper")
    representative_keys = representatives.select(
        F.col("key").alias(unique_column_name("_key", docs))
    )
    return deduplicate_and_join(docs, document_key(), representative_keys, "left_semi")


def _materialize_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    keyed_docs = docs.select(document_key().alias("key"), "text")
    return materialize(with_simhash(keyed_docs, shingle_words).drop("text"))


def _find_representatives(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each fingerprint's lowest ``key`` and its component's lowest key as ``keeper``."""
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    components = connected_components(
        find_hamming_edges(distinct_fingerprints, max_distance)
    )
    membership = materialize(
        skew_safe_join(
            distinct_fingerprints,
            components.toDF("fingerprint", "component"),
            ["fingerprint"],
            "left",
        ).withColumn("component", F.coalesce("component", "fingerprint"))
    )
    representatives = membership.groupBy("component").agg(F.min("key").alias("keeper"))
    return skew_safe_join(membership, representatives, ["component"])


def _compute_simhashes(texts: pa.Array, width: int) -> list[np.ndarray]:
    words = split_words(texts)
    widths = np.minimum(words.counts, width)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    text_indices = group_indices(shingle_counts)
    first_word = concat_ranges(words.first[:-1], shingle_counts)
    starts = words.starts[first_word]
    ends = words.starts[first_word + widths[text_indices]] - 1
    data = words.data.tobytes()
    spans = zip(memoryview(starts), memoryview(ends))
    digests = (xxh64_intdigest(data[start:end], _HASH_SEED) for start, end in spans)
    hashes = np.fromiter(digests, "<u8", len(starts))
    # Counting byte values first takes 8 passes over the hashes instead of 64.
    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return [np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()]
