"""A size-partitioned MinHash index that finds short items inside long texts.

MinHash estimates Jaccard similarity, which is tiny between an item and a long text that contains
it. Items are therefore partitioned by size, in powers of two, and for each partition a text is
split into windows no larger than that partition's items. An item that shares a MinHash value with a
window is a candidate, and is verified against the actual shingles.

If a text contains a fraction c of an item's q shingles, at any position, each shared shingle has
the minimum hash of both the item and its window with probability at least 1 / 2q. Each hash
function therefore finds the pair with probability at least c / 2, regardless of text length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerhouse.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    WordBuffer,
    group_indices,
    positions_in_group,
    concat_ranges,
    mix64,
    split_words,
)

# Items of this size or larger share the last partition; larger windows would save little.
_MAX_WINDOW_SIZE = 64
_OTHER_SEPARATORS = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"


class _IndexPartition:
    """Sorted item signatures with a bitmap prefilter that rejects most non-matching lookups."""

    def __init__(self, signatures: np.ndarray, items: np.ndarray):
        order = np.argsort(signatures, axis=None)
        self._signatures = signatures.ravel()[order]
        self._items = np.tile(items.astype(np.int32), len(signatures))[order]
        self._is_taken = np.zeros(16 << signatures.size.bit_length(), bool)
        self._is_taken[self._slots(self._signatures)] = True

    def lookup(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of value indices and item indices for all signature matches."""
        hits = np.flatnonzero(self._is_taken[self._slots(values)])
        starts = np.searchsorted(self._signatures, values[hits])
        counts = np.searchsorted(self._signatures, values[hits], "right") - starts
        return np.repeat(hits, counts), self._items[concat_ranges(starts, counts)]

    def _slots(self, values: np.ndarray) -> np.ndarray:
        return values.view(np.int64) & (len(self._is_taken) - 1)


class ContainmentIndex:
    """Finds items that have at least a ``threshold`` fraction of their shingles in a text.

    Each match is missed with probability at most ``miss_rate``, and there are no false positives.
    An item shorter than a shingle counts as one shingle. Items below ``min_words`` are skipped.
    """

    def __init__(
        self,
        items: pa.Array,
        shingle_words: int,
        min_words: int,
        threshold: float,
        miss_rate: float,
    ):
        num_hashes = math.ceil(math.log(miss_rate) / math.log1p(-threshold / 2))
        self._multipliers = mix64(
            np.arange(1, num_hashes + 1, dtype=np.uint64)
        ) | np.uint64(1)
        self._threshold = threshold
        self._items = _tokenize_normalized(items)
        self._widths = np.minimum(self._items.counts, shingle_words)
        is_eligible = self._items.counts >= max(min_words, 1)
        self._partitions = {
            width: self._by_size(
                np.flatnonzero(is_eligible & (self._widths == width)), width
            )
            for width in np.unique(self._widths[is_eligible]).tolist()
        }

    def search(self, texts: pa.Array) -> list[list[tuple[int, float]]]:
        """Return a list of ``(item index, containment)`` matches for each text."""
        words = _tokenize_normalized(texts)
        matches = [[] for _ in range(len(texts))]
        for text_index, pairs in groupby(self._candidates(words), itemgetter(0)):
            text_words = words.of_text(text_index)
            shingles_by_width = {}
            for _, item_index in pairs:
                width = self._widths[item_index]
                if width not in shingles_by_width:
                    shingles_by_width[width] = _shingles(text_words, width)
                item_shingles = _shingles(self._items.of_text(item_index), width)
                containment = len(item_shingles & shingles_by_width[width]) / len(
                    item_shingles
                )
                if containment >= self._threshold:
                    matches[text_index].append((item_index, containment))
        return matches

    def _by_size(self, items: np.ndarray, width: int) -> dict[int, _IndexPartition]:
        counts = self._items.counts[items] - width + 1
        shingle_starts = concat_ranges(self._items.first[items], counts)
        hashes = _shingle_hashes(self._items.hashes(), width)[shingle_starts]
        starts = np.cumsum(counts) - counts
        min_hashes = np.array(
            [np.minimum.reduceat(hashes * m, starts) for m in self._multipliers]
        )
        sizes = np.array(
            [len(np.unique(group)) for group in np.split(hashes, starts[1:])]
        )
        windows = np.minimum(1 << np.log2(sizes).astype(np.int64), _MAX_WINDOW_SIZE)
        return {
            window: _IndexPartition(
                min_hashes[:, windows == window], items[windows == window]
            )
            for window in np.unique(windows).tolist()
        }

    def _candidates(self, words: WordBuffer) -> Iterator[tuple[int, int]]:
        """Yield distinct (text, item) index pairs that share a MinHash value, sorted by text."""
        word_hashes, pairs = words.hashes(), np.empty(0, np.int64)
        for width, partitions in self._partitions.items():
            for texts, items in self._collisions(words, word_hashes, width, partitions):
                pairs = np.union1d(pairs, texts * len(self._widths) + items)
        return (divmod(pair, len(self._widths)) for pair in pairs.tolist())

    def _collisions(
        self,
        words: WordBuffer,
        word_hashes: np.ndarray,
        width: int,
        partitions: dict[int, _IndexPartition],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        min_window = min(partitions)
        max_window = max(partitions)
        counts = np.maximum(words.counts - width + 1, 0)
        # Pad each text by repeating its last shingle so that no window crosses a text boundary.
        padded_counts = -(-counts // max_window) * max_window
        text_indices = group_indices(padded_counts)
        shingle_starts = words.first[text_indices] + np.minimum(
            positions_in_group(padded_counts), counts[text_indices] - 1
        )
        hashes = (
            _shingle_hashes(word_hashes, width)[shingle_starts]
            .reshape(-1, min_window)
            .T.copy()
        )
        for multiplier in self._multipliers:
            min_hashes = (hashes * multiplier).min(axis=0)
            window = min_window
            for target_window, partition in partitions.items():
                while window < target_window:
                    min_hashes = np.minimum(min_hashes[::2], min_hashes[1::2])
                    window = 2 * window
                hits, items = partition.lookup(min_hashes)
                yield text_indices[hits * window], items


def _tokenize_normalized(texts: pa.Array) -> WordBuffer:
    """Split texts into lowercase alphanumeric tokens so that matching ignores formatting."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _OTHER_SEPARATORS, " "
    )
    return split_words(normalized, PUNCTUATION_SPLIT_TABLE)


def _shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every shingle of ``width`` words, including those that cross a text boundary."""
    hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += word_hashes[offset : offset + len(hashes)]
    return mix64(hashes)


def _shingles(words: list[bytes], width: int) -> set[tuple[bytes, ...]]:
    return set(zip(*(words[offset:] for offset in range(width))))
