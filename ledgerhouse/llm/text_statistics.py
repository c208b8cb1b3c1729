"""Language-agnostic document statistics that distinguish prose from menus, spam and repetition."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from ledgerhouse.llm.words import (
    WordBuffer,
    group_indices,
    split_words,
    sum_by_group,
    text_bytes,
)

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "short_words",
    "upper_case",
    "digits",
    "punctuation",
    "symbols",
    "repeated_words",
    "commonest_word",
    "stuttered_words",
    "repeated_lines",
)

_PUNCTUATION = ".,;:'\"()-"
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    _PUNCTUATION,
    "".join(sorted(set(string.punctuation) - set(_PUNCTUATION))),
)
_CHAR_CLASS_MASK = np.array(
    [[chr(byte) in char_class for char_class in _CHAR_CLASSES] for byte in range(256)],
    float,
)
_LINE_SPLIT_TABLE = bytes.maketrans(b"\n\r ", b"  _")
_SHORT_WORD_BYTES = 3


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a row of ``STATISTICS`` per text. Ratios are square-rooted to stabilize variance."""
    data, offsets = text_bytes(texts)
    lengths = np.diff(offsets)
    words = split_words(texts)
    lines = split_words(texts, _LINE_SPLIT_TABLE)
    word_count = np.maximum(words.counts, 1)
    word_bytes = np.diff(words.starts) - 1
    byte_counts = np.bincount(
        group_indices(lengths) * 256 + data, minlength=len(texts) * 256
    )
    ratios = [
        sum_by_group(word_bytes <= _SHORT_WORD_BYTES, words.counts) / word_count,
        *(byte_counts.reshape(-1, 256) @ _CHAR_CLASS_MASK).T / np.maximum(lengths, 1),
        *_compute_repetition_stats(words) / word_count,
        _compute_repetition_stats(lines)[0] / np.maximum(lines.counts, 1),
    ]
    length_stats = [
        words.counts,
        sum_by_group(word_bytes, words.counts) / word_count,
        words.counts / np.maximum(lines.counts, 1),
    ]
    return np.column_stack([*np.log1p(length_stats), *np.sqrt(ratios)])


def _compute_repetition_stats(words: WordBuffer) -> np.ndarray:
    """Count each text's word repeats: in total, of the most frequent word, and consecutive."""
    text_count = len(words.counts)
    text_indices = group_indices(words.counts)
    keys = text_indices << 40 | (words.hashes() >> np.uint64(24)).view(np.int64)
    unique_keys, counts = np.unique(keys, return_counts=True)
    top_word_repeats = np.zeros(text_count, np.int64)
    np.maximum.at(top_word_repeats, unique_keys >> 40, counts - 1)
    total_repeats = words.counts - np.bincount(unique_keys >> 40, minlength=text_count)
    consecutive_repeats = np.bincount(
        text_indices[1:][keys[1:] == keys[:-1]], minlength=text_count
    )
    return np.array([total_repeats, top_word_repeats, consecutive_repeats])
