"""Vectorised tokenisation of text batches into NumPy arrays, avoiding a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")
_BYTES = [bytes([value]) for value in range(256)]
# Translation tables that lowercase ASCII letters and map word separators to spaces.
WHITESPACE_SPLIT_TABLE = b"".join(
    b" " if byte.isspace() else byte.lower() for byte in _BYTES
)
PUNCTUATION_SPLIT_TABLE = b"".join(
    b" " if byte.isascii() and not byte.isalnum() else byte.lower() for byte in _BYTES
)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class WordBuffer:
    """Space-terminated words stored in a single UTF-8 buffer.

    Word ``i`` starts at ``data[starts[i]]``, and text ``t`` starts with word ``first[t]``. Both
    offset arrays have a trailing entry that marks the end.
    """

    data: np.ndarray
    starts: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.first)

    def of_text(self, index: int) -> list[bytes]:
        start, end = self.starts[self.first[index : index + 2]]
        return self.data[start:end].tobytes().split()

    def to_arrow(self) -> pa.Array:
        offsets = self.starts - np.arange(len(self.starts))
        word_bytes = self.data[self.data != SPACE]
        return pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(word_bytes)
        ).cast(pa.string())

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word by summing the hashes of its 8-byte chunks."""
        lengths = np.diff(self.starts)
        chunk_counts = (lengths + 7) >> 3
        chunk_offsets = positions_in_group(chunk_counts) << 3
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        values = uint64_view[np.repeat(self.starts[:-1], chunk_counts) + chunk_offsets]
        chunk_lengths = np.minimum(np.repeat(lengths, chunk_counts) - chunk_offsets, 8)
        values <<= (64 - 8 * chunk_lengths).view(np.uint64)
        values += (chunk_offsets + chunk_lengths).view(np.uint64) * _GOLDEN_RATIO
        return sum_by_group(mix64(values), chunk_counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of non-null texts and their start offsets, plus a final end offset."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE_SPLIT_TABLE
) -> WordBuffer:
    """Tokenise non-null texts. The ``separators`` translation table must map newlines to spaces."""
    raw, offsets = text_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
    )
    data = np.frombuffer(raw.tobytes().translate(separators), np.uint8)
    in_word = data != SPACE
    is_word_end = np.zeros(len(data), bool)
    is_word_end[1:] = in_word[:-1] > in_word[1:]
    data = data[in_word | is_word_end]
    starts = np.concatenate([[0], np.flatnonzero(data == SPACE) + 1])
    return WordBuffer(
        data, starts, np.searchsorted(np.flatnonzero(is_word_end), offsets)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a deterministic pseudorandom permutation of uint64 values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def group_indices(sizes: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def positions_in_group(sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within its group, given the sizes of consecutive groups."""
    return concat_ranges(np.zeros(len(sizes), np.int64), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def sum_by_group(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum consecutive groups of the given sizes. Empty groups sum to 0."""
    is_nonempty = sizes > 0
    nonempty_sums = np.add.reduceat(values, (np.cumsum(sizes) - sizes)[is_nonempty])
    sums = np.zeros(len(sizes), nonempty_sums.dtype)
    sums[is_nonempty] = nonempty_sums
    return sums
