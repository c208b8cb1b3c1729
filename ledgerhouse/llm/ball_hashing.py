"""Meet-in-the-middle search for 64-bit fingerprints within a given Hamming distance.

Two fingerprints are at most 2r bits apart if and only if some variant is within r bits of both.
Each fingerprint emits all its variants within half the distance (2,081 for a distance of 4), the
variants are shuffled, and fingerprints whose variants collide are paired and verified.

The shuffle key is the variant's *cell*, a hash bucket computed by XOR-folding its bits. This hash
is linear, so a variant's cell is its fingerprint's cell XOR the cell of the flip mask. All variants
of a fingerprint in the same cell can therefore be shuffled as one row and expanded afterwards. With
4,096 cells, this takes 79 rows instead of 2,081 without missing any collisions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.errors import ConfigurationError
from ledgerhouse.llm.words import group_indices, concat_ranges

_MIN_CELL_BITS = 12
# Each cell is expanded in memory, so the number of cells scales with the input.
_VARIANTS_PER_CELL = 1 << 18
_MAX_BUFFERED_EDGES = 1 << 20
_FILTER_BITS = 20
_FILTER_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_hamming_edges(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return ``(source, target)`` edges connecting all fingerprints within ``max_distance``.

    The ``fingerprint`` column must contain distinct longs. The edges yield the same connected
    components as the full set of close pairs, which is never materialized: fingerprints sharing a
    variant are paired only with the one nearest to it, and each task reduces pairs to star graphs.
    """
    if max_distance < 0:
        raise ConfigurationError("the bit distance cannot be negative")
    ball = _HammingBall(max_distance, fingerprints_df.count())
    shifted = (
        F.shiftrightunsigned("fingerprint", shift)
        for shift in range(0, 64, ball.cell_bits)
    )
    base_cell = reduce(lambda a, b: a.bitwiseXOR(b), shifted).bitwiseAND(
        (1 << ball.cell_bits) - 1
    )
    # An explicit count stops AQE from coalescing partitions that are only small before the explode.
    num_partitions = int(
        fingerprints_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        fingerprints_df.select("fingerprint")
        .repartition(num_partitions, "fingerprint")
        .withColumn("step", F.explode(F.lit(np.unique(ball.steps).astype(np.int64))))
        .select(base_cell.bitwiseXOR(F.col("step")).alias("cell"), "fingerprint")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(ball.links, "source long, target long")
    )


class _HammingBall:
    """All bit masks (``flips``) within half the distance, sorted by cell XOR offset (``steps``)."""

    def __init__(self, max_distance: int, fingerprint_count: int):
        radius = (max_distance + 1) // 2
        bit_sets = [
            bits for size in range(radius + 1) for bits in combinations(range(64), size)
        ]
        flips = np.array(
            [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
        )
        cells_needed = fingerprint_count * len(flips) // _VARIANTS_PER_CELL
        self.max_distance = max_distance
        self.cell_bits = max(_MIN_CELL_BITS, cells_needed.bit_length())
        self.flips = flips[np.argsort(self.cells(flips), kind="stable")]
        self.steps = self.cells(self.flips)

    def cells(self, values: np.ndarray) -> np.ndarray:
        shifted = (values >> np.uint64(shift) for shift in range(0, 64, self.cell_bits))
        return reduce(np.bitwise_xor, shifted) & np.uint64((1 << self.cell_bits) - 1)

    def links(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, pair_count = [], 0
        for cell, fingerprints in _group_by_cell(batches):
            buffer.append(self._verified_pairs(cell, fingerprints))
            pair_count += len(buffer[-1])
            if pair_count >= _MAX_BUFFERED_EDGES:
                yield _build_star_edges(np.concatenate(buffer))
                buffer, pair_count = [], 0
        if pair_count:
            yield _build_star_edges(np.concatenate(buffer))

    def _verified_pairs(self, cell: int, fingerprints: np.ndarray) -> np.ndarray:
        cell_offsets = self.cells(fingerprints) ^ np.uint64(cell)
        flip_starts = np.searchsorted(self.steps, cell_offsets)
        flip_counts = np.searchsorted(self.steps, cell_offsets, "right") - flip_starts
        sources = np.repeat(fingerprints, flip_counts)
        variants = sources ^ self.flips[concat_ranges(flip_starts, flip_counts)]
        candidate_indices = _find_duplicate_candidates(variants)
        sources = sources[candidate_indices]
        variants = variants[candidate_indices]
        order = np.lexsort((sources, np.bitwise_count(sources ^ variants), variants))
        _, starts, sizes = np.unique(
            variants[order], return_index=True, return_counts=True
        )
        sources = sources[order]
        nearest = sources[starts[group_indices(sizes)]]
        distance = np.bitwise_count(sources ^ nearest)
        return np.column_stack([sources, nearest])[
            (distance > 0) & (distance <= self.max_distance)
        ]


def _group_by_cell(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(cell, fingerprints)`` groups. The batches must be sorted by cell."""
    current_cell, parts = None, []
    for batch in batches:
        cells, starts = np.unique(batch["cell"].to_numpy(), return_index=True)
        groups = np.split(batch["fingerprint"].to_numpy().view(np.uint64), starts[1:])
        for cell, part in zip(cells.tolist(), groups):
            if parts and cell != current_cell:
                yield current_cell, np.concatenate(parts)
                parts = []
            current_cell = cell
            parts.append(part)
    if parts:
        yield current_cell, np.concatenate(parts)


def _find_duplicate_candidates(values: np.ndarray) -> np.ndarray:
    """Return the indices of all duplicates, plus a few false positives. Faster than an argsort."""

    def hash_to_slots(keys: np.ndarray) -> np.ndarray:
        return (keys * _FILTER_MULTIPLIER >> np.uint64(64 - _FILTER_BITS)).view(
            np.int64
        )

    sorted_values = np.sort(values)
    bitmap = np.zeros(1 << _FILTER_BITS, bool)
    bitmap[
        hash_to_slots(sorted_values[1:][sorted_values[1:] == sorted_values[:-1]])
    ] = True
    return np.flatnonzero(bitmap[hash_to_slots(values)])


def _build_star_edges(pairs: np.ndarray) -> pa.RecordBatch:
    """Build an edge from each non-root fingerprint in ``pairs`` to its component's root."""
    nodes, edges = np.unique(pairs, return_inverse=True)
    edges = edges.reshape(-1, 2)
    roots = np.arange(len(nodes))
    while len(edges):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    sources = nodes.view(np.int64)
    targets = nodes[roots].view(np.int64)
    is_non_root = sources != targets
    return pa.record_batch(
        {"source": sources[is_non_root], "target": targets[is_non_root]}
    )
