"""A quality classifier: kernel ridge regression over text statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate the Gaussian kernel with a linear model
of fixed dimension, so each task accumulates the normal equations for its partition and only their
sum is solved. The sums are kept per fold, which gives every labeled row an out-of-fold score for
fitting the calibration. All labeled rows are used.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.llm.batches import sum_over_partitions, with_text_columns
from ledgerhouse.llm.text_statistics import STATISTICS, compute_text_statistics
from ledgerhouse.operators.joins import skew_safe_join
from ledgerhouse.workspace import materialize

_NUM_FOLDS = 5
# Ridge scores are binned to the nearest grid point before the isotonic fit.
_SCORE_GRID = np.linspace(-0.5, 1.5, 2001)
# Floor on the standard deviation, so scaling does not amplify near-constant statistics.
_MIN_STDDEV = 0.05


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map approximating the kernel exp(-|(x - y) / scale|² / 2), plus a bias term."""

    centre: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, scale: np.ndarray, num_frequencies: int, seed: int
    ) -> FourierFeatures:
        return cls(
            centre,
            np.random.default_rng(seed).normal(size=(num_frequencies, len(centre)))
            / scale,
        )

    @property
    def width(self) -> int:
        return 2 * len(self.frequencies) + 1

    def __call__(self, points: np.ndarray) -> np.ndarray:
        phases = (points - self.centre) @ self.frequencies.T
        features = np.hstack([np.cos(phases), np.sin(phases)]) / np.sqrt(
            len(self.frequencies)
        )
        return np.column_stack([features, np.ones(len(points))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` and a monotonic calibration curve from ridge scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def predict(self, texts: pa.Array) -> list[np.ndarray]:
        ridge_scores = self.features(compute_text_statistics(texts)) @ self.weights
        return [np.interp(ridge_scores, *self.curve), ridge_scores]


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    num_frequencies: int = 96,
    bandwidth: float = 4.0,
    l2_penalty: float = 0.5,
    seed: int = 0,
) -> QualityModel:
    """Train on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    ``bandwidth`` is the kernel width in standard deviations of the statistics. Null ids and other
    label values are skipped, multiple labels for an id are averaged, and documents are not
    deduplicated. If there are no labels, every text scores 0.5.
    """
    valid_labels = labels.filter("quality IN (0, 1)")
    targets = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    doc_stats = with_text_columns(
        docs.select(
            "doc_id", "text", F.pmod(F.xxhash64("text"), _NUM_FOLDS).alias("fold")
        ),
        lambda texts: compute_text_statistics(texts).T,
        ", ".join(f"{name} double" for name in STATISTICS),
    ).drop("text")
    examples = materialize(
        skew_safe_join(doc_stats, targets, ["doc_id"]).drop("doc_id")
    )
    moments = examples.agg(
        *map(F.avg, STATISTICS), *map(F.stddev_pop, STATISTICS)
    ).first()
    means, stddevs = np.array([value or 0.0 for value in moments]).reshape(2, -1)
    scale = bandwidth * np.maximum(stddevs, _MIN_STDDEV)
    features = FourierFeatures.draw(means, scale, num_frequencies, seed)

    shape = _NUM_FOLDS, features.width, features.width + 1
    equations = sum_over_partitions(
        examples, partial(_normal_equations, features), np.prod(shape)
    )
    fold_sums = equations.reshape(shape)
    total = fold_sums.sum(axis=0)
    out_of_fold_weights = np.array(
        [_solve_ridge(total - fold_sum, l2_penalty) for fold_sum in fold_sums]
    )
    histogram = sum_over_partitions(
        examples,
        partial(_build_score_histogram, features, out_of_fold_weights),
        2 * len(_SCORE_GRID),
    )
    curve = fit_isotonic_curve(_SCORE_GRID, *histogram.reshape(2, -1))
    return QualityModel(features, _solve_ridge(total, l2_penalty), curve)


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1 given the full text, and the raw ``ridge_score``.

    Null texts are scored as empty, and identical texts get the same score. All rows and other
    columns are preserved; existing ``score`` and ``ridge_score`` columns are replaced.
    """
    return with_text_columns(docs, model.predict, "score double, ridge_score double")


def fit_isotonic_curve(
    scores: np.ndarray, counts: np.ndarray, positives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators over ascending ``scores``; return mean score and label per block."""
    blocks: list[np.ndarray] = []
    for block in np.column_stack([scores * counts, positives, counts])[counts > 0]:
        while blocks and blocks[-1][1] / blocks[-1][2] >= block[1] / block[2]:
            block = block + blocks.pop()
        blocks.append(block)
    score_sums, label_sums, sizes = np.array(blocks or [[0, 0.5, 1]]).T
    return score_sums / sizes, np.clip(label_sums / sizes, 0, 1)


def _iter_fold_examples(
    features: FourierFeatures, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(fold, feature_matrix, labels)`` for each fold of each batch."""
    for batch in batches:
        feature_matrix = features(
            np.column_stack([batch[name].to_numpy() for name in STATISTICS])
        )
        folds, labels = batch["fold"].to_numpy(), batch["label"].to_numpy()
        yield from (
            (fold, feature_matrix[folds == fold], labels[folds == fold])
            for fold in range(_NUM_FOLDS)
        )


def _normal_equations(
    features: FourierFeatures, batches: Iterable[pa.RecordBatch]
) -> np.ndarray:
    fold_sums = np.zeros((_NUM_FOLDS, features.width, features.width + 1))
    for fold, feature_matrix, labels in _iter_fold_examples(features, batches):
        fold_sums[fold] += feature_matrix.T @ np.column_stack([feature_matrix, labels])
    return fold_sums.ravel()


def _solve_ridge(equations: np.ndarray, l2_penalty: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + l2_penalty * np.eye(len(equations)), equations[:, -1]
    )


def _build_score_histogram(
    features: FourierFeatures,
    without_fold: np.ndarray,
    batches: Iterable[pa.RecordBatch],
) -> np.ndarray:
    """Bin the out-of-fold scores and return the row count and label sum per grid point."""
    histogram = np.zeros((2, len(_SCORE_GRID)))
    bin_edges = (_SCORE_GRID[1:] + _SCORE_GRID[:-1]) / 2
    for fold, feature_matrix, labels in _iter_fold_examples(features, batches):
        bin_indices = np.searchsorted(bin_edges, feature_matrix @ without_fold[fold])
        np.add.at(histogram[0], bin_indices, 1)
        np.add.at(histogram[1], bin_indices, labels)
    return histogram.ravel()
