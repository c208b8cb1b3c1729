"""A linear support vector machine whose output is calibrated to log odds."""

from __future__ import annotations

import numpy as np

_MAX_EPOCHS = 200
_TOLERANCE = 0.02
_PLATT_SLOPES = np.geomspace(0.05, 50, 100)


def logistic(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def fit_svm(features: np.ndarray, labels: np.ndarray, cost: float) -> np.ndarray:
    """Return the weights that minimize |w|²/2 + cost × hinge loss, with balanced class weights.

    ``labels`` are +1 or -1. Uses dual coordinate descent (Hsieh et al., 2008).
    """
    weights = np.zeros(features.shape[1], features.dtype)
    alphas = np.zeros(len(labels))
    class_sizes = np.where(labels > 0, (labels > 0).sum(), (labels < 0).sum())
    upper_bounds = cost * len(labels) / (2 * class_sizes)
    squared_norms = np.maximum(np.einsum("ij,ij->i", features, features), 1e-12)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        neg_gradient = 1 - labels * (features @ weights)
        can_update = np.where(neg_gradient > 0, alphas < upper_bounds, alphas > 0)
        kkt_violators = np.flatnonzero(can_update & (np.abs(neg_gradient) > _TOLERANCE))
        if not len(kkt_violators):
            break
        for row in rng.permutation(kkt_violators):
            unclipped_step = (
                1 - labels[row] * (features[row] @ weights)
            ) / squared_norms[row]
            step = min(
                max(unclipped_step, -alphas[row]), upper_bounds[row] - alphas[row]
            )
            if step:
                alphas[row] += step
                weights += float(step * labels[row]) * features[row]
    return weights


def fit_calibrated_svm(
    features: np.ndarray, labels: np.ndarray, cost: float
) -> np.ndarray:
    """Return :func:`fit_svm` weights, calibrated by Platt scaling to give the log odds of +1."""
    weights = fit_svm(features, labels, cost)
    log_odds = np.outer(_PLATT_SLOPES, labels * (features @ weights))
    label_smoothing = 1 / (len(labels) / 2 + 2)
    losses = (np.logaddexp(0, -log_odds) + label_smoothing * log_odds).sum(axis=1)
    return weights * _PLATT_SLOPES[losses.argmin()]
