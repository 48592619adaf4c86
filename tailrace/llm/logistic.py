"""Sparse logistic regression with a lasso penalty, fitted by coordinate descent."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_MAX_SWEEPS = 60
_FULL_SWEEP_INTERVAL = 10
_TOLERANCE = 0.01
_MAX_STEP = 1.0
_MAX_WEIGHT = 30.0


class Feature(NamedTuple):
    """A sparse column of the design matrix: the row indices and values of its nonzero entries."""

    rows: np.ndarray
    values: np.ndarray | float = 1.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def fit_lasso(
    features: Sequence[Feature],
    labels: np.ndarray,
    train_mask: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit on the ``train_mask`` rows. Return weights (intercept first) and margins for all rows."""
    columns = [Feature(np.arange(len(labels))), *features]
    weights = np.zeros(len(columns))
    margins = np.zeros(len(labels))
    weights[0] = np.log(
        (labels[train_mask].sum() + 0.5) / ((~labels[train_mask]).sum() + 1)
    )
    margins += weights[0]

    for sweep in range(_MAX_SWEEPS):
        is_full_sweep = sweep % _FULL_SWEEP_INTERVAL == 0
        prev_weights = weights.copy()
        for j in range(len(columns)) if is_full_sweep else np.flatnonzero(weights):
            rows, values = columns[j]
            probs = sigmoid(margins[rows])
            train_values = train_mask[rows] * values
            curvature = (probs * (1 - probs) * values * train_values).sum() + 1e-6
            newton_weight = (
                weights[j] - ((probs - labels[rows]) * train_values).sum() / curvature
            )
            soft_thresholded = min(
                max(abs(newton_weight) - (penalty if j else 0) / curvature, 0),
                _MAX_WEIGHT,
            )
            step = min(
                max(
                    np.copysign(soft_thresholded, newton_weight) - weights[j],
                    -_MAX_STEP,
                ),
                _MAX_STEP,
            )
            weights[j] += step
            margins[rows] += step * values
        if is_full_sweep and np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
    return weights, margins
