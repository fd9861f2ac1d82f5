"""Small linear classifiers, fitted on a bounded number of labelled rows."""

from __future__ import annotations

import numpy as np


def _steepest(rows: np.ndarray) -> float:
    """The largest eigenvalue of the rows' mean outer product."""
    if not rows.size:
        return 0.0
    direction = np.full(rows.shape[1], rows.shape[1] ** -0.5, rows.dtype)
    size = 0.0
    for _ in range(30):
        direction = rows.T @ (rows @ direction) / len(rows)
        size = float(np.linalg.norm(direction))
        if size == 0:
            return 0.0
        direction /= size
    return size


def fit(
    rows: np.ndarray,
    positive: np.ndarray,
    loss: str,
    shrink: float = 1e-3,
    changes: np.ndarray | None = None,
    change_cost: float = 0.0,
    steps: int = 300,
) -> np.ndarray:
    """Weights of a linear classifier; the last one is the bias.

    ``loss`` is ``svm`` (squared hinge) or ``logistic``.  ``changes`` are
    feature differences under which the score should stay the same: the mean
    square of their scores is added to the loss, ``change_cost`` times.
    Accelerated gradient descent with a step that is safe for these rows.
    """
    rows = np.hstack([rows, np.ones((len(rows), 1), rows.dtype)])
    kind = rows.dtype  # products stay in the rows' own precision
    sign = np.where(positive, 1.0, -1.0)
    if changes is None or not len(changes):
        changes = np.zeros((0, rows.shape[1] - 1), rows.dtype)
    changes = np.hstack([changes, np.zeros((len(changes), 1), rows.dtype)])
    curve = 2.0 if loss == "svm" else 0.25
    step = 1.0 / (1.1 * (curve * _steepest(rows) + 2 * change_cost * _steepest(changes)) + shrink + 1e-12)
    weights = ahead = np.zeros(rows.shape[1])
    for k in range(steps):
        margin = sign * (rows @ ahead.astype(kind))
        slope = -2 * np.maximum(0, 1 - margin) if loss == "svm" else -1 / (1 + np.exp(np.clip(margin, -50, 50)))
        gradient = rows.T @ (slope * sign).astype(kind) / len(rows) + shrink * np.append(ahead[:-1], 0)
        if len(changes):
            gradient += 2 * change_cost * (changes.T @ (changes @ ahead.astype(kind))) / len(changes)
        following = ahead - step * gradient
        ahead = following + k / (k + 3) * (following - weights)
        weights = following
    return weights


def chance(margin: np.ndarray) -> np.ndarray:
    """A score as a number from 0 to 1."""
    return 1 / (1 + np.exp(-np.clip(margin, -50, 50)))
