"""Logistic regression on samples small enough for one machine."""

from __future__ import annotations

import numpy as np


def fit_logistic(
    values: np.ndarray, labels: np.ndarray, penalty: float = 1.0, steps: int = 12, importance: np.ndarray | None = None
) -> np.ndarray:
    """Coefficients, the constant first, by Newton steps with a squared penalty on all but the constant.

    Rows count in proportion to ``importance``, on average once.
    """
    counted = np.ones(len(values)) if importance is None else importance / importance.mean()
    design = np.column_stack([np.ones(len(values)), values])
    weights = np.zeros(design.shape[1])
    shrink = np.full(len(weights), penalty)
    shrink[0] = 1e-6
    for _ in range(steps):
        chance = sigmoid(values, weights)
        gradient = design.T @ (counted * (chance - labels)) + shrink * weights
        curvature = (design * (counted * chance * (1 - chance) + 1e-9)[:, None]).T @ design + np.diag(shrink)
        step = np.linalg.solve(curvature, gradient)
        weights -= step / max(1.0, np.abs(step).max() / 5)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def sigmoid(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The chance of label 1 for each row of ``values``."""
    return 1 / (1 + np.exp(-np.clip(weights[0] + values @ weights[1:], -50, 50)))
