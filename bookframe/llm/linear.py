"""Logistic regression on sparse rows, for the bounded training samples of the
quality and toxicity models."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40.0, 40.0)))


class SparseRows:
    """Rows of (feature, value) pairs with features numbered from 0."""

    def __init__(self, features: list[np.ndarray], values: list[np.ndarray] | None = None):
        self.n = len(features)
        self.row = np.repeat(np.arange(self.n), [len(f) for f in features])
        self.feature = np.concatenate(features).astype(np.int64) if self.n else np.zeros(0, np.int64)
        self.value = np.concatenate(values) if values else np.ones(len(self.feature))

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.feature] * self.value, self.n)

    def back(self, per_row: np.ndarray, width: int) -> np.ndarray:
        return np.bincount(self.feature, per_row[self.row] * self.value, width)


def fit_logistic(rows: SparseRows, labels: np.ndarray, width: int, swapped: SparseRows | None = None,
                 originals: np.ndarray | None = None, penalty: float = 0.0, decay: float = 1e-4,
                 steps: int = 400, rate: float = 0.1, weights: np.ndarray | None = None) -> tuple[np.ndarray, float]:
    """Weights and bias for labels between 0 and 1, by full-batch Adam.

    With ``swapped``, row i of it is a variant of row ``originals[i]`` that should
    score the same: ``penalty`` weighs the mean squared difference of the two.
    A row counts ``weights`` times, or once without them."""
    weights = np.ones(rows.n) if weights is None else weights
    part = weights / weights.sum()
    if swapped is not None and swapped.n:
        swapped_part = weights[originals] / weights[originals].sum()
    w, bias = np.zeros(width), 0.0
    first, second = np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, steps + 1):
        error = (sigmoid(rows.dot(w) + bias) - labels) * part
        grad = rows.back(error, width) + decay * w
        if swapped is not None and swapped.n:
            gap = np.zeros(rows.n)
            difference = (rows.dot(w)[originals] - swapped.dot(w)) * swapped_part
            np.add.at(gap, originals, difference)
            grad += 2 * penalty * (rows.back(gap, width) - swapped.back(difference, width))
        full = np.append(grad, error.sum())
        first = 0.9 * first + 0.1 * full
        second = 0.999 * second + 0.001 * full * full
        move = rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-9)
        w -= move[:-1]
        bias -= move[-1]
    return w, float(bias)
