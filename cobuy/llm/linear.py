"""Logistic regression on small matrices, for scorers that are fitted on a bounded sample."""

from __future__ import annotations

import numpy as np


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def descend(gradient, size: int, steps: int, rate: float = 0.1) -> np.ndarray:
    """Minimise a convex function from its gradient, by Adam with a falling step size."""
    w, mean, square = np.zeros(size), np.zeros(size), np.zeros(size)
    for t in range(1, steps + 1):
        g = gradient(w)
        mean = 0.9 * mean + 0.1 * g
        square = 0.999 * square + 0.001 * g * g
        w -= rate * (1 - t / (steps + 1)) * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.999 ** t)) + 1e-12)
    return w
