"""Gradient-boosted decision trees for two classes, small enough to travel with a task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    """Complete trees of one depth. An inner node sends rows with ``feature > threshold`` right."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The log-odds of class 1 for every row."""
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for features, thresholds, leaves in zip(*self):
            at = np.zeros(len(x), np.int64)
            while len(at) and at[0] < len(features):
                at = 2 * at + 1 + (x[rows, features[at]] > thresholds[at])
            total += leaves[at - len(features)]
        return total


def fit(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3, bins: int = 24, ridge: float = 1.0) -> Trees:
    """Trees fitted to logistic loss by second-order boosting over binned features."""
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.array([np.searchsorted(c, v, side="left") for c, v in zip(cuts, x.T)])
    inner, score, out = 2 ** depth - 1, np.zeros(len(y)), ([], [], [])
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve = p - y, p * (1 - p)
        features, thresholds = np.zeros(inner, np.int64), np.full(inner, np.inf)
        at = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            best = np.full(width, 1e-6)
            for f, c in enumerate(cuts):
                cell = (at - first) * bins + binned[f]
                g, h = (np.bincount(cell, w, width * bins).reshape(width, bins).cumsum(axis=1) for w in (slope, curve))
                gain = g ** 2 / (h + ridge) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + ridge) - g[:, -1:] ** 2 / (h[:, -1:] + ridge)
                gain = gain[:, :len(c)]
                for n in np.flatnonzero(gain.max(axis=1, initial=0) > best):
                    best[n], features[first + n], thresholds[first + n] = gain[n].max(), f, c[gain[n].argmax()]
            at = 2 * at + 1 + (x[np.arange(len(y)), features[at]] > thresholds[at])
        g, h = (np.bincount(at - inner, w, inner + 1) for w in (slope, curve))
        leaves = -rate * g / (h + ridge)
        score += leaves[at - inner]
        for kept, new in zip(out, (features, thresholds, leaves)):
            kept.append(new)
    return Trees(*map(np.array, out))
