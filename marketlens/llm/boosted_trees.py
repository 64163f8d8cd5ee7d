"""Gradient-boosted trees for small training sets of binned features."""

from __future__ import annotations

import numpy as np

BINS, DEPTH, TREES, RATE, LEAST_WEIGHT = 16, 3, 40, 0.3, 1.0


def _split(bins: np.ndarray, at: np.ndarray, slope: np.ndarray, weight: np.ndarray,
           nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """For each node, the feature and the bin whose split lowers the loss most."""
    best, feature, limit = np.full(nodes, -np.inf), np.zeros(nodes, int), np.full(nodes, BINS)
    for f in range(bins.shape[1]):
        cells = at * BINS + bins[:, f]
        left, below = (np.bincount(cells, x, nodes * BINS).reshape(nodes, BINS).cumsum(1)
                       for x in (slope, weight))
        right, above = left[:, -1:] - left, below[:, -1:] - below
        gain = left**2 / (below + 1) + right**2 / (above + 1)
        gain[(below < LEAST_WEIGHT) | (above < LEAST_WEIGHT)] = -np.inf
        cut = gain.argmax(1)
        better = gain.max(1) > best
        best[better], feature[better], limit[better] = gain.max(1)[better], f, cut[better]
    return feature, limit


def fit(bins: np.ndarray, labels: np.ndarray) -> list[tuple]:
    """Fit trees to features in bins 0 to BINS - 1 and labels 0 or 1."""
    score, trees = np.zeros(len(labels)), []
    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-score))
        slope, weight = labels - chance, chance * (1 - chance)
        at, levels = np.zeros(len(labels), int), []
        for level in range(DEPTH):
            feature, limit = _split(bins, at, slope, weight, 1 << level)
            levels.append((feature, limit))
            at = 2 * at + (bins[np.arange(len(at)), feature[at]] > limit[at])
        leaves = RATE * np.bincount(at, slope, 1 << DEPTH) / (np.bincount(at, weight, 1 << DEPTH) + 1)
        score += leaves[at]
        trees.append((levels, leaves))
    return trees


def log_odds(trees: list[tuple], bins: np.ndarray) -> np.ndarray:
    """The log odds of label 1 for each row."""
    score, rows = np.zeros(len(bins)), np.arange(len(bins))
    for levels, leaves in trees:
        at = np.zeros(len(bins), int)
        for feature, limit in levels:
            at = 2 * at + (bins[rows, feature[at]] > limit[at])
        score += leaves[at]
    return score
