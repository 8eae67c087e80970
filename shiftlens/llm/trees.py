"""Gradient-boosted decision trees on histograms, for 0/1 labels.

Training bins every feature by quantiles and grows trees level by level from
sums of gradients per node, feature and bin. A trained tree is three flat
arrays (feature, threshold, value), with the children of node k at 2k + 1 and
2k + 2, so scoring moves all rows down one level at a time with numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Trees of equal depth as arrays of shape (trees, nodes); ``start`` is the log-odds before them."""

    start: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        odds, every = np.full(len(rows), self.start), np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(rows), dtype=np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            odds += value[node - inner]
        return 1 / (1 + np.exp(-odds))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15,
        ridge: float = 1.0, least_rows: int = 10) -> BoostedTrees:
    """Fit trees to ``labels`` (0 or 1). Without rows of both labels the result
    has no trees and gives every row the share of label 1 (one half without rows)."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    inner = 2**depth - 1
    feature, threshold = np.zeros((trees, inner), dtype=np.int64), np.full((trees, inner), np.inf)
    value = np.zeros((trees, inner + 1))
    model = BoostedTrees(float(np.log(share / (1 - share))), feature, threshold, value)
    if len(np.unique(labels)) < 2:
        return BoostedTrees(model.start, feature[:0], threshold[:0], value[:0])
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins)[1:-1])) for column in rows.T]
    binned = np.column_stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, rows.T)])
    odds = np.full(len(rows), model.start)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        gradient, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), dtype=np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.zeros(width)
            for k, cuts in enumerate(edges):
                if not len(cuts):
                    continue
                cell = (node - first) * bins + binned[:, k]
                g, h, n = (np.cumsum(np.bincount(cell, w, width * bins).reshape(width, bins), axis=1)
                           for w in (gradient, weight, None))
                gain = (g**2 / (h + ridge) + (g[:, -1:] - g)**2 / (h[:, -1:] - h + ridge) - g[:, -1:]**2 / (h[:, -1:] + ridge))
                gain[(n < least_rows) | (n[:, -1:] - n < least_rows)] = 0
                gain = gain[:, : len(cuts)]
                cut = gain.argmax(axis=1)
                found = gain[np.arange(width), cut]
                better = np.flatnonzero(found > best + 1e-9)
                best[better] = found[better]
                feature[tree, first + better], threshold[tree, first + better] = k, cuts[cut[better]]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[tree, node]] > threshold[tree, node])
        leaf = node - inner
        g, h = np.bincount(leaf, gradient, inner + 1), np.bincount(leaf, weight, inner + 1)
        value[tree] = rate * g / (h + ridge)
        odds += value[tree, leaf]
    return model
