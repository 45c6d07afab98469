"""Gradient-boosted trees over binned features, kept as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Complete binary trees in heap order: the children of node i are 2i + 1 and 2i + 2.

    ``features`` and ``limits`` hold (tree, inner node), ``leaves`` (tree, leaf).
    A row goes right if its feature is above the limit; a node that is not split
    has an infinite limit.
    """

    base: float
    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1, all trees at once."""
        trees, inner = self.features.shape
        tree, row = np.arange(trees), np.arange(len(rows))[:, None]
        node = np.zeros((len(rows), trees), np.int64)
        for _ in range((inner + 1).bit_length() - 1):
            node = 2 * node + 1 + (rows[row, self.features[tree, node]] > self.limits[tree, node])
        total = self.base + self.leaves[tree, node - inner].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64,
        rate: float = 0.15, smoothing: float = 1.0, min_rows: int = 10) -> BoostedTrees:
    """Fit to labels 0 and 1. Each level of a tree is split from one histogram of gradients.

    Without rows every prediction is 0.5; if all labels agree, it is their smoothed share.
    """
    n, width = rows.shape
    share = (labels.sum() + 0.5) / (n + 1)
    base = float(np.log(share / (1 - share)))
    inner = (1 << depth) - 1
    model = BoostedTrees(base, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf),
                         np.zeros((trees, inner + 1)))
    if not n:
        return model
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(e, rows[:, f], "left") for f, e in enumerate(edges)], axis=1)
    score = np.full(n, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        pull, weight = labels - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = (1 << level) - 1, 1 << level
            place = (((node - first)[:, None] * width + np.arange(width)) * bins + binned).ravel()
            sums = [np.bincount(place, np.repeat(x, width), count * width * bins).reshape(count, width, bins)
                    .cumsum(axis=2) for x in (pull, weight, np.ones(n))]
            low = [x[:, :, :-1] for x in sums]
            high = [x[:, :, -1:] - y for x, y in zip(sums, low, strict=True)]
            whole = sums[0][:, :, -1:] ** 2 / (sums[1][:, :, -1:] + smoothing)
            gain = low[0] ** 2 / (low[1] + smoothing) + high[0] ** 2 / (high[1] + smoothing) - whole
            gain[(low[2] < min_rows) | (high[2] < min_rows)] = 0
            best = gain.reshape(count, -1).argmax(axis=1)
            feature, cut = np.divmod(best, bins - 1)
            split = gain.reshape(count, -1)[np.arange(count), best] > 1e-9
            for i in np.flatnonzero(split):
                model.features[t, first + i] = feature[i]
                model.limits[t, first + i] = edges[feature[i]][cut[i]]
            own = node - first
            node = 2 * node + 1 + (split[own] & (binned[np.arange(n), feature[own]] > cut[own]))
        leaf = node - inner
        value = rate * np.bincount(leaf, pull, inner + 1) / (np.bincount(leaf, weight, inner + 1) + smoothing)
        model.leaves[t] = value
        score += value[leaf]
    return model
