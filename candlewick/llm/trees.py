"""Gradient-boosted decision trees for a few thousand rows of training data, applied inside tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """Complete trees of equal depth: node k has the children 2k + 1 and 2k + 2, and values go left up to the cut."""

    depth: int
    features: np.ndarray  # [tree, inner node]
    cuts: np.ndarray  # [tree, inner node]
    leaves: np.ndarray  # [tree, leaf]
    start: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of every row."""
        rows, out = np.arange(len(x)), np.full(len(x), self.start)
        for feature, cut, leaf in zip(self.features, self.cuts, self.leaves):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            out += leaf[node - len(feature)]
        return out


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, ridge: float = 1.0) -> BoostedTrees:
    """Second-order boosting of the logistic loss; cuts are taken from up to ``BINS`` quantiles of each feature."""
    n, width = x.shape
    levels = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS), method="lower"))[:-1] for f in range(width)]
    binned = np.stack([np.searchsorted(levels[f], x[:, f], side="left") for f in range(width)], axis=1)
    columns = binned + np.arange(width) * BINS
    inner = 2 ** depth - 1
    features, cuts = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaves = np.zeros((trees, inner + 1))
    share = float(np.clip(y.mean(), 0.01, 0.99))
    start = float(np.log(share / (1 - share)))
    margin = np.full(n, start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, bend = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            cell = ((node - first)[:, None] * width * BINS + columns).ravel()
            size = count * width * BINS
            g = np.bincount(cell, np.repeat(slope, width), size).reshape(count, width, BINS).cumsum(axis=2)
            h = np.bincount(cell, np.repeat(bend, width), size).reshape(count, width, BINS).cumsum(axis=2)
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g ** 2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge) - all_g ** 2 / (all_h + ridge)
            best = gain.reshape(count, -1).argmax(axis=1)
            for k in range(count):
                feature, place = divmod(int(best[k]), BINS)
                features[t, first + k] = feature
                if gain[k, feature, place] > 1e-9 and place < len(levels[feature]):
                    cuts[t, first + k] = levels[feature][place]
            node = 2 * node + 1 + (x[np.arange(n), features[t, node]] > cuts[t, node])
        leaf = node - inner
        leaves[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + ridge)
        margin += leaves[t][leaf]
    return BoostedTrees(depth, features, cuts, leaves, start)
