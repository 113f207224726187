"""Gradient-boosted trees on histograms, kept as flat arrays.

All trees are complete binary trees of one depth, so a tree is a row of split features, a
row of split bins and a row of leaf values, and many rows walk all of a tree's levels
with array indexing alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Forest:
    """``edges``: upper bin edges per feature; ``feature``, ``split``: one row per tree."""

    base: float
    edges: list[np.ndarray]
    feature: np.ndarray
    split: np.ndarray
    leaf: np.ndarray

    def bins(self, x: np.ndarray) -> np.ndarray:
        if not self.edges:
            return np.zeros((len(x), 1), dtype=np.int16)
        return np.stack([np.searchsorted(e, x[:, i]) for i, e in enumerate(self.edges)], axis=1).astype(np.int16)

    def probability(self, x: np.ndarray) -> np.ndarray:
        binned, rows = self.bins(x), np.arange(len(x))
        total = np.full(len(x), self.base)
        for feature, split, leaf in zip(self.feature, self.split, self.leaf, strict=True):
            node = np.zeros(len(x), dtype=np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (binned[rows, feature[node]] > split[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64, rate: float = 0.15,
        penalty: float = 5.0) -> Forest:
    """Fit on rows ``x`` with labels 0 and 1. With one label only, or no rows, the forest has
    no trees and gives the smoothed share of label 1 to every row."""
    share = (y.sum() + 1) / (len(y) + 2)
    nodes = 2**depth - 1
    forest = Forest(float(np.log(share / (1 - share))), [], np.zeros((0, nodes), int), np.zeros((0, nodes), int),
                    np.zeros((0, nodes + 1)))
    if len(np.unique(y)) < 2:
        return forest
    forest.edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = forest.bins(x).astype(np.int64)
    total, built = np.full(len(y), forest.base), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        feature, split, node = np.zeros(nodes, int), np.full(nodes, bins), np.zeros(len(y), dtype=np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            for i in range(x.shape[1]):
                cell = (node - first) * bins + binned[:, i]
                g = np.bincount(cell, slope, width * bins).reshape(width, bins).cumsum(axis=1)
                h = np.bincount(cell, curve, width * bins).reshape(width, bins).cumsum(axis=1)
                right_g, right_h = g[:, -1:] - g, h[:, -1:] - h
                gain = g**2 / (h + penalty) + right_g**2 / (right_h + penalty) - g[:, -1:] ** 2 / (h[:, -1:] + penalty)
                at = gain.argmax(axis=1)
                better = gain[np.arange(width), at] > best
                best[better] = gain[np.arange(width), at][better]
                feature[first : first + width][better], split[first : first + width][better] = i, at[better]
            node = 2 * node + 1 + (binned[np.arange(len(y)), feature[node]] > split[node])
        leaves = node - nodes
        value = rate * np.bincount(leaves, slope, nodes + 1) / (np.bincount(leaves, curve, nodes + 1) + penalty)
        total += value[leaves]
        built.append((feature, split, value))
    forest.feature, forest.split, forest.leaf = (np.array(part) for part in zip(*built, strict=True))
    return forest
