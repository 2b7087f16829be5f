"""Gradient-boosted trees over binned features, kept as flat arrays.

Training works on histograms: every feature is cut into at most 64 bins, and a
level of a tree is grown from the sums of gradients per node, feature and bin.
A tree of depth ``d`` is an array of ``2**d - 1`` splits and ``2**d`` leaves, so
a batch of rows walks down all trees with array operations only.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class Trees:
    """``feature`` and ``threshold`` hold the splits of each tree level by level, ``leaf`` its values."""

    base: float
    depth: int
    feature: np.ndarray     # trees x splits
    threshold: np.ndarray   # trees x splits; rows above it go right
    leaf: np.ndarray        # trees x leaves

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def train(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
          penalty: float = 5.0) -> Trees:
    """Fit label probabilities (log loss); without both labels the model is the plain share of label 1."""
    share = (float(y.sum()) + 0.5) / (len(y) + 1)
    splits, n_features = 2 ** depth - 1, x.shape[1]
    model = Trees(float(np.log(share / (1 - share))), depth, np.zeros((0, splits), np.int64),
                  np.zeros((0, splits), np.float32), np.zeros((0, splits + 1)))
    if not 0 < y.sum() < len(y):
        return model
    edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).astype(np.float32).T
    bins = np.column_stack([np.searchsorted(e, c) for e, c in zip(edges, x.T, strict=True)])
    cell = bins + np.arange(n_features) * BINS
    score = np.full(len(y), model.base)
    features, thresholds, leaves = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        g, h = p - y, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        feature, threshold = np.zeros(splits, np.int64), np.full(splits, np.inf, np.float32)
        for level in range(depth):
            width = 2 ** level
            at = (node[:, None] * (n_features * BINS) + cell).ravel()
            shape = (width, n_features, BINS)
            sums_g, sums_h = (np.bincount(at, np.repeat(v, n_features), width * n_features * BINS).reshape(shape).cumsum(axis=2)
                              for v in (g, h))
            all_g, all_h = sums_g[:, :, -1:], sums_h[:, :, -1:]
            gain = (sums_g ** 2 / (sums_h + penalty) + (all_g - sums_g) ** 2 / (all_h - sums_h + penalty)
                    - all_g ** 2 / (all_h + penalty))[:, :, :-1].reshape(width, -1)
            best = gain.argmax(axis=1)
            split = gain[np.arange(width), best] > 1e-6
            f, b = best // (BINS - 1), best % (BINS - 1)
            first = width - 1
            feature[first:first + width] = f
            threshold[first:first + width] = np.where(split, edges[f, b], np.inf)
            node = 2 * node + ((bins[np.arange(len(y)), f[node]] > b[node]) & split[node])
        leaf = -rate * np.bincount(node, g, splits + 1) / (np.bincount(node, h, splits + 1) + penalty)
        score += leaf[node]
        features.append(feature)
        thresholds.append(threshold)
        leaves.append(leaf)
    return Trees(model.base, depth, np.array(features), np.array(thresholds), np.array(leaves))
