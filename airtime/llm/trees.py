"""Gradient-boosted decision trees for two classes, on a few numeric features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Trees as arrays of (feature, threshold) per inner node and value per leaf, after a first log odds."""

    first: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        odds = np.full(len(x), self.first)
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(x), np.int64)
            while (node < len(features)).any():
                node = 2 * node + 1 + (x[np.arange(len(x)), features[node]] > thresholds[node])
            odds += leaves[node - len(features)]
        return 1 / (1 + np.exp(-odds))


def boost(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3, least: float = 1.0) -> Forest:
    """Fit complete trees of ``depth`` levels to the gradient of the log loss, one after another."""
    share = np.clip(y.mean(), 1e-6, 1 - 1e-6)
    first = float(np.log(share / (1 - share)))
    odds = np.full(len(y), first)
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 33)[:-1])) for column in x.T]
    inner = 2 ** depth - 1
    all_features, all_thresholds, all_leaves = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-odds))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        features, thresholds = np.zeros(inner, np.int64), np.full(inner, np.inf)
        for k in range(inner):
            rows = np.flatnonzero(node == k)
            total, mass = gradient[rows].sum(), weight[rows].sum()
            best = 1e-9 + total ** 2 / (mass + least)
            for feature, steps in enumerate(cuts):
                place = np.searchsorted(steps, x[rows, feature])  # rows with a value of at most steps[i] have a place of at most i
                left = np.cumsum(np.bincount(place, gradient[rows], len(steps) + 1))[:-1]
                left_mass = np.cumsum(np.bincount(place, weight[rows], len(steps) + 1))[:-1]
                gain = left ** 2 / (left_mass + least) + (total - left) ** 2 / (mass - left_mass + least)
                if gain.max() > best:
                    best, features[k], thresholds[k] = gain.max(), feature, steps[gain.argmax()]
            node[rows] = 2 * k + 1 + (x[rows, features[k]] > thresholds[k])
        leaf = node - inner
        leaves = rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + least)
        odds += leaves[leaf]
        all_features.append(features)
        all_thresholds.append(thresholds)
        all_leaves.append(leaves)
    return Forest(first, np.array(all_features), np.array(all_thresholds), np.array(all_leaves))
