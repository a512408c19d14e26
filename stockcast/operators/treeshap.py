"""Shapley values of regression trees, for many rows at once (NumPy).

A leaf is reached by rows that lie between two bounds in each feature of its
path. If a feature is unknown, the share of the training rows that went the
path's way stands in for the answer. A leaf is thus a product of one factor per
feature, whose Shapley values follow from the factors alone. Those of a tree
are the sums over its leaves; they add up to its prediction minus the expected
one, and equal the path-dependent values of Lundberg, Erion and Lee (2018).

A tree is given as parallel arrays indexed by node: left and right child (-1 at
leaves), split feature, threshold (go left when x <= threshold), leaf value and
cover (training rows reaching the node).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import factorial

import numpy as np


@dataclass
class Tree:
    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        node = np.zeros(len(rows), int)
        while (inner := self.left[node] >= 0).any():
            low = rows[np.arange(len(rows)), self.feature[node]] <= self.threshold[node]
            node = np.where(inner, np.where(low, self.left[node], self.right[node]), node)
        return self.value[node]

    def expected(self) -> float:
        """Cover-weighted mean of the leaf values."""
        leaves = self.left < 0
        return float(np.sum(self.value[leaves] * self.cover[leaves]) / np.sum(self.cover[leaves]))

    def paths(self) -> Iterator[tuple[float, dict[int, tuple[float, float, float]]]]:
        """The value of each leaf, and per feature its bounds and the share of training rows that went its way."""
        open_: list[tuple[int, dict[int, tuple[float, float, float]]]] = [(0, {})]
        while open_:
            node, path = open_.pop()
            if self.left[node] < 0:
                yield float(self.value[node]), path
                continue
            feature, threshold = int(self.feature[node]), float(self.threshold[node])
            low, high, share = path.get(feature, (-np.inf, np.inf, 1.0))
            for child, bounds in ((self.left[node], (low, min(high, threshold))), (self.right[node], (max(low, threshold), high))):
                open_.append((int(child), {**path, feature: (*bounds, share * float(self.cover[child] / self.cover[node]))}))


def shap_values(trees: list[Tree], weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The Shapley value of every feature for every row, summed over the weighted trees."""
    out = np.zeros(rows.shape)
    for tree, weight in zip(trees, weights):
        for value, path in tree.paths():
            n = len(path)
            fits = {f: ((rows[:, f] > low) & (rows[:, f] <= high)).astype(float) for f, (low, high, _) in path.items()}
            for feature, (_, _, share) in path.items():
                known = [np.ones(len(rows))]  # products of the other factors, by how many of them are known
                for other in path.keys() - {feature}:
                    unknown = path[other][2]
                    known = [unknown * a + fits[other] * b for a, b in zip([*known, 0.0], [0.0, *known])]
                mean = sum(factorial(k) * factorial(n - k - 1) / factorial(n) * product for k, product in enumerate(known))
                out[:, feature] += weight * value * (fits[feature] - share) * mean
    return out
