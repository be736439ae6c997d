"""Small gradient-boosted trees with monotonic constraints, flattened into arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Forest:
    """Complete binary trees: the children of node i are 2i + 1 (up to the threshold) and 2i + 2."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    depth: int
    base: float

    def margin(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.base)
        number = np.arange(len(rows))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[number, feature[node]] > threshold[node])
            total += value[node]
        return total

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margin(rows)))


def fit(
    rows: np.ndarray, labels: np.ndarray, directions: list[int],
    trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 32, penalty: float = 5.0,
) -> Forest:
    """Fit logistic loss by Newton steps.

    Where a feature's direction is 1 (or -1), the result never falls (rises)
    with it: splits whose sides stand the wrong way are not taken, and the
    middle of both sides bounds all values further down. Without rows of both
    labels the result is constant.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(share / (1 - share)))
    inner, every = 2**depth - 1, 2 ** (depth + 1) - 1
    if len(np.unique(labels)) < 2:
        return Forest(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, every)), depth, base)
    edges = [np.unique(np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1])) for x in rows.T]
    binned = np.stack([np.searchsorted(e, x, side="left") for e, x in zip(edges, rows.T, strict=True)])
    margin = np.full(len(rows), base)
    forest = Forest(np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, every)), depth, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, bend = p - labels, p * (1 - p)
        open_ = [(0, np.arange(len(rows)), -np.inf, np.inf)]
        while open_:
            node, own, low, high = open_.pop()
            best = split(binned[:, own], slope[own], bend[own], directions, bins, penalty, low, high) if node < inner else None
            if best is None:  # rows of a node without a split all go left
                value = float(np.clip(-slope[own].sum() / (bend[own].sum() + penalty), low, high)) * rate
                while node < inner:
                    forest.value[t, node] = value
                    node = 2 * node + 1
                forest.value[t, node] = value
                margin[own] += value
                continue
            feature, cut, middle = best
            forest.feature[t, node], forest.threshold[t, node] = feature, edges[feature][cut]
            left = binned[feature, own] <= cut
            bounds = [(low, high), (low, high)]
            if directions[feature]:
                bounds = [(low, middle), (middle, high)][:: directions[feature]]
            open_ += [(2 * node + 1, own[left], *bounds[0]), (2 * node + 2, own[~left], *bounds[1])]
    return forest


def split(binned, slope, bend, directions, bins, penalty, low, high) -> tuple[int, int, float] | None:
    """(feature, last bin of the left side, middle of both sides' values) of the best allowed split."""
    best, found = 1e-6, None
    whole = slope.sum() ** 2 / (bend.sum() + penalty)
    for feature, column in enumerate(binned):
        g = np.cumsum(np.bincount(column, slope, bins))[:-1]
        h = np.cumsum(np.bincount(column, bend, bins))[:-1]
        n = np.cumsum(np.bincount(column, minlength=bins))[:-1]
        g2, h2 = slope.sum() - g, bend.sum() - h
        left, right = np.clip(-g / (h + penalty), low, high), np.clip(-g2 / (h2 + penalty), low, high)
        gain = g**2 / (h + penalty) + g2**2 / (h2 + penalty) - whole
        gain[(n < 5) | (len(column) - n < 5) | (directions[feature] * (right - left) < 0)] = 0
        cut = int(np.argmax(gain))
        if gain[cut] > best:
            best, found = gain[cut], (feature, cut, float(left[cut] + right[cut]) / 2)
    return found
