"""A small binary decision tree (CART) for tables that fit in memory."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Node:
    """A split on ``feature <= threshold``, or a leaf if ``feature`` is -1."""

    answer: bool
    feature: int = -1
    threshold: float = 0.0
    low: "Node | None" = None
    high: "Node | None" = None


def _impurity(positive: np.ndarray, n: np.ndarray) -> np.ndarray:
    share = positive / n
    return n * share * (1 - share)


def _best_split(features: np.ndarray, labels: np.ndarray) -> tuple[float, int, float] | None:
    """``(impurity, feature, threshold)`` of the split that leaves the purest halves."""
    best = None
    for feature, column in enumerate(features.T):
        order = np.argsort(column, kind="stable")
        values, positive = column[order], np.cumsum(labels[order])
        cut = np.flatnonzero(values[1:] > values[:-1])
        if not len(cut):
            continue
        n = cut + 1
        left = _impurity(positive[cut], n)
        cost = left + _impurity(positive[-1] - positive[cut], len(labels) - n)
        at = int(np.argmin(cost))
        if best is None or cost[at] < best[0] - 1e-9:
            best = (float(cost[at]), feature, float(values[cut[at]] + values[cut[at] + 1]) / 2)
    return best


def fit_tree(features: np.ndarray, labels: np.ndarray, depth: int = 6) -> Node:
    """A tree of at most ``depth`` levels for boolean ``labels``; equal input gives an equal tree."""
    answer = bool(2 * labels.sum() >= len(labels))
    split = _best_split(features, labels) if depth and 0 < labels.sum() < len(labels) else None
    if split is None:
        return Node(answer)
    _, feature, threshold = split
    low = features[:, feature] <= threshold
    return Node(answer, feature, threshold, fit_tree(features[low], labels[low], depth - 1),
                fit_tree(features[~low], labels[~low], depth - 1))


def classify(tree: Node, features: np.ndarray) -> np.ndarray:
    """The tree's answer for every row of ``features``."""
    answers = np.full(len(features), tree.answer)
    if tree.low is not None and len(features):
        low = features[:, tree.feature] <= tree.threshold
        answers[low], answers[~low] = classify(tree.low, features[low]), classify(tree.high, features[~low])
    return answers
