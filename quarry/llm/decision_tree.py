"""A small binary decision tree, trained on a few hundred rows and applied to single rows."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Split(NamedTuple):
    """Rows whose ``feature`` is at most ``threshold`` go to ``low``, others to ``high``."""

    feature: int
    threshold: float
    low: Split | bool
    high: Split | bool


def impurity(positives: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Gini impurity times the number of rows."""
    return 2 * positives * (total - positives) / np.maximum(total, 1)


def trained_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 6) -> Split | bool:
    """The tree that greedily lowers impurity most; ties go to the first feature."""
    labels = np.asarray(labels, bool)
    positives, total = int(labels.sum()), len(labels)
    best: tuple[float, int, float] | None = None
    if depth and 0 < positives < total:
        for feature in range(rows.shape[1]):
            order = np.argsort(rows[:, feature], kind="stable")
            values, hits = rows[order, feature], np.cumsum(labels[order])
            cuts = np.flatnonzero(values[1:] > values[:-1])
            if len(cuts):
                low = impurity(hits[cuts], cuts + 1)
                cost = low + impurity(positives - hits[cuts], total - cuts - 1)
                cut = int(cost.argmin())
                middle = float(values[cuts[cut]] + values[cuts[cut] + 1]) / 2
                if best is None or cost[cut] < best[0] - 1e-9:
                    best = float(cost[cut]), feature, middle
    if best is None:
        return 2 * positives >= total > 0
    low = rows[:, best[1]] <= best[2]
    sides = (trained_tree(rows[side], labels[side], depth - 1) for side in (low, ~low))
    return Split(best[1], best[2], *sides)


def decided(tree: Split | bool, row: Sequence[float]) -> bool:
    """The tree's verdict on one row."""
    while isinstance(tree, Split):
        tree = tree.low if row[tree.feature] <= tree.threshold else tree.high
    return tree
