"""A binary decision tree classifier for small labelled datasets, usable in Python workers without a JVM."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Split:
    """Internal node that routes rows with ``feature`` at most ``threshold`` to ``low``. Leaves are predicted labels."""

    feature: int
    threshold: float
    low: "Split | bool"
    high: "Split | bool"


Tree = Split | bool


def _find_best_split(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the weighted Gini impurity and threshold of the best split on ``values``."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return np.inf, 0.0
    n_low = np.cumsum(np.bincount(inverse))[:-1]
    n_positive_low = np.cumsum(np.bincount(inverse, labels))[:-1]
    n_high = len(labels) - n_low
    n_positive_high = labels.sum() - n_positive_low
    impurity = n_positive_low * (1 - n_positive_low / n_low) + n_positive_high * (
        1 - n_positive_high / n_high
    )
    best_index = impurity.argmin()
    return float(impurity[best_index]), float(
        unique_values[best_index : best_index + 2].mean()
    )


def fit_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, split_price: float = 0
) -> Tree:
    """Fit a CART tree with cost-complexity pruning: a branch must remove over ``split_price`` errors per split.

    Ties between splits are broken by the lowest feature index.
    """

    def build_subtree(row_indices: np.ndarray, depth: int) -> tuple[Tree, float]:
        n_positive = int(labels[row_indices].sum())
        majority_label = 2 * n_positive >= len(row_indices)
        n_errors = min(n_positive, len(row_indices) - n_positive)
        if depth == max_depth or n_errors <= split_price:
            return majority_label, n_errors
        splits = [
            _find_best_split(column, labels[row_indices])
            for column in features[row_indices].T
        ]
        feature = min(range(len(splits)), key=lambda i: splits[i][0])
        threshold = splits[feature][1]
        is_low = features[row_indices, feature] <= threshold
        (low, low_cost), (high, high_cost) = (
            build_subtree(row_indices[mask], depth + 1) for mask in (is_low, ~is_low)
        )
        cost = low_cost + high_cost + split_price
        return (
            (Split(feature, threshold, low, high), cost)
            if cost < n_errors
            else (majority_label, n_errors)
        )

    return build_subtree(np.arange(len(labels)), 0)[0]


def predict(tree: Tree, features: tuple[float, ...]) -> bool:
    while not isinstance(tree, bool):
        tree = tree.low if features[tree.feature] <= tree.threshold else tree.high
    return tree
