"""A binary decision tree classifier for small labelled datasets."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Split:
    """A node that routes rows to ``low`` if the feature is at most the threshold, else ``high``."""

    feature: int
    threshold: float
    low: "Split | bool"
    high: "Split | bool"


Tree = Split | bool


def fit_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf: int
) -> Tree:
    """Fit a tree with a separate subtree for each value of the first feature.

    The first feature is the row's category, so rules learned for one category aren't applied to
    another. Each subtree may split on any feature.
    """
    is_low = features[:, 0] == features[:, 0].min()
    low = _grow_tree(features[is_low], labels[is_low], max_depth, min_leaf)
    if is_low.all():
        return low
    high = fit_tree(features[~is_low], labels[~is_low], max_depth, min_leaf)
    return Split(0, float(features[:, 0].min()), low, high)


def predict(tree: Tree, row: tuple[float, ...]) -> bool:
    """Predict the label for one row of features."""
    while isinstance(tree, Split):
        tree = tree.low if row[tree.feature] <= tree.threshold else tree.high
    return tree


def _grow_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf: int
) -> Tree:
    """Split recursively to minimize Gini impurity, breaking ties by lowest feature index."""
    majority_label = bool(2 * labels.sum() >= len(labels))
    if max_depth == 0 or labels.all() or not labels.any():
        return majority_label
    impurity, feature, threshold = min(
        _find_best_split(values, labels, min_leaf, feature)
        for feature, values in enumerate(features.T)
    )
    if impurity == np.inf:
        return majority_label
    is_low = features[:, feature] <= threshold
    low, high = (
        _grow_tree(features[mask], labels[mask], max_depth - 1, min_leaf)
        for mask in (is_low, ~is_low)
    )
    return low if low == high else Split(feature, threshold, low, high)


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf: int, feature: int
) -> tuple[float, int, float]:
    order = np.argsort(values)
    values = values[order]
    positives_low = np.cumsum(labels[order])[:-1]
    n_low = np.arange(1, len(values))
    n_high = len(values) - n_low
    positives_high = labels.sum() - positives_low
    impurity = positives_low * (1 - positives_low / n_low) + positives_high * (
        1 - positives_high / n_high
    )
    impurity[(values[:-1] == values[1:]) | (np.minimum(n_low, n_high) < min_leaf)] = (
        np.inf
    )
    split_index = impurity.argmin()
    return (
        float(impurity[split_index]),
        feature,
        float(values[split_index : split_index + 2].mean()),
    )
