"""A decision tree classifier for small labelled datasets, with vectorised prediction in tasks."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Split:
    """An internal node: rows with a feature value <= ``threshold`` go ``left``. Leaves are labels."""

    feature: int
    threshold: float
    left: "Split | bool"
    right: "Split | bool"


Tree = Split | bool


def _find_best_split(
    samples: np.ndarray, labels: np.ndarray, min_samples_leaf: int
) -> tuple[int, float] | None:
    """Find the split that minimises Gini impurity, breaking ties by lowest feature index."""
    best_split, min_impurity = None, np.inf
    sizes = np.arange(1, len(samples))
    for feature, column in enumerate(samples.T):
        order = np.argsort(column, kind="stable")
        values = column[order]
        left_positives = np.cumsum(labels[order])[:-1]
        right_positives = labels.sum() - left_positives
        impurity = left_positives * (1 - left_positives / sizes) + right_positives * (
            1 - right_positives / sizes[::-1]
        )
        impurity[
            (values[1:] == values[:-1])
            | (np.minimum(sizes, sizes[::-1]) < min_samples_leaf)
        ] = np.inf
        split_idx = impurity.argmin()
        if impurity[split_idx] < min_impurity:
            best_split = (feature, float(values[split_idx : split_idx + 2].mean()))
            min_impurity = impurity[split_idx]
    return best_split


def fit_tree(
    samples: np.ndarray, labels: np.ndarray, max_depth: int, min_samples_leaf: int
) -> Tree:
    """Fit a tree to boolean labels. Leaves predict the majority class, or True if tied or empty."""
    is_impure = labels.any() and not labels.all()
    split = (
        _find_best_split(samples, labels, min_samples_leaf)
        if is_impure and max_depth
        else None
    )
    if split is None:
        return bool(2 * labels.sum() >= len(labels))
    left_mask = samples[:, split[0]] <= split[1]
    left = fit_tree(
        samples[left_mask], labels[left_mask], max_depth - 1, min_samples_leaf
    )
    right = fit_tree(
        samples[~left_mask], labels[~left_mask], max_depth - 1, min_samples_leaf
    )
    return left if left == right else Split(*split, left, right)


def predict(tree: Tree, samples: np.ndarray) -> np.ndarray:
    """Predict the label of each sample."""
    if isinstance(tree, bool):
        return np.full(len(samples), tree)
    labels = np.empty(len(samples), bool)
    left_mask = samples[:, tree.feature] <= tree.threshold
    labels[left_mask] = predict(tree.left, samples[left_mask])
    labels[~left_mask] = predict(tree.right, samples[~left_mask])
    return labels
