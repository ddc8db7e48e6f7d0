"""A small classification tree that is evaluated as a Spark expression."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from evenkeel.llm.decision_list import Threshold

_MIN_LEAF_ROWS = 3


@dataclass(frozen=True)
class Split:
    """An internal tree node. Leaves are plain booleans."""

    test: Threshold
    passed: "Split | bool"
    failed: "Split | bool"


Tree = Split | bool


def fit_tree(
    features: Mapping[str, np.ndarray],
    target: np.ndarray,
    first: Sequence[str] = (),
    max_depth: int = 6,
) -> Tree:
    """Fit a tree by minimizing Gini impurity until the leaves are pure, at `max_depth` or too small to split.

    Features listed in `first` take priority when choosing a split, in that order. A leaf predicts its majority
    class, or true if it is tied or empty.
    """
    majority = bool(2 * target.sum() >= len(target))
    if not max_depth or (target == majority).all():
        return majority
    splits = {
        name: split
        for name, values in features.items()
        if (split := _find_best_split(name, values, target))
    }
    if not splits:
        return majority
    _, threshold = next(
        (splits[name] for name in first if name in splits),
        min(splits.values(), key=lambda split: split[0]),
    )
    true_branch, false_branch = (
        fit_tree(
            {name: values[mask] for name, values in features.items()},
            target[mask],
            first,
            max_depth - 1,
        )
        for mask in (threshold.holds(features), ~threshold.holds(features))
    )
    return (
        true_branch
        if true_branch == false_branch
        else Split(threshold, true_branch, false_branch)
    )


def verdict(tree: Tree, features: Mapping[str, Column]) -> Column:
    """Return the tree's prediction as nested CASE WHEN expressions."""
    if isinstance(tree, bool):
        return lit(tree)
    return when(tree.test.holds(features), verdict(tree.passed, features)).otherwise(
        verdict(tree.failed, features)
    )


def _find_best_split(
    feature: str, values: np.ndarray, target: np.ndarray
) -> tuple[float, Threshold] | None:
    order = np.argsort(values, kind="stable")
    sorted_values = values[order]
    n_below = np.flatnonzero(np.diff(sorted_values)) + 1
    n_below = n_below[
        (n_below >= _MIN_LEAF_ROWS) & (n_below <= len(values) - _MIN_LEAF_ROWS)
    ]
    if not len(n_below):
        return None
    positives_below = np.cumsum(target[order])[n_below - 1]
    positives_above = target.sum() - positives_below
    n_above = len(values) - n_below
    impurity = positives_below * (1 - positives_below / n_below) + positives_above * (
        1 - positives_above / n_above
    )
    split_index = n_below[impurity.argmin()]
    return impurity.min(), Threshold(
        feature,
        True,
        float(sorted_values[split_index - 1] + sorted_values[split_index]) / 2,
    )
