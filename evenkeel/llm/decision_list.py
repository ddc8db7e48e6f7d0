"""Ordered threshold rules, learned by sequential covering.

Each rule is grown on two thirds of the rows and pruned on the remaining third. The rows it covers are removed
before the next rule is learned (Cohen, "Fast Effective Rule Induction", 1995).
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Values = TypeVar("Values", np.ndarray, Column)

# Training stops once this many grow/prune splits have failed to produce an acceptable rule.
_ATTEMPTS = 3


@dataclass(frozen=True)
class Threshold:
    """A predicate on one feature that works on both NumPy arrays and Spark columns."""

    feature: str
    above: bool
    value: float

    def holds(self, features: Mapping[str, Values]) -> Values:
        values = features[self.feature]
        return values > self.value if self.above else values <= self.value

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of thresholds."""

    thresholds: tuple[Threshold, ...]

    def covers(self, features: Mapping[str, Values]) -> Values:
        return reduce(
            and_, (threshold.holds(features) for threshold in self.thresholds)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.thresholds))


@dataclass(frozen=True)
class DecisionList:
    """Rules for the positive class, in evaluation order. Rows that match no rule are classified as negative."""

    rules: tuple[Rule, ...] = ()

    @classmethod
    def fit(
        cls, features: Mapping[str, np.ndarray], target: np.ndarray
    ) -> "DecisionList":
        """Learn rules for the rows where `target` is true. With too few positive rows, no rules are learned."""
        rng = np.random.default_rng(0)
        uncovered = np.ones(len(target), bool)
        rules, failures = [], 0
        while failures < _ATTEMPTS:
            holdout = rng.random(len(target)) < 1 / 3
            thresholds = _grow_rule(features, target, uncovered & ~holdout)
            rule = _prune_rule(thresholds, features, target, uncovered & holdout)
            if rule and _has_significant_precision(
                target[uncovered & rule.covers(features)]
            ):
                rules.append(rule)
                uncovered &= ~rule.covers(features)
            else:
                failures += 1
        return cls(tuple(rules))

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a CASE WHEN expression that returns the first matching rule as a string, or null if none matches."""
        case = when(lit(False), "")
        for rule in self.rules:
            case = case.when(rule.covers(features), str(rule))
        return case


def _grow_rule(
    features: Mapping[str, np.ndarray], target: np.ndarray, mask: np.ndarray
) -> list[Threshold]:
    """Greedily add the highest-gain threshold until only positive rows are covered or no split has any gain."""
    thresholds = []
    while target[mask].any() and not target[mask].all():
        splits = [
            split
            for name, values in features.items()
            for split in _find_best_splits(name, values[mask], target[mask])
        ]
        if not splits:
            break
        *_, best = max(splits, key=lambda split: split[:2])
        thresholds.append(best)
        mask = mask & best.holds(features)
    return thresholds


def _find_best_splits(
    feature: str, values: np.ndarray, target: np.ndarray
) -> list[tuple[float, float, Threshold]]:
    """Return the best (information gain, margin, threshold) for each direction. The margin is a tiebreaker."""
    ascending = np.argsort(values, kind="stable")
    splits = []
    for above, order in ((False, ascending), (True, ascending[::-1])):
        sorted_values = values[order]
        boundaries = np.flatnonzero(np.diff(sorted_values))
        positives = np.cumsum(target[order])[boundaries]
        gains = positives * np.log2(
            np.maximum(positives, 1) / (boundaries + 1) / target.mean()
        )
        if gains.max(initial=0) > 0:
            last_covered, first_uncovered = sorted_values[boundaries[gains.argmax()] :][
                :2
            ]
            margin = abs(last_covered - first_uncovered) / values.std()
            splits.append(
                (
                    gains.max(),
                    margin,
                    Threshold(
                        feature, above, float(last_covered + first_uncovered) / 2
                    ),
                )
            )
    return splits


def _prune_rule(
    thresholds: list[Threshold],
    features: Mapping[str, np.ndarray],
    target: np.ndarray,
    holdout: np.ndarray,
) -> Rule | None:
    """Return the shortest prefix of `thresholds` with the best score on the `holdout` rows.

    The score is true positives minus false positives. Return None unless the rule scores at least one point for
    each threshold after the first.
    """

    def score_rule(rule: Rule) -> int:
        covered_labels = target[holdout & rule.covers(features)]
        return 2 * int(covered_labels.sum()) - len(covered_labels)

    best = max(
        (Rule(tuple(thresholds[:length])) for length in range(1, len(thresholds) + 1)),
        key=score_rule,
        default=None,
    )
    return best if best and score_rule(best) >= len(best.thresholds) - 1 else None


def _has_significant_precision(covered_labels: np.ndarray) -> bool:
    """Check whether precision is significantly above 50%, using a one-sided z-test (z > 1.64)."""
    return 2 * covered_labels.sum() - len(covered_labels) > 1.64 * math.sqrt(
        len(covered_labels)
    )
