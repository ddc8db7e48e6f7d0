"""Noisy-OR multiple-instance learning: a bag is positive if any instance is, or with a small leak probability.

The hazard of a probability p is -log(1 - p), so a bag's noisy-OR reduces to a sum of hazards. Weights are
non-negative and an instance without features has zero hazard, so padding a bag with benign instances does not
change its score.
"""

import numpy as np

# Baseline log-odds of an instance with no features.
_BIAS = -4.0
# L1 penalty, in log-likelihood per unit of weight.
_PENALTY = 0.35
# Explaining-away factor for the other instances in a bag. At 1, features that never occur alone would not be learned.
_EXCUSE = 0.5
# Prune features whose instances have a lower mean probability than this, since weak features add up in large bags.
_MIN_PROBABILITY = 0.3
_STEPS = 300
_LEARNING_RATE = 0.25
# Pseudo-counts for the leak estimate: this many negative bags plus one unexplained positive bag.
_PRIOR_BAGS = 50


def hazards(weight_sums: np.ndarray) -> np.ndarray:
    """Compute each instance's hazard from the sum of its feature weights."""
    return np.logaddexp(0, _BIAS + weight_sums) - np.logaddexp(0, _BIAS)


def fit(
    features: np.ndarray, instances: np.ndarray, bags: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit the model to the bag `labels` and return sparse feature weights and the leak probability.

    Instance `instances[i]` has feature `features[i]`, and instance `j` is in bag `bags[j]`.

    Weights are updated by gradient ascent on the likelihood: positive bags increase them, while negative bags and
    the L1 penalty decrease them. A feature's weight decays to zero if its positive bags are well explained without it.
    """
    weights = np.zeros(features.max(initial=-1) + 1)
    leak = 1 / _PRIOR_BAGS
    in_positive_bag = labels[bags]

    def sum_weights_by_instance() -> np.ndarray:
        return np.bincount(instances, weights[features], len(bags))

    def sum_by_feature(values: np.ndarray) -> np.ndarray:
        return np.bincount(features, values[instances], len(weights))

    for step in range(_STEPS):
        weight_sums = sum_weights_by_instance()
        instance_hazards = hazards(weight_sums)
        bag_hazards = np.bincount(bags, instance_hazards, len(labels))
        slopes = 1 / (1 + np.exp(-_BIAS - weight_sums))
        pos_grad = sum_by_feature(
            slopes
            * in_positive_bag
            * _odds_against(
                leak
                + instance_hazards
                + _EXCUSE * (bag_hazards[bags] - instance_hazards)
            )
        )
        neg_grad = sum_by_feature(slopes * ~in_positive_bag) + _PENALTY
        weights = np.maximum(
            weights
            + _LEARNING_RATE
            * (1 - step / _STEPS)
            * (pos_grad - neg_grad)
            / (pos_grad + neg_grad),
            0,
        )
        expected_leak_count = leak * _odds_against(leak + bag_hazards[labels]).sum()
        leak = (expected_leak_count + 1) / (np.count_nonzero(~labels) + _PRIOR_BAGS)

    meets_min_probability = (
        sum_by_feature(
            -np.expm1(-hazards(sum_weights_by_instance())) - _MIN_PROBABILITY
        )
        >= 0
    )
    return weights * meets_min_probability, float(-np.expm1(-leak))


def _odds_against(hazard: np.ndarray) -> np.ndarray:
    return np.exp(-hazard) / -np.expm1(-hazard)
