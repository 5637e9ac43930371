"""Noisy-OR multiple-instance learning: a bag is positive if any of its instances is.

A bag's probability is ``1 - prod(1 - p)`` over its instances (Viola, Platt and Zhang, "Multiple Instance
Boosting", 2005), and only bags have labels. An instance's logit is the log-sum-exp of its feature weights, so a
few weak features don't add up to a strong one, and an instance without features contributes nothing.
"""

from typing import NamedTuple

import numpy as np

# Assumed fraction of incorrect labels, so that no single bag can dominate the weights.
_LABEL_NOISE = 0.01
_PRIOR_STRENGTH = 1.0
_STEPS, _STEP_SIZE = 200, 1.0


class Bags(NamedTuple):
    """Labelled bags in sparse form: ``feature[i]`` occurs in ``instance[i]``, and instance ``j`` is in ``bag[j]``."""

    feature: np.ndarray
    instance: np.ndarray
    bag: np.ndarray
    positive: np.ndarray


def instance_hazards(
    weights: np.ndarray, instance_idx: np.ndarray, n_instances: int
) -> np.ndarray:
    """Compute each instance's hazard, ``-log(1 - p)``, from its occurrence weights. A bag's hazard is their sum."""
    return np.log1p(np.bincount(instance_idx, np.exp(weights), n_instances))


def hazard_to_probability(hazard: np.ndarray) -> np.ndarray:
    """Convert a hazard to a probability, ``1 - exp(-hazard)``."""
    return -np.expm1(-np.asarray(hazard, float))


def prior_weights(positive_rate: np.ndarray) -> np.ndarray:
    """Return each feature's prior weight, given the probability that a bag containing it is positive.

    Such a bag usually has other predictive features too, so no feature starts above even odds. A weight only rises
    further through bags that no other feature explains.
    """
    return np.log(positive_rate)


def loss_gradient(bags: Bags, weights: np.ndarray) -> np.ndarray:
    """Compute the gradient of the negative log-likelihood of the bag labels."""
    hazard = instance_hazards(weights[bags.feature], bags.instance, len(bags.bag))
    scaled_negative_prob = (1 - 2 * _LABEL_NOISE) * np.exp(
        -np.bincount(bags.bag, hazard, len(bags.positive))
    )
    bag_grad = scaled_negative_prob / (
        scaled_negative_prob + _LABEL_NOISE - bags.positive
    )
    instance_grad = bag_grad[bags.bag] * np.exp(-hazard)
    return np.exp(weights) * np.bincount(
        bags.feature, instance_grad[bags.instance], len(weights)
    )


def fit_weights(bags: Bags, prior: np.ndarray) -> np.ndarray:
    """Fit MAP weights under a Gaussian prior with mean ``prior``, using RMSProp with learning rate decay.

    Without the prior, a feature that only co-occurs with others would get no weight of its own.
    """
    weights = prior.copy()
    squared_grad_sum = np.zeros(len(prior))
    for step in range(_STEPS):
        grad = loss_gradient(bags, weights) + _PRIOR_STRENGTH * (weights - prior)
        squared_grad_sum = 0.8 * squared_grad_sum + grad**2
        weights -= (
            _STEP_SIZE * (1 - step / _STEPS) * grad / np.sqrt(squared_grad_sum + 1e-4)
        )
    return weights
