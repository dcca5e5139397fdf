"""Cumulative-link ordinal regression: ``P(grade <= k) = sigmoid(thresholds[k] - x @ weights)``."""

import math
from typing import NamedTuple

import numpy as np

_TRAINING_STEPS = 300
_LEARNING_RATE = 0.3


class SparseFeatures(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format, with ``width`` columns."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    def scores(self, weights: np.ndarray, num_rows: int) -> np.ndarray:
        """Return the dot product of ``weights`` with each of the ``num_rows`` rows."""
        return np.bincount(self.rows, self.values * weights[self.columns], num_rows)


def level_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return the probabilities of the ``len(thresholds) + 1`` levels for each score."""
    return np.diff(_sigmoid(thresholds - scores[:, None]), prepend=0, append=1, axis=1)


def fit(
    features: SparseFeatures, labels: np.ndarray, penalty: float | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit shared weights and increasing thresholds by maximum likelihood with an L1 ``penalty``.

    ``labels`` must include every integer from zero to its maximum. Optimises with Adam, applying
    soft thresholding after each step. Threshold gaps are learned in log space to stay positive.
    """
    cdf = np.cumsum(np.bincount(labels))[:-1] / max(len(labels), 1)
    if not len(cdf):
        return np.zeros(features.width), cdf
    logits = np.log(cdf / (1 - cdf))
    parameters = np.concatenate(
        [np.zeros(features.width), logits[:1], np.log(np.diff(logits))]
    )
    weights = parameters[: features.width]
    spacing = parameters[features.width :]

    moment1 = moment2 = np.zeros_like(parameters)
    for step in range(1, _TRAINING_STEPS + 1):
        grad = gradient(features, labels, weights, spacing)
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.98 * moment2 + 0.02 * grad**2
        learning_rate = (
            _LEARNING_RATE * (1 + math.cos(math.pi * (step - 1) / _TRAINING_STEPS)) / 2
        )
        step_sizes = learning_rate / (np.sqrt(moment2 / (1 - 0.98**step)) + 1e-3)
        parameters -= step_sizes * moment1 / (1 - 0.9**step)
        shrinkage = penalty * step_sizes[: features.width]
        weights -= np.clip(weights, -shrinkage, shrinkage)
    return weights, spacing_to_thresholds(spacing)


def spacing_to_thresholds(spacing: np.ndarray) -> np.ndarray:
    """Convert ``spacing`` (the first threshold followed by log gaps) to thresholds."""
    return np.cumsum([spacing[0], *np.exp(spacing[1:])])


def gradient(
    features: SparseFeatures,
    labels: np.ndarray,
    weights: np.ndarray,
    spacing: np.ndarray,
) -> np.ndarray:
    """Return the negative log-likelihood gradient with respect to ``weights``, then ``spacing``."""
    bounds = np.array([-np.inf, *spacing_to_thresholds(spacing), np.inf])
    scores = features.scores(weights, len(labels))
    lower = _sigmoid(bounds[labels] - scores)
    upper = _sigmoid(bounds[labels + 1] - scores)
    grad_scores = 1 - upper - lower
    grad_weights = np.bincount(
        features.columns, features.values * grad_scores[features.rows], features.width
    )
    # Factor the likelihood as upper * (1 - lower) * (1 - exp(-gap)) to avoid near-zero divisors.
    gap_term = (1 / np.expm1(np.diff(bounds)))[labels]
    grad_bounds = np.bincount(labels, lower + gap_term, len(bounds))
    grad_bounds += np.bincount(labels + 1, upper - 1 - gap_term, len(bounds))
    grad_suffix_sums = np.cumsum(grad_bounds[1:-1][::-1])[::-1]
    return np.concatenate([grad_weights, grad_suffix_sums * [1, *np.exp(spacing[1:])]])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
