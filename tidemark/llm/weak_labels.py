"""Weak supervision from noisy votes instead of ground truth (Dawid and Skene, 1979; Ratner et al., NeurIPS 2016).

Labelers vote 1 (positive), -1 (negative) or 0 (abstain). Both fitting routines take the distinct vote patterns and
their counts, which Spark aggregates over the full dataset. The size of that table depends only on the number of
labelers.
"""

from __future__ import annotations

import numpy as np

# The prior on each labeler's accuracy is equivalent to 17 correct votes out of 20.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.85, 20
_L2 = 0.01
_MAX_STEPS, _TOLERANCE = 500, 1e-10


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, min_accuracy: np.ndarray | float = 0.5
) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation.

    Estimates are bounded below by ``min_accuracy``.
    """
    accuracies = np.maximum(min_accuracy, np.full(votes.shape[1], _PRIOR_ACCURACY))
    for _ in range(_MAX_STEPS):
        positive_probs = posteriors(votes, accuracies)[:, None]
        n_correct = counts @ (
            (votes > 0) * positive_probs + (votes < 0) * (1 - positive_probs)
        )
        updated = (n_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
            counts @ np.abs(votes) + _PRIOR_VOTES
        )
        accuracies, previous = np.clip(updated, min_accuracy, 0.999), accuracies
        if np.abs(accuracies - previous).max() < _TOLERANCE:
            break
    return accuracies


def posteriors(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the positive-class posterior for each vote pattern, assuming labeler errors are independent."""
    return _sigmoid(votes @ np.log(accuracies / (1 - accuracies)))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression to probabilistic ``targets`` using Newton's method and return its weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_STEPS):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (targets - predicted)) - _L2 * weights
        hessian = (
            features.T * counts * predicted * (1 - predicted)
        ) @ features + _L2 * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1, np.abs(step).max())
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
