"""Weak supervision: fit models from vote pattern counts, without ground-truth labels.

The corpus is reduced to one count per vote pattern. A handful of labelers yields a few thousand
patterns for any number of candidates, so fitting on the counts is exact and takes milliseconds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Weight of the prior reliabilities, as a pseudo-count of candidates.
_PRIOR_WEIGHT = 20.0
_MAX_ITERATIONS = 500
_CONVERGENCE_TOLERANCE = 1e-9
_RIDGE = 0.01


@dataclass(frozen=True)
class LabelModel:
    """Fitted ``posteriors`` per vote pattern and ``reliabilities`` per labeler."""

    posteriors: np.ndarray
    reliabilities: np.ndarray


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, priors: np.ndarray
) -> LabelModel:
    """Fit by expectation-maximisation, assuming independent errors (Dawid and Skene, 1979).

    ``votes`` has one row of -1, 0 and 1 per pattern. A labeler's reliability is its accuracy when
    it does not abstain. To prevent label switching, candidates with no positive vote are treated as
    negative and reliabilities are clipped to at least 0.5.
    """
    reliabilities, positive_rate = priors, 0.5
    has_positive = (votes > 0).any(axis=1)
    voted_counts = counts * (votes != 0).any(axis=1)
    for _ in range(_MAX_ITERATIONS):
        posteriors = has_positive * _sigmoid(
            _logit(positive_rate) + votes @ _logit(reliabilities)
        )
        correct = (counts * posteriors) @ (votes > 0) + (counts * (1 - posteriors)) @ (
            votes < 0
        )
        estimates = (correct + _PRIOR_WEIGHT * priors) / (
            counts @ (votes != 0) + _PRIOR_WEIGHT
        )
        previous = reliabilities
        reliabilities = np.clip(estimates, 0.5, 0.999)
        positive_rate = (voted_counts @ posteriors + _PRIOR_WEIGHT / 2) / (
            voted_counts.sum() + _PRIOR_WEIGHT
        )
        if np.abs(reliabilities - previous).max() < _CONVERGENCE_TOLERANCE:
            break
    return LabelModel(posteriors, reliabilities)


def fit_classifier(
    features: np.ndarray, counts: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights to soft ``targets`` using damped Newton steps."""
    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_ITERATIONS):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + _RIDGE * weights
        hessian = (features.T * counts * predicted * (1 - predicted)) @ features
        step = np.linalg.solve(hessian + _RIDGE * np.eye(len(weights)), gradient)
        weights -= step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            break
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _logit(probabilities: np.ndarray | float) -> np.ndarray:
    return np.log(probabilities) - np.log1p(-probabilities)
