"""Logistic regression on a few features, fitted to counts that Spark has already aggregated."""

from collections.abc import Sequence

import numpy as np

_MAX_NEWTON_STEPS = 100
_CONVERGENCE_TOLERANCE = 1e-9


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    prior: Sequence[float],
    prior_strength: float = 1.0,
) -> np.ndarray:
    """Fit maximum a posteriori (MAP) weights under a Gaussian prior using Newton's method.

    Each row of ``features`` represents ``counts`` examples with the same label, 0 or 1. With no
    data, the result equals ``prior``.
    """

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = counts @ (np.logaddexp(0, logits) - labels * logits)
        return log_loss + prior_strength * np.sum((weights - prior) ** 2) / 2

    weights = np.array(prior, float)
    for _ in range(_MAX_NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - labels)) + prior_strength * (
            weights - prior
        )
        hessian = (features.T * (counts * probs * (1 - probs))) @ features
        step = np.linalg.solve(
            hessian + prior_strength * np.eye(len(weights)), gradient
        )
        while (
            loss(weights - step) > loss(weights)
            and np.abs(step).max() > _CONVERGENCE_TOLERANCE
        ):
            step /= 2
        weights -= step
        if np.abs(step).max() <= _CONVERGENCE_TOLERANCE:
            break
    return weights
