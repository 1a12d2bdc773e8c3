"""Logistic regression with sparse, non-negative weights, for samples that fit on one machine."""

import numpy as np

_NUM_STEPS = 400
_INITIAL_STEP_SIZE = 0.3


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def smoothed_log_odds(labels: np.ndarray) -> float:
    """Return the Laplace-smoothed log odds of the positive class in ``labels``."""
    return float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))


def fit_sparse_logistic_regression(
    entries: tuple[np.ndarray, ...], labels: np.ndarray, size: int, l1_penalty: float
) -> tuple[np.ndarray, float]:
    """Fit an L1-regularised model with ``size`` features and return its weights and bias.

    ``entries`` is a sparse matrix in COO format: row indices, feature indices and values. Training
    uses projected Adam (Kingma and Ba, 2015) with a step size that decays linearly to zero.
    """
    rows, features, values = entries
    weights = np.append(np.zeros(size), smoothed_log_odds(labels))
    first_moment, second_moment = np.zeros((2, size + 1))
    for step_size in np.linspace(_INITIAL_STEP_SIZE, 0, _NUM_STEPS):
        log_odds = weights[-1] + np.bincount(
            rows, values * weights[features], len(labels)
        )
        errors = sigmoid(log_odds) - labels
        feature_gradient = (
            np.bincount(features, values * errors[rows], size) + l1_penalty
        )
        gradient = np.append(feature_gradient, errors.sum())
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        weights[:-1] = weights[:-1].clip(min=0)
    return weights[:-1], float(weights[-1])
