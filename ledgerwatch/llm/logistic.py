"""Logistic regression for models with a few dozen weights and a training set of bounded size."""

import numpy as np

_MAX_ITERATIONS = 100


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    ridge: float,
    centre: np.ndarray,
) -> np.ndarray:
    """Return the weights that minimise log loss, with an L2 penalty of strength ``ridge`` around ``centre``.

    ``targets`` may be soft labels, and ``counts`` gives the number of examples each row represents.
    Uses Newton's method with backtracking: each step is halved until it does not increase the loss.
    """

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        return counts @ (
            np.logaddexp(0, log_odds) - targets * log_odds
        ) + ridge / 2 * np.sum((weights - centre) ** 2)

    weights = centre.astype(float)
    for _ in range(_MAX_ITERATIONS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - targets)) + ridge * (
            weights - centre
        )
        hessian = (
            features.T * (counts * probs * (1 - probs))
        ) @ features + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-7:
            break
    return weights
