"""Logistic regression on a small sparse matrix."""

from collections import deque
from typing import NamedTuple

import numpy as np

_MAX_ITERATIONS = 200
_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-7


class SparseMatrix(NamedTuple):
    """A matrix in coordinate (COO) format, with one row per sample and one column per feature."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def dense_to_sparse(matrix: np.ndarray) -> SparseMatrix:
    """Convert a dense matrix to COO format."""
    rows, columns = np.nonzero(matrix)
    return SparseMatrix(rows, columns, matrix[rows, columns])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the L-BFGS direction by two-loop recursion over past steps and gradient deltas."""
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction = direction - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction = direction * (step @ grad_delta) / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - grad_delta @ direction / (step @ grad_delta)) * step
        )
    return direction


def fit_logistic(
    features: SparseMatrix,
    targets: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Fit logistic regression weights with L-BFGS. ``targets`` may be probabilities.

    ``counts`` are the sample weights, and ``l2_penalty`` regularizes the model towards ``prior``.
    """

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = np.bincount(
            features.rows, weights[features.columns] * features.values, len(targets)
        )
        residuals = counts * (sigmoid(logits) - targets)
        deviation = weights - prior
        loss = (
            counts @ (np.logaddexp(0, logits) - targets * logits)
            + l2_penalty / 2 * deviation @ deviation
        )
        data_gradient = np.bincount(
            features.columns, residuals[features.rows] * features.values, len(prior)
        )
        return loss, data_gradient + l2_penalty * deviation

    weights, history = prior.astype(float), deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = loss_and_gradient(weights)
    for _ in range(_MAX_ITERATIONS):
        step = _lbfgs_direction(gradient, history)
        if -gradient @ step <= _TOLERANCE * max(loss, 1):
            break
        while (trial := loss_and_gradient(weights + step))[
            0
        ] > loss + 1e-4 * gradient @ step:
            step = step / 2
        history.append((step, trial[1] - gradient))
        weights, (loss, gradient) = weights + step, trial
    return weights
