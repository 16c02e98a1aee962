"""Logistic regression for training sets that fit in memory."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MAX_STEPS = 20_000
_TOLERANCE = 1e-6
_LBFGS_HISTORY_SIZE = 10
_MAX_ENTRIES_PER_CHUNK = 1 << 17


@dataclass(frozen=True)
class SparseMatrix:
    """Sparse matrix in coordinate (COO) format, with ``values`` at ``(rows, columns)`` and zeros elsewhere."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def from_dense(cls, matrix: np.ndarray) -> "SparseMatrix":
        rows, columns = np.nonzero(matrix)
        return cls(rows, columns, matrix[rows, columns], matrix.shape)

    def transposed(self) -> "SparseMatrix":
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        product = np.zeros(self.shape[0])
        for start in range(0, len(self.rows), _MAX_ENTRIES_PER_CHUNK):
            chunk = slice(start, start + _MAX_ENTRIES_PER_CHUNK)
            product += np.bincount(
                self.rows[chunk],
                self.values[chunk] * vector.take(self.columns[chunk]),
                len(product),
            )
        return product


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def predict_log_odds(
    features: SparseMatrix | np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the log odds for each row. The last weight is the intercept."""
    return features @ weights[:-1] + weights[-1]


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex objective, which returns ``(value, gradient)``, by L-BFGS with backtracking line search."""
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    value, gradient = objective(x)
    for _ in range(_MAX_STEPS):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for step, grad_diff in history:
            direction = (
                direction
                + (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
            )
        if -(gradient @ direction) <= _TOLERANCE * max(value, 1):
            return x
        while (trial := objective(x + direction))[0] > value + 1e-4 * (
            gradient @ direction
        ):
            direction = direction / 4
        history.append((direction, trial[1] - gradient))
        x, (value, gradient) = x + direction, trial
    raise ArithmeticError(f"the fit did not converge within {_MAX_STEPS} steps")


def fit_logistic(
    features: SparseMatrix,
    labels: np.ndarray,
    l2_penalty: float,
    prior: np.ndarray | None = None,
    sample_weights: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Fit weights and an intercept to 0/1 labels, with L2 regularisation towards ``prior`` (zero by default).

    ``sample_weights`` is the number of examples each row represents. Empty input returns the prior. Raises
    ``ArithmeticError`` if the fit does not converge.
    """
    prior = np.zeros(features.shape[1] + 1) if prior is None else prior
    features_transposed = features.transposed()

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = predict_log_odds(features, weights)
        delta = weights - prior
        loss = np.sum(sample_weights * (np.logaddexp(0, log_odds) - labels * log_odds))
        residuals = sample_weights * (sigmoid(log_odds) - labels)
        return (
            loss + l2_penalty * (delta @ delta) / 2,
            np.append(features_transposed @ residuals, residuals.sum())
            + l2_penalty * delta,
        )

    return _minimise_lbfgs(objective, prior)
