"""The arithmetic that a task runs on its share of ARIMA fits: many series of one length and order at a time.

Every array has one row per series. The model for a series ``w`` with shocks ``e`` is

    w[t] - mean = sum(ar[i] * (w[t-1-i] - mean)) + e[t] + sum(ma[j] * e[t-1-j])
"""

from typing import NamedTuple

import numpy as np

# Where the largest root of an explosive estimate is put.
_DAMPED_ROOT = 0.98
# A likelihood search that is still climbing after so many steps has not converged, and says so.
_MAX_ITERATIONS = 100
_TOLERANCE = 1e-7
_FINITE_DIFFERENCE_STEP = 1e-6
# tanh(4) is 0.9993: partial autocorrelations stay that far inside the unit interval.
_MAX_UNCONSTRAINED_PARAM = 4.0


class ArmaFit(NamedTuple):
    mean: np.ndarray
    ar: np.ndarray
    ma: np.ndarray
    forecast: np.ndarray
    variance: np.ndarray
    log_likelihood: np.ndarray
    converged: np.ndarray


def _build_lag_matrix(values: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` values before each point, latest first, with zeros before the start."""
    padded = np.pad(values, ((0, 0), (count, 0)))
    return np.lib.stride_tricks.sliding_window_view(padded, count, axis=1)[:, :-1, ::-1]


def _solve_least_squares(
    design: np.ndarray, target: np.ndarray, damping: np.ndarray | float = 1e-8
) -> np.ndarray:
    gram = design.mT @ design + np.multiply.outer(damping, np.eye(design.shape[2]))
    return np.linalg.solve(gram, design.mT @ target[..., None])[..., 0]


def _build_companion_matrix(weights: np.ndarray, size: int) -> np.ndarray:
    matrix = np.tile(np.eye(size, k=1), (len(weights), 1, 1))
    matrix[:, : weights.shape[1], :1] = weights[..., None]
    return matrix


def _enforce_stationarity(weights: np.ndarray) -> np.ndarray:
    """Autoregressive weights, unchanged if all roots lie inside the unit circle, and otherwise scaled so they do."""
    count = weights.shape[1]
    largest = np.abs(np.linalg.eigvals(_build_companion_matrix(weights, count))).max(
        axis=1, initial=0, keepdims=True
    )
    return weights * np.where(
        largest < 1, 1, _DAMPED_ROOT / np.maximum(largest, 1)
    ) ** np.arange(1, count + 1)


def _gaussian_log_likelihood(variance: np.ndarray, points: int) -> np.ndarray:
    return -points / 2 * (np.log(2 * np.pi * variance) + 1)


def fit_by_regression(values: np.ndarray, p: int, q: int, steps: int) -> ArmaFit:
    """Fit centred series by two regressions: a long autoregression supplies the shocks (Hannan and Rissanen, 1982)."""
    count, points = values.shape
    past = _build_lag_matrix(values, max(p, q) + 1)
    shocks = values - np.vecdot(past, _solve_least_squares(past, values)[:, None])
    design = np.concatenate([past[..., :p], _build_lag_matrix(shocks, q)], axis=2)
    ar, ma = np.split(_solve_least_squares(design[:, p:], values[:, p:]), [p], axis=1)
    ar = _enforce_stationarity(ar)
    ma = -_enforce_stationarity(-ma)

    path = np.pad(values, ((0, 0), (p, steps)))
    shocks = np.zeros((count, q + points + steps))
    for t in range(points + steps):
        expected = np.vecdot(ar[:, ::-1], path[:, t : t + p]) + np.vecdot(
            ma[:, ::-1], shocks[:, t : t + q]
        )
        if t < points:
            shocks[:, t + q] = values[:, t] - expected
        else:
            path[:, t + p] = expected
    variance = np.vecdot(shocks, shocks) / points
    likelihood = _gaussian_log_likelihood(variance, points)
    return ArmaFit(
        np.zeros(count),
        ar,
        ma,
        path[:, p + points :],
        variance,
        likelihood,
        np.ones(count, bool),
    )


def _constrain_params(free: np.ndarray) -> np.ndarray:
    """Map any real numbers to the weights of a stationary autoregression (Jones, 1980)."""
    weights = free[:, :0]
    for partial in np.tanh(free).T[..., None]:
        weights = np.hstack([weights - partial * weights[:, ::-1], partial])
    return weights


def _unconstrain_params(weights: np.ndarray) -> np.ndarray:
    """The inverse of :func:`_stable_weights`, kept off the flat ends of tanh so that a search can start there."""
    partials = weights[:, :0]
    while weights.shape[1]:
        weights, last = weights[:, :-1], weights[:, -1:].clip(
            -_DAMPED_ROOT, _DAMPED_ROOT
        )
        weights = (weights + last * weights[:, ::-1]) / (1 - last**2)
        partials = np.hstack([last, partials])
    return np.arctanh(partials)


def _run_kalman_filter(
    values: np.ndarray, free: np.ndarray, p: int, steps: int = 0
) -> tuple[np.ndarray, ArmaFit]:
    """Residuals whose sum of squares is least where the exact likelihood is greatest (Ansley, 1979), and the fit."""
    count, points = values.shape
    mean = free[:, 0]
    ar = _constrain_params(free[:, 1 : p + 1])
    ma = -_constrain_params(free[:, p + 1 :])
    size = max(p, ma.shape[1] + 1)
    transition = _build_companion_matrix(ar, size)
    loading = np.hstack(
        [np.ones((count, 1)), ma, np.zeros((count, size - 1 - ma.shape[1]))]
    )[..., None]
    noise = loading @ loading.mT
    # The stationary covariance is an infinite sum; every squaring doubles the number of its terms.
    covariance, power = noise, transition
    for _ in range(20):
        covariance = covariance + power @ covariance @ power.mT
        power = power @ power

    state = np.zeros((count, size, 1))
    expected = np.empty((count, points + steps))
    spread = np.empty((count, points))
    for t in range(points + steps):
        expected[:, t] = mean + state[:, 0, 0]
        if t < points:
            spread[:, t] = covariance[:, 0, 0]
            gain = covariance[:, :, :1] / covariance[:, :1, :1]
            state = state + gain * (values[:, t] - expected[:, t])[:, None, None]
            covariance = (
                transition @ (covariance - gain * covariance[:, :1]) @ transition.mT
                + noise
            )
        state = transition @ state

    shocks = (values - expected[:, :points]) / np.sqrt(spread)
    variance = np.vecdot(shocks, shocks) / points
    mean_spread = np.exp(np.log(spread).mean(axis=1))
    likelihood = _gaussian_log_likelihood(variance * mean_spread, points)
    fit = ArmaFit(
        mean, ar, ma, expected[:, points:], variance, likelihood, np.ones(count, bool)
    )
    return shocks * np.sqrt(mean_spread)[:, None], fit


def fit_by_likelihood(values: np.ndarray, p: int, q: int, steps: int) -> ArmaFit:
    """Maximise the exact Gaussian likelihood of standardised series, over stationary and invertible models.

    Levenberg-Marquardt climbs from white noise and from the regression estimate, and the higher summit is kept.
    """
    count = len(values)
    rough = fit_by_regression(values, p, q, 0)
    start = np.column_stack(
        [rough.mean, _unconstrain_params(rough.ar), _unconstrain_params(-rough.ma)]
    )
    free = np.vstack([np.zeros_like(start), start])
    twice = np.vstack([values, values])
    residuals = _run_kalman_filter(twice, free, p)[0]
    damping = np.ones(2 * count)
    climbing = np.ones(2 * count, bool)
    for _ in range(_MAX_ITERATIONS):
        rows = np.flatnonzero(climbing)
        if not len(rows):
            break
        nudged = np.vstack(
            [
                free[rows] + nudge
                for nudge in _FINITE_DIFFERENCE_STEP * np.eye(1 + p + q)
            ]
        )
        moved = _run_kalman_filter(np.tile(twice[rows], (1 + p + q, 1)), nudged, p)[
            0
        ].reshape(1 + p + q, len(rows), -1)
        slopes = np.moveaxis(moved - residuals[rows], 0, 2) / _FINITE_DIFFERENCE_STEP
        tried = (
            free[rows] - _solve_least_squares(slopes, residuals[rows], damping[rows])
        ).clip(-_MAX_UNCONSTRAINED_PARAM, _MAX_UNCONSTRAINED_PARAM)
        outcome = _run_kalman_filter(twice[rows], tried, p)[0]
        gain = 1 - np.vecdot(outcome, outcome) / np.vecdot(
            residuals[rows], residuals[rows]
        )
        better = gain > 0
        free[rows[better]], residuals[rows[better]] = tried[better], outcome[better]
        damping[rows] = np.where(
            better, np.maximum(damping[rows] / 3, 1e-6), damping[rows] * 10
        )
        climbing[rows] = ~(np.abs(gain) < _TOLERANCE)
    best = np.argmin(
        np.vecdot(residuals, residuals).reshape(2, count), axis=0
    ) * count + np.arange(count)
    return _run_kalman_filter(values, free[best], p, steps)[1]._replace(
        converged=~climbing[best]
    )


ESTIMATORS = {"regression": fit_by_regression, "likelihood": fit_by_likelihood}
