"""Tests for the ARIMA estimators against simulated series, a dense Gaussian reference and closed-form solutions."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbline.models import arima, arma, baselines
from kerbline.operators import correlograms
from kerbline.operators.series import dickey_fuller
from kerbline.plans import forecasts
from tests.samples import make_series_df


def simulate_arma(ar, ma, n_points: int, seed: int = 0, shocks=None) -> np.ndarray:
    shocks = (
        np.random.default_rng(seed).normal(size=n_points + 200)
        if shocks is None
        else shocks
    )
    values = np.convolve(shocks, [1, *ma])[: len(shocks)]
    for t in range(len(values)):
        values[t] += sum(
            coef * values[t - lag] for lag, coef in enumerate(ar, start=1) if lag <= t
        )
    return values[-n_points:]


def reference_loglik_and_forecast(
    values, mean, ar, ma, steps: int = 0
) -> tuple[float, np.ndarray]:
    """Compute the log-likelihood (at the MLE shock variance) and forecast from the series' full covariance matrix."""
    impulse_response = simulate_arma(ar, ma, 20_000, shocks=np.eye(1, 20_000)[0])
    n = len(values)
    lags = np.arange(len(values) + steps)
    autocovariance = np.array(
        [
            impulse_response[lag:] @ impulse_response[: len(impulse_response) - lag]
            for lag in lags
        ]
    )
    covariance = autocovariance[np.abs(lags[:, None] - lags)]
    weights = np.linalg.solve(covariance[:n, :n], values - mean)
    variance = (values - mean) @ weights / n
    loglik = (
        -n / 2 * (np.log(2 * np.pi * variance) + 1)
        - np.linalg.slogdet(covariance[:n, :n])[1] / 2
    )
    return loglik, mean + covariance[n:, :n] @ weights


@pytest.mark.parametrize("method", arma.ESTIMATORS)
@pytest.mark.parametrize(
    ("ar", "ma"), [([0.6, -0.3], []), ([], [0.5]), ([0.7], [0.4]), ([-0.5], [0.1, 0.3])]
)
def test_recovers_known_coefficients(method, ar, ma):
    values = np.stack([simulate_arma(ar, ma, 1_000, seed) for seed in range(8)])
    fit = arma.ESTIMATORS[method](values, len(ar), len(ma), 1)
    assert [*fit.ar.mean(axis=0), *fit.ma.mean(axis=0)] == pytest.approx(
        [*ar, *ma], abs=0.05
    )
    assert fit.variance.mean() == pytest.approx(1, abs=0.05)
    assert fit.converged.all()


@pytest.mark.parametrize("method", arma.ESTIMATORS)
def test_fit_is_independent_of_other_series_in_batch(method):
    values = np.stack([simulate_arma([0.5], [0.3], 25, seed) for seed in range(6)])
    batch_fit, single_fit = (
        arma.ESTIMATORS[method](batch, 2, 1, 4) for batch in (values, values[3:4])
    )
    assert batch_fit.forecast[3] == pytest.approx(single_fit.forecast[0], abs=1e-6)


def test_mle_fits_maximise_exact_likelihood(spark):
    delays = 50 + np.cumsum(3 + 20 * simulate_arma([0.6], [0.3], 60))
    orders = [(1, 1, 1), (2, 1, 0), (0, 1, 2)]
    for fit in arima.fit_by_likelihood(
        make_series_df(spark, {1: delays}), orders, days=5
    ).collect():
        constant, ar, ma = np.split(fit.coefficients, [1, 1 + fit.p])
        estimate = np.concatenate([constant / (1 - ar.sum()), ar, ma])
        loglik, forecast_diffs = reference_loglik_and_forecast(
            np.diff(delays), estimate[0], ar, ma, steps=5
        )
        assert fit.converged
        assert fit.log_likelihood == pytest.approx(loglik)
        assert fit.aic == pytest.approx(2 * (len(estimate) + 1) - 2 * loglik)
        assert fit.forecast == pytest.approx(delays[-1] + np.cumsum(forecast_diffs))
        for delta in np.vstack([np.eye(len(estimate)), -np.eye(len(estimate))]) * 0.02:
            assert (
                reference_loglik_and_forecast(
                    np.diff(delays), *np.split(estimate + delta, [1, 1 + fit.p])
                )[0]
                < loglik
            )


def test_random_walk_likelihood_matches_closed_form(spark):
    series = make_series_df(spark, {1: 40 * simulate_arma([], [], 22)})
    mle_fit = arima.fit_by_likelihood(series, [(0, 1, 0)]).first()
    closed_form = baselines.fit_random_walks(series).first()
    assert mle_fit.coefficients == pytest.approx([closed_form.drift])
    assert (mle_fit.variance, mle_fit.aic) == pytest.approx(
        (closed_form.variance, closed_form.aic)
    )


def test_reports_series_that_cannot_be_fitted(spark):
    lines = {
        1: [5.0],
        2: [0.1] * 30,
        3: [1.0, 4.0, 2.0],
        4: [1e200, -1e200] * 15,
        5: [1.0, -1.0] * 15,
    }
    fits = arima.fit_by_likelihood(
        make_series_df(spark, lines), [(0, 1, 0), (2, 0, 1)]
    ).collect()
    assert len(fits) == 10
    assert {(fit.line_id, fit.p) for fit in fits if fit.fitted} == {
        (2, 0),
        (3, 0),
        (4, 0),
        (5, 0),
        (5, 2),
    }
    assert all(
        (fit.forecast is None) == (fit.coefficients is None) == (not fit.fitted)
        for fit in fits
    )


def test_linalg_error_is_isolated_to_failing_series(spark, monkeypatch):
    def failing_estimator(values, p, q, steps):
        if (values[:, 0] > 4).any():
            raise np.linalg.LinAlgError
        return arma.fit_by_regression(values, p, q, steps)

    monkeypatch.setitem(arma.ESTIMATORS, "regression", failing_estimator)
    lines = {
        line_id: simulate_arma([], [], 23, seed=line_id) for line_id in range(40)
    } | {40: [99.0, *[0.0] * 22]}
    fits = arima.search_orders(make_series_df(spark, lines), [(1, 0, 0)]).collect()
    assert [fit.line_id for fit in fits if not fit.fitted] == [40] and len(fits) == 41


@pytest.mark.parametrize("method", arma.ESTIMATORS)
def test_grid_search_forecasts_are_consistent_with_fitted_models(spark, method):
    delays = 30 + 50 * simulate_arma([0.5], [], 31)
    altered_holdout_delays = [*delays[:22], *range(9)]
    lines = {1: delays, 2: altered_holdout_delays, 3: delays[:22], 4: [0.0] * 25}
    rows = (
        arima.search_orders(make_series_df(spark, lines), method=method)
        .orderBy("line_id", "p", "d", "q")
        .collect()
    )
    assert [row.line_id for row in rows] == [1] * 75 + [2] * 75 + [4] * 75
    for row, altered_row in zip(rows[:75], rows[75:150], strict=True):
        assert row.fitted and len(row.coefficients) == 1 + row.p + row.q
        assert row.forecast == pytest.approx(altered_row.forecast)
        assert row.rmse == pytest.approx(
            np.sqrt(np.mean((delays[22:] - row.forecast) ** 2))
        )
        assert row.rmse_repeated == pytest.approx(
            np.sqrt(np.mean((delays[22:] - row.forecast[0]) ** 2))
        )
        reversed_diffs = np.diff([*delays[:22], *row.forecast], row.d)[::-1]
        assert reversed_diffs[0] == pytest.approx(
            np.dot(row.coefficients[: 1 + row.p], [1, *reversed_diffs[1 : 1 + row.p]])
        )
    assert [row for row in rows[:75] if row.is_best] == [
        min(rows[:75], key=lambda row: row.rmse)
    ]
    assert [(row.d, row.is_best) for row in rows[150:] if row.fitted] == [
        (0, True),
        (1, False),
        (2, False),
    ]


def test_grid_search_matches_random_walk_baseline_and_most_fits_succeed(
    spark, network_tables
):
    search = forecasts.arima_grid_search(spark, network_tables).toPandas()
    baseline_rmse = dict(
        forecasts.arima_forecast(spark, network_tables)
        .select("line_id", "rmse")
        .collect()
    )
    assert search.query("p == 0 and d == 1 and q == 0").set_index(
        "line_id"
    ).rmse.to_dict() == pytest.approx(baseline_rmse)
    assert search.fitted.mean() > 0.9
    assert (search.groupby("line_id").is_best.sum() == 1).all()


def test_most_mle_fits_converge_on_network_data(spark, network_tables):
    fits = forecasts.arima_likelihood_fit(spark, network_tables)
    assert fits.agg(F.count_if("converged") / F.count("*")).first()[0] > 0.85


def test_refits_best_order_on_full_series(spark):
    noisy = 30 + 50 * simulate_arma([0.5], [], 31)
    series = make_series_df(
        spark, {1: [2.0 * day for day in range(31)], 2: noisy, 3: [1.0] * 5}
    )
    rows = (
        arima.forecast_at_best_orders(series, days=3)
        .orderBy("line_id", "step")
        .collect()
    )
    assert [(row.line_id, row.forecast_date.day) for row in rows] == list(
        product((1, 2), (1, 2, 3))
    )
    assert [row.forecast for row in rows[:3]] == [62, 64, 66]
    padded = make_series_df(spark, {2: [*noisy, 0, 0, 0]})
    expected = (
        arima.search_orders(padded, [rows[3][1:4]], train_points=31).first().forecast
    )
    assert [row.forecast for row in rows[3:]] == pytest.approx(expected)


def test_dickey_fuller_has_five_percent_false_positive_rate_and_detects_stationary_differences(
    spark,
):
    walks = np.random.default_rng(7).normal(size=(1_000, 31)).cumsum(axis=1)
    stationary_rates = (
        dickey_fuller(make_series_df(spark, dict(enumerate(walks))))
        .toPandas()
        .groupby("d")
        .stationary.mean()
    )
    assert stationary_rates[0] == pytest.approx(0.05, abs=0.02)
    assert stationary_rates[1] > 0.95


@pytest.mark.parametrize(
    "options", [{"orders": []}, {"orders": [(1, -1, 0)]}, {"method": "guess"}]
)
def test_rejects_invalid_options(spark, options):
    with pytest.raises(ValueError):
        arima.search_orders(make_series_df(spark, {1: [1.0]}), **options)


def test_pacf_solves_yule_walker_equations(spark):
    values = simulate_arma([0.5, -0.4], [], 31)
    centred = values - values.mean()
    acf = np.correlate(centred, centred, "full")[30:] / (centred @ centred)
    toeplitz = acf[np.abs(np.subtract.outer(range(15), range(15)))]
    expected = [
        np.linalg.solve(toeplitz[:lag, :lag], acf[1 : lag + 1])[-1]
        for lag in range(1, 16)
    ]
    actual = (
        correlograms.pacf(make_series_df(spark, {1: 1e4 + 3 * values}))
        .orderBy("lag")
        .collect()
    )
    assert [row.pacf for row in actual] == pytest.approx(expected)


def test_only_non_stationary_coefficients_are_damped():
    coefficients = np.array([[0.5], [0.995], [-0.999], [1.0], [-1.4]])
    np.testing.assert_allclose(
        arma._enforce_stationarity(coefficients),
        [[0.5], [0.995], [-0.999], [0.98], [-0.98]],
    )


def test_unconverged_fit_is_flagged_in_all_outputs(spark, monkeypatch):
    monkeypatch.setattr(arma, "_MAX_ITERATIONS", 1)
    series = make_series_df(
        spark,
        {1: 50 * np.sin(np.arange(30)) + np.random.default_rng(1).normal(size=30)},
    )
    orders = [(0, 0, 0), (2, 0, 0)]
    search = arima.search_orders(series, orders, method="likelihood").orderBy("p")
    assert search.select("converged", "is_best").collect() == [
        (True, False),
        (False, True),
    ]
    assert (
        not arima.forecast_at_best_orders(series, method="likelihood").first().converged
    )
    fits = arima.fit_by_likelihood(series, orders).orderBy("p")
    assert fits.select("fitted", "converged").collect() == [(True, True), (True, False)]


def test_reports_failed_refit_and_skips_short_series(spark):
    overflowing_delays = [*range(22), 1.7e308, 1.7e308]
    forecast_df = arima.forecast_at_best_orders(
        make_series_df(spark, {1: overflowing_delays, 2: range(22)})
    )
    assert forecast_df.select("line_id", "fitted", "step", "forecast").collect() == [
        (1, False, None, None)
    ]
