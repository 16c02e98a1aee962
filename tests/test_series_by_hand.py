"""Test the time series, forecast and regression jobs on short or regular series with known results."""

import math
from functools import partial

import numpy as np

from kerbline.plans import forecasts, regressions
from tests.by_hand import make_series_rows, assert_rows
from tests.comparison import assert_same_rows
from tests.samples import format_first_seen


def test_align_series_uses_tolerance_of_one_millionth(run):
    features = [
        (1, 0, 0, delay, format_first_seen(day))
        for day, delay in enumerate([None, 0.000001, 0.000002, 4.0])
    ]
    result_df = run(
        forecasts.align_series,
        series=make_series_rows({1: [1.0, 0.0, 0.0]}),
        features=features,
    )
    expected = [(1, "series_only"), (2, "agree"), (3, "differ"), (4, "features_only")]
    assert_rows(result_df.select("service_date", "status"), expected)


def test_rolling_stats_use_seven_row_window_with_zero_std_for_constant_values(run):
    result_df = run(
        forecasts.rolling_delay_stats,
        series=make_series_rows({1: [0.1] * 6 + [None, 0.1, 7.1]}),
    )
    warmup_rows = [(1, day, 0.1, None, None) for day in range(1, 7)]
    assert_rows(
        result_df, [*warmup_rows, (1, 8, 0.1, 0.1, 0.0), (1, 9, 7.1, 1.1, math.sqrt(7))]
    )
    assert result_df.where("rolling_std = 0").count() == 1


def test_anomalies_require_z_score_beyond_three_and_nonzero_variance(run):
    baseline = [-1.0, 1.0, -1.0, 1.0, -1.0, 1.0, 0.0]
    delays_by_line = {
        1: [*baseline, 3.5],
        2: [*baseline, 2.99],
        3: [*baseline, -4.0],
        4: [5.0] * 7 + [99.0],
        5: [*baseline[:6], 99.0],
    }
    assert_rows(
        run(forecasts.delay_anomalies, series=make_series_rows(delays_by_line)),
        [(1, 8, 3.5, 0, 1, 3.5), (3, 8, -4, 0, 1, -4)],
    )


def test_autocorrelation_of_four_increasing_points(run):
    result_df = run(
        forecasts.delay_acf,
        series=make_series_rows({1: [1.0, 2.0, 3.0, 4.0], 2: [5.0, 5.0]}),
    )
    confidence_bands = [
        0,
        0.98,
        1.96 * math.sqrt(1.125 / 4),
        1.96 * math.sqrt(1.305 / 4),
    ]
    assert_rows(
        result_df,
        [
            (1, lag, r, confidence_bands[lag], lag == 0)
            for lag, r in enumerate([1, 0.25, -0.3, -0.45])
        ],
    )


def test_suggested_arima_order_for_ten_alternating_points(run):
    # r = -0.9, 0.8, ...: only lag 1 is outside either confidence band, and the differenced series (nine points) is too short.
    result_df = run(
        forecasts.suggest_arima_order,
        series=make_series_rows({1: [1.0, -1.0] * 5, 2: [3.0] * 12}),
    )
    assert_rows(result_df, [(1, 0, 10, 1, 1)])


def test_naive_forecast_carries_last_value_across_gap(run):
    series = make_series_rows({1: [10.0, 13.0, None, 9.0], 2: [5.0]})
    error_metrics = (2, 12.5, math.sqrt(12.5))
    assert_rows(
        run(forecasts.naive_forecast, series=series),
        [(1, 2, 13, 10, *error_metrics), (1, 4, 9, 13, *error_metrics)],
    )
    assert_rows(run(forecasts.forecast_error, series=series), [(1, *error_metrics)])


def test_comparison_picks_arima_on_linear_trend_and_naive_on_tie(run):
    linear_trend = [2.0 * day for day in range(24)]
    delays_by_line = {
        1: linear_trend,
        2: [*linear_trend[:22], 42.0, 42.0],
        3: [7.0] * 23,
        4: linear_trend[:22],
    }
    expected = [
        (1, 2, 2, 0, "arima"),
        (2, 2, 0, math.sqrt(10), "naive"),
        (3, 1, 0, 0, "naive"),
    ]
    assert_rows(
        run(forecasts.forecast_comparison, series=make_series_rows(delays_by_line)),
        expected,
    )


def test_backtest_on_quadratic_series(run):
    # The first 22 squares have mean 150.5 and the first 23 have mean 165. Their first differences have means 21 and 22.
    result_df = run(
        forecasts.walk_forward_backtest,
        series=make_series_rows({1: [float(day * day) for day in range(24)]}),
    )
    errors = [(484 - 150.5, 529 - 165), (484 - 462, 529 - 506), (0, 0)]
    assert_rows(
        result_df,
        [(1, d, 2, math.hypot(*pair) / math.sqrt(2)) for d, pair in enumerate(errors)],
    )


def test_decomposition_recovers_linear_trend_and_weekly_seasonality(run):
    seasonal = [6, -1, -1, -1, -1, -1, -1]
    delays = [2.0 * day + seasonal[day % 7] for day in range(13)]
    result_df = run(
        forecasts.delay_decomposition,
        series=make_series_rows({1: delays, 2: [*delays[:7], None, 5.0]}),
    )
    expected = [
        (
            day + 1,
            2 * day if 3 <= day <= 9 else None,
            seasonal[day % 7],
            0 if 3 <= day <= 9 else None,
        )
        for day in range(13)
    ]
    assert_rows(result_df.where("line_id = 1").drop("line_id", "avg_delay"), expected)
    assert_rows(
        result_df.where("line_id = 2").dropna(how="all", subset=["trend", "seasonal"]),
        [(2, 4, 5, 6, None, None)],
    )


def test_linear_fit_requires_four_examples_and_full_rank_features(run):
    full_rank_rows = [(0, 0, 1.0), (1, 0, 3.0), (0, 1, 4.0), (1, 1, 8.0)]
    rows_by_line = {
        1: full_rank_rows,
        2: full_rank_rows[:3],
        3: [(5, z, 1.0 * z) for z in range(4)],
        4: [(z, 2 * z, 1.0) for z in range(4)],
    }
    features = [
        (line, *row, format_first_seen(day))
        for line, rows in rows_by_line.items()
        for day, row in enumerate(rows)
    ]
    unfitted_rows = [
        (line, len(rows_by_line[line]), None, None, None, None) for line in (2, 3, 4)
    ]
    assert_rows(
        run(regressions.linear_regression_fit, features=features),
        [(1, 4, 0.5, 3, 4, 0.5), *unfitted_rows],
    )


def test_holdout_reports_baseline_for_line_without_model(run):
    features = [
        (line, 0, day, 5.0, format_first_seen(day))
        for line, n in ((1, 10), (2, 9), (3, 10))
        for day in range(n)
    ]
    result_df = run(
        partial(regressions.line_regression_holdout, lines=[1, 2]), features=features
    )
    expected = [(1, is_test, None, None, 0) for is_test in [True] * 3 + [False] * 7]
    assert_rows(
        result_df.select(
            "line_id", "is_test", "prediction", "test_rmse", "baseline_rmse"
        ),
        expected,
    )


def test_line_holdout_matches_least_squares_and_uses_same_split_as_forests(
    spark, network_tables
):
    result_df = regressions.line_regression_holdout(spark, network_tables)
    split_columns = ("line_id", "service_date", "is_test")
    forest_df = regressions.line_random_forests(spark, network_tables, trees=1)
    assert_same_rows(result_df.select(*split_columns), forest_df.select(*split_columns))
    line_groups = result_df.dropna().toPandas().groupby("line_id")
    assert len(line_groups) > 30
    for _, line_pdf in line_groups:
        design = np.c_[np.ones(len(line_pdf)), line_pdf.congestions, line_pdf.stops]
        labels = line_pdf.avg_delay
        is_test = line_pdf.is_test
        predicted = design @ np.linalg.lstsq(design[~is_test], labels[~is_test])[0]
        np.testing.assert_allclose(line_pdf.prediction, predicted, atol=1e-6)
        for rmse, estimate in (
            (line_pdf.test_rmse, predicted),
            (line_pdf.baseline_rmse, labels[~is_test].mean()),
        ):
            np.testing.assert_allclose(
                rmse, np.sqrt(((labels - estimate)[is_test] ** 2).mean()), atol=1e-6
            )
