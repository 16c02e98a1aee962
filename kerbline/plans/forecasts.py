"""Jobs on each line's daily delay series: diagnostics, forecasting and forecast evaluation.

The source is archived delay series, except for :func:`forecast_from_pings`. Every job accepts a ``lines`` filter
and processes all lines by default.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbline.inputs import (
    LineIds,
    Paths,
    Source,
    load_clean,
    load_delay_series,
    load_line_features,
)
from kerbline.models import arima, baselines
from kerbline.models.baselines import FORECAST_DAYS
from kerbline.operators import correlograms, series
from kerbline.operators.correlograms import MAX_LAG
from kerbline.operators.delays import daily_delays
from kerbline.operators.series import ROLLING_POINTS, TRAIN_POINTS
from kerbline.schema import DELAY_FIELDS, DELAY_SERIES_SCHEMA, column_names
from kerbline.session import resolve_output_path
from kerbline.sources.csv_files import save_and_reload

# ARIMA orders (p, d, q) small enough to fit on a month of daily observations.
SMALL_ORDERS = ((0, 1, 0), (1, 0, 0), (1, 0, 1), (0, 1, 1), (2, 1, 1))


def _load_series(spark: SparkSession, source: Paths, lines: LineIds) -> DataFrame:
    return series.to_series(load_delay_series(spark, source, lines))


def align_series(
    spark: SparkSession,
    source: Paths,
    features: str | None = None,
    lines: LineIds = None,
) -> DataFrame:
    """Reconcile the delays in the series archive with the ``features`` archive, to show gaps and conflicts."""
    feature_series = series.to_series(
        load_line_features(spark, features or source, lines)
    )
    return series.reconcile_series(_load_series(spark, source, lines), feature_series)


def chronological_split(
    spark: SparkSession,
    source: Paths,
    train_points: int = TRAIN_POINTS,
    lines: LineIds = None,
) -> DataFrame:
    """Split every line's series chronologically into training and test days."""
    return series.chronological_split(_load_series(spark, source, lines), train_points)


def rolling_delay_stats(
    spark: SparkSession,
    source: Paths,
    points: int = ROLLING_POINTS,
    lines: LineIds = None,
) -> DataFrame:
    """Compute the rolling mean and standard deviation of every line's daily delay, to assess stationarity."""
    return series.with_rolling_stats(_load_series(spark, source, lines), points)


def delay_anomalies(
    spark: SparkSession,
    source: Paths,
    points: int = ROLLING_POINTS,
    threshold: float = 3.0,
    lines: LineIds = None,
) -> DataFrame:
    """Find the days on which a line's mean delay is an outlier relative to its rolling statistics."""
    return series.detect_anomalies(
        _load_series(spark, source, lines), points, threshold
    )


def delay_stationarity(
    spark: SparkSession, source: Paths, lines: LineIds = None
) -> DataFrame:
    """Test each line's daily delay for stationarity, before and after differencing, to choose ARIMA's d."""
    return series.dickey_fuller(_load_series(spark, source, lines))


def delay_decomposition(
    spark: SparkSession, source: Paths, lines: LineIds = None
) -> DataFrame:
    """Decompose every line's daily delay into trend, weekly seasonality and residual, to assess forecastability."""
    return series.decompose(_load_series(spark, source, lines))


def delay_acf(
    spark: SparkSession, source: Paths, max_lag: int = MAX_LAG, lines: LineIds = None
) -> DataFrame:
    """Compute the autocorrelation of every line's daily delay by lag, with its 95% confidence band."""
    return correlograms.acf(_load_series(spark, source, lines), max_lag)


def delay_pacf(
    spark: SparkSession, source: Paths, max_lag: int = MAX_LAG, lines: LineIds = None
) -> DataFrame:
    """Compute the partial autocorrelation of every line's daily delay by lag, with its 95% confidence band."""
    return correlograms.pacf(_load_series(spark, source, lines), max_lag)


def suggest_arima_order(
    spark: SparkSession, source: Paths, lines: LineIds = None
) -> DataFrame:
    """Suggest the ARIMA orders p and q from each line's correlograms, for each degree of differencing."""
    return correlograms.suggest_orders(_load_series(spark, source, lines))


def naive_forecast(
    spark: SparkSession, source: Paths, lines: LineIds = None
) -> DataFrame:
    """Forecast each day's delay as the previous day's value, as a baseline for other models."""
    return baselines.with_forecast_errors(
        baselines.compute_naive_forecasts(_load_series(spark, source, lines))
    )


def forecast_error(
    spark: SparkSession, source: Paths, lines: LineIds = None
) -> DataFrame:
    """Compute the MSE and RMSE of every line's naive forecast."""
    return baselines.compute_forecast_errors(
        baselines.compute_naive_forecasts(_load_series(spark, source, lines))
    )


def arima_fit(
    spark: SparkSession,
    source: Paths,
    train_points: int = TRAIN_POINTS,
    lines: LineIds = None,
) -> DataFrame:
    """Fit ARIMA(0,1,0), a random walk with drift, to every line's training days, and report its AIC."""
    return baselines.fit_random_walks(_load_series(spark, source, lines), train_points)


def arima_forecast(
    spark: SparkSession,
    source: Paths,
    train_points: int = TRAIN_POINTS,
    lines: LineIds = None,
) -> DataFrame:
    """Forecast every line's held-out days with ARIMA(0,1,0), and score the forecast."""
    return baselines.score_random_walks(
        _load_series(spark, source, lines), train_points
    )


def forecast_comparison(
    spark: SparkSession,
    source: Paths,
    train_points: int = TRAIN_POINTS,
    lines: LineIds = None,
) -> DataFrame:
    """Compare the naive forecast with ARIMA(0,1,0) for every line, on the same held-out days."""
    return baselines.compare_forecasts(_load_series(spark, source, lines), train_points)


def walk_forward_backtest(
    spark: SparkSession,
    source: Paths,
    train_points: int = TRAIN_POINTS,
    lines: LineIds = None,
) -> DataFrame:
    """Backtest ARIMA(0,d,0) for d from 0 to 2 on every line, refitting before each held-out day."""
    return baselines.walk_forward(_load_series(spark, source, lines), train_points)


def arima_grid_search(
    spark: SparkSession,
    source: Paths,
    train_points: int = TRAIN_POINTS,
    method: str = "regression",
    lines: LineIds = None,
) -> DataFrame:
    """Grid search 75 ARIMA orders per line, by ``regression`` or ``likelihood``, and flag the lowest holdout error."""
    return arima.search_orders(
        _load_series(spark, source, lines), train_points=train_points, method=method
    )


def arima_likelihood_fit(
    spark: SparkSession,
    source: Paths,
    orders: Sequence[arima.Order] = SMALL_ORDERS,
    days: int = FORECAST_DAYS,
    lines: LineIds = None,
) -> DataFrame:
    """Fit the given ARIMA orders to every line by maximum likelihood, and return coefficients, AIC and forecasts."""
    return arima.fit_by_likelihood(_load_series(spark, source, lines), orders, days)


def best_arima_forecast(
    spark: SparkSession,
    source: Paths,
    train_points: int = TRAIN_POINTS,
    days: int = FORECAST_DAYS,
    method: str = "regression",
    lines: LineIds = None,
) -> DataFrame:
    """Forecast each line's next ``days`` days using the ARIMA order with the lowest holdout error.

    Lines with at most ``train_points`` days have no holdout set and produce no rows.
    """
    return arima.forecast_at_best_orders(
        _load_series(spark, source, lines), train_points, days, method
    )


def forecast_from_pings(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    days: int = FORECAST_DAYS,
    lines: LineIds = None,
) -> DataFrame:
    """Forecast each line's delay from raw pings. Writes the CSV directories ``delay_series`` and ``forecasts``."""
    output_dir = resolve_output_path(spark, output, "forecasts")
    daily = (
        daily_delays(load_clean(spark, source, lines, DELAY_FIELDS))
        .select(*column_names(DELAY_SERIES_SCHEMA))
        .dropna()
    )
    saved_series = series.to_series(
        save_and_reload(daily, f"{output_dir}/delay_series")
    )
    return save_and_reload(
        baselines.forecast_random_walks(saved_series, days), f"{output_dir}/forecasts"
    )
