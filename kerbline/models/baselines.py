"""Closed-form baseline forecasts for daily delay series: naive, and ARIMA(0,d,0) with a constant."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.stats import rmse, squared_error, is_non_constant
from kerbline.operators.series import (
    TRAIN_POINTS,
    line_date_window,
    lag_in_line,
    with_line_position,
    with_differences,
)
from kerbline.schema import LINE_DAY_KEYS

# The forecast horizon matches the holdout length for a full month of data.
FORECAST_DAYS = 9


def _line_mse() -> Column:
    return F.avg(squared_error("actual", "forecast")).over(
        Window.partitionBy("line_id")
    )


def compute_naive_forecasts(series: DataFrame) -> DataFrame:
    """Pair each ``actual`` value with the previous one as its ``forecast``, dropping each line's first point."""
    return series.select(
        *LINE_DAY_KEYS,
        F.col("avg_delay").alias("actual"),
        lag_in_line().alias("forecast"),
    ).dropna()


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return the number of actual/forecast ``pairs``, the ``mse`` and the ``rmse`` for each line."""
    error = squared_error("actual", "forecast")
    metrics = forecasts.groupBy("line_id").agg(
        F.count(error).alias("pairs"), F.avg(error).alias("mse")
    )
    return metrics.withColumn("rmse", F.sqrt("mse"))


def with_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Add the per-line metrics of :func:`compute_forecast_errors` to every row."""
    pair_count = F.count("*").over(Window.partitionBy("line_id"))
    return forecasts.withColumns({"pairs": pair_count, "mse": _line_mse()}).withColumn(
        "rmse", F.sqrt("mse")
    )


def fit_random_walks(series: DataFrame, train_points: int = TRAIN_POINTS) -> DataFrame:
    """Return the ARIMA(0,1,0) drift, variance and AIC on each line's first ``train_points``, skipping shorter lines."""
    num_steps = train_points - 1
    variance = F.col("variance")
    # The model has two parameters, drift and variance, and each adds 2 to the AIC.
    aic = num_steps * (F.log(2 * math.pi * variance) + 1) + 4
    return (
        with_line_position(with_differences(series, 1))
        .filter(F.col("position") <= train_points)
        .groupBy("line_id")
        .agg(
            F.count("difference_1").alias("steps"),
            F.max("service_date").alias("train_end"),
            F.avg("difference_1").alias("drift"),
            F.when(is_non_constant("difference_1"), F.var_pop("difference_1"))
            .otherwise(0.0)
            .alias("variance"),
        )
        .filter(F.col("steps") == num_steps)
        .select(
            "line_id",
            "train_end",
            "drift",
            "variance",
            F.when(variance > 0, aic).alias("aic"),
        )
    )


def _drift_forecast(first: Column, last: Column, num_points: Column | int) -> Column:
    """Forecast a random walk ``step`` points ahead, estimating the drift from its first and last values."""
    return last + F.col("step") * ((last - first) / (num_points - 1))


def _forecast_holdout(series: DataFrame, train_points: int) -> DataFrame:
    """Return the test points with their ``naive`` forecast and the fitted random walk's ``forecast``."""
    first, last = (
        F.nth_value("avg_delay", position).over(line_date_window())
        for position in (1, train_points)
    )
    return (
        with_line_position(series)
        .withColumn("step", F.col("position") - train_points)
        .withColumns(
            {
                "naive": lag_in_line(),
                "forecast": _drift_forecast(first, last, train_points),
            }
        )
        .filter(F.col("step") > 0)
        .select(
            "line_id",
            "step",
            "service_date",
            F.col("avg_delay").alias("actual"),
            "forecast",
            "naive",
        )
    )


def score_random_walks(
    series: DataFrame, train_points: int = TRAIN_POINTS
) -> DataFrame:
    """Forecast each line's test points from its training points and add the line's ``rmse`` to every row."""
    return (
        _forecast_holdout(series, train_points)
        .drop("naive")
        .withColumn("rmse", F.sqrt(_line_mse()))
    )


def compare_forecasts(
    series: DataFrame, train_points: int = TRAIN_POINTS, margin: float = 1e-6
) -> DataFrame:
    """Compare naive and ARIMA RMSE on the same test points. ARIMA wins only if better by more than ``margin``."""
    winner = F.when(
        F.col("naive_rmse") - F.col("arima_rmse") > margin, "arima"
    ).otherwise("naive")
    return (
        _forecast_holdout(series, train_points)
        .groupBy("line_id")
        .agg(
            F.count("*").cast("int").alias("test_points"),
            rmse("actual", "naive").alias("naive_rmse"),
            rmse("actual", "forecast").alias("arima_rmse"),
        )
        .withColumn("winner", winner)
    )


def walk_forward(
    series: DataFrame, train_points: int = TRAIN_POINTS, max_degree: int = 2
) -> DataFrame:
    """Return the one-step-ahead RMSE of ARIMA(0,d,0) per line and ``d``, refitting before every test point.

    The forecast error equals the point's d-th difference minus the mean of all earlier d-th differences, so refitting
    reduces to an expanding-window mean.
    """
    expanding_window = line_date_window().rowsBetween(Window.unboundedPreceding, -1)
    differences = (F.col(f"difference_{degree}") for degree in range(max_degree + 1))
    errors = F.array(
        *(
            difference - F.avg(difference).over(expanding_window)
            for difference in differences
        )
    )
    return (
        with_line_position(with_differences(series, max_degree))
        .withColumn("errors", errors)
        .filter(F.col("position") > train_points)
        .select("line_id", F.posexplode("errors").alias("d", "error"))
        .groupBy("line_id", "d")
        .agg(
            F.count("*").cast("int").alias("test_points"),
            rmse("error", F.lit(0.0)).alias("rmse"),
        )
    )


def forecast_random_walks(series: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """Fit ARIMA(0,1,0) on each full series with at least two points and forecast the next ``days`` days."""
    endpoints = series.groupBy("line_id").agg(
        F.count("*").cast("int").alias("points"),
        F.max("service_date").alias("last_date"),
        F.min_by("avg_delay", "service_date").alias("first"),
        F.max_by("avg_delay", "service_date").alias("last"),
    )
    return (
        endpoints.filter(F.col("points") >= 2)
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(days), F.lit(1))))
        .select(
            "line_id",
            "step",
            F.date_add("last_date", "step").alias("forecast_date"),
            "points",
            _drift_forecast(F.col("first"), F.col("last"), F.col("points")).alias(
                "forecast"
            ),
        )
    )
