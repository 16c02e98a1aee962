"""Per-line ARIMA models of any order, with one row per (line, order) pair.

Spark differences and standardises the series, pairs them with the orders, and scores and ranks the forecasts. Only
estimation and forecasting run in Python, on Arrow batches. The input is daily delay series.
"""

from collections.abc import Sequence
from itertools import product

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.stats import array_sum, finite_or_null, is_non_constant
from kerbline.models import arma
from kerbline.models.baselines import FORECAST_DAYS
from kerbline.operators.series import TRAIN_POINTS, with_line_position, with_differences
from kerbline.session import checkpoint, get_parallelism

# Pickle the estimators by value, so executors need NumPy and pandas but not this package.
cloudpickle.register_pickle_by_value(arma)

Order = tuple[int, int, int]
# The 75 orders (p, d, q) with p and q up to 4 and d up to 2.
SEARCH_GRID: tuple[Order, ...] = tuple(product(range(5), range(3), range(5)))

_MODEL_KEY = ("line_id", "p", "d", "q")
_FIT_SCHEMA = (
    "mean double, ar array<double>, ma array<double>, forecast array<double>, "
    "variance double, log_likelihood double, converged boolean"
)


def _collect_in_date_order(value: Column) -> Column:
    """Collect a line's non-null values into an array sorted by date. It has at most one element per day."""
    dated_value = F.when(
        value.isNotNull(), F.struct("service_date", value.alias("value"))
    )
    return F.sort_array(F.collect_list(dated_value))["value"]


def _build_training_sets(
    series: DataFrame, orders: Sequence[Order], train_points: int | None
) -> DataFrame:
    """Return the standardised d-th training differences per line and ``d``, with the values needed to invert them."""
    max_d = max(d for _, d, _ in orders)
    differences = F.array(*(f"difference_{degree}" for degree in range(max_d + 1)))
    is_training = (
        F.lit(True) if train_points is None else F.col("position") <= train_points
    )
    difference = F.when(is_training, F.col("difference"))
    train_df = (
        with_line_position(with_differences(series, max_d))
        .select("*", F.posexplode(differences).alias("d", "difference"))
        .groupBy("line_id", "d")
        .agg(
            F.count_if(is_training).cast("int").alias("points"),
            F.max("service_date").alias("last_date"),
            _collect_in_date_order(difference).alias("values"),
            F.avg(difference).alias("centre"),
            F.when(is_non_constant(difference), F.stddev_pop(difference))
            .otherwise(0.0)
            .alias("scale"),
            F.max_by(differences, F.when(is_training, F.col("position"))).alias(
                "last_differences"
            ),
            _collect_in_date_order(F.when(~is_training, F.col("avg_delay"))).alias(
                "actual"
            ),
        )
    )
    scale = F.col("scale")
    standardised = F.transform(
        "values", lambda value: F.try_divide(value - F.col("centre"), scale)
    )
    return train_df.withColumn("scale", finite_or_null(scale)).withColumn(
        "values", standardised
    )


def _estimate(method: str) -> Column:
    """Return a column with each training set's fit and its delay forecast ``steps`` ahead, or nulls if it fails."""
    if method not in arma.ESTIMATORS:
        raise ValueError(f"method must be one of {sorted(arma.ESTIMATORS)}")
    estimator = arma.ESTIMATORS[method]

    def fit_batch(batch: pd.DataFrame, p: int, d: int, q: int) -> list[pd.DataFrame]:
        """Fit equal-length series together, forecasting to the longest horizon in the batch."""
        values = np.nan_to_num(np.stack(batch["values"]))
        steps = batch["steps"].max()
        try:
            fit = (estimator if p + q else arma.fit_by_regression)(values, p, q, steps)
        except np.linalg.LinAlgError:
            # Split the batch recursively to isolate the failing series, which is left unfitted.
            return (
                fit_batch(batch[::2], p, d, q) + fit_batch(batch[1::2], p, d, q)
                if len(batch) > 1
                else []
            )
        forecast = (
            batch[["centre"]].to_numpy()
            + batch[["scale"]].fillna(0).to_numpy() * fit.forecast
        )
        for last_difference in np.stack(batch["last_differences"]).T[:d][::-1]:
            forecast = last_difference[:, None] + forecast.cumsum(axis=1)
        results = fit._replace(forecast=forecast)._asdict()
        return [
            pd.DataFrame(
                {name: list(result) for name, result in results.items()}, batch.index
            )
        ]

    @F.pandas_udf(_FIT_SCHEMA)
    def estimate(pdf: pd.DataFrame) -> pd.DataFrame:
        n_points = pdf["values"].map(len)
        n_terms = pdf["p"] + pdf["q"]
        # Without AR and MA terms the model is the mean of the differences, so even a constant series can be fitted.
        can_fit = (n_points > 0) & (n_terms == 0) | (n_points > n_terms + 1) & (
            pdf["scale"] > 0
        )
        groups = pdf[can_fit].groupby(["p", "d", "q", n_points, pdf["steps"] // 31])
        with np.errstate(all="ignore"):
            fits = [fit for key, group in groups for fit in fit_batch(group, *key[:3])]
        results = (
            pd.concat(fits) if fits else pd.DataFrame(columns=arma.ArmaFit._fields)
        ).reindex(pdf.index)
        return results.astype(object).where(results.notna(), None)

    return estimate(
        F.struct(
            "values", "centre", "scale", "last_differences", "p", "d", "q", "steps"
        )
    )


def _repartition_for_fitting(train_df: DataFrame) -> DataFrame:
    """Repartition the training sets across all cores, since a fit costs far more than its row size suggests."""
    return train_df.repartition(
        get_parallelism(train_df.sparkSession), F.xxhash64("line_id", "d")
    )


def _expand_orders(df: DataFrame, orders: Sequence[Order]) -> DataFrame:
    """Explode each training set into one row per order with the same ``d``, adding that order's ``p`` and ``q``."""
    grid = ", ".join(f"struct({p}, {d}, {q})" for p, d, q in orders)
    return (
        _repartition_for_fitting(df)
        .selectExpr("*", f"inline(array({grid})) AS (p, degree, q)")
        .where("degree = d")
    )


def _fit(train_df: DataFrame, method: str) -> DataFrame:
    """Fit each training set at its ``p`` and ``q``, and rescale the results to seconds of delay."""
    fits = train_df.sortWithinPartitions("p", "q", "d").withColumn(
        "fit", _estimate(method)
    )
    fit, scale = F.col("fit"), F.col("scale")
    constant = (F.col("centre") + F.coalesce(scale * fit["mean"], F.lit(0.0))) * (
        1 - array_sum(fit["ar"])
    )
    result_cols = {
        "coefficients": F.concat(F.array(constant), fit["ar"], fit["ma"]),
        "forecast": F.slice(fit["forecast"], 1, F.col("steps")),
        "variance": fit["variance"] * scale * scale,
        "log_likelihood": fit["log_likelihood"] - F.size("values") * F.log(scale),
        "converged": fit["converged"],
    }
    is_finite = F.forall(
        F.concat("coefficients", "forecast"),
        lambda value: finite_or_null(value).isNotNull(),
    )
    return (
        fits.withColumns(result_cols)
        .withColumn("fitted", F.coalesce(is_finite, F.lit(False)))
        .withColumns(
            {name: F.when(F.col("fitted"), F.col(name)) for name in result_cols}
        )
    )


def _validate_orders(orders: Sequence[Order]) -> list[Order]:
    unique_orders = sorted({(int(p), int(d), int(q)) for p, d, q in orders})
    if not unique_orders or min(map(min, unique_orders)) < 0:
        raise ValueError("give at least one order (p, d, q), without negative numbers")
    return unique_orders


def search_orders(
    series: DataFrame,
    orders: Sequence[Order] = SEARCH_GRID,
    train_points: int = TRAIN_POINTS,
    method: str = "regression",
) -> DataFrame:
    """Fit every order to each line's training points, score it on the holdout, and flag the best order per line.

    ``coefficients`` holds the constant, then the AR and MA terms. ``rmse`` scores the whole forecast, and
    ``rmse_repeated`` its first value repeated for all test points. A failed fit, such as AR or MA terms on a constant
    series, has ``fitted`` false and null results. ``method`` is ``regression`` or the much slower ``likelihood``, which
    is iterative and so adds ``converged``: false if the optimiser was still improving when it stopped.
    """

    def compute_rmse(forecast: Column) -> Column:
        return F.sqrt(
            array_sum(F.zip_with("actual", forecast, lambda a, b: (a - b) * (a - b)))
            / F.col("steps")
        )

    orders = _validate_orders(orders)
    train_df = _build_training_sets(series, orders, train_points).withColumn(
        "steps", F.size("actual")
    )
    scored = _fit(
        _expand_orders(train_df.where(F.col("steps") > 0), orders), method
    ).select(
        *_MODEL_KEY,
        F.col("steps").alias("test_points"),
        "fitted",
        "converged",
        "coefficients",
        "forecast",
        compute_rmse(F.col("forecast")).alias("rmse"),
        compute_rmse(F.array_repeat(F.get("forecast", 0), "steps")).alias(
            "rmse_repeated"
        ),
    )
    rmse_window = Window.partitionBy("line_id").orderBy(
        F.asc_nulls_last("rmse"), "p", "d", "q"
    )
    ranked = scored.withColumn(
        "is_best", F.col("fitted") & (F.row_number().over(rmse_window) == 1)
    )
    return ranked if method == "likelihood" else ranked.drop("converged")


def fit_by_likelihood(
    series: DataFrame, orders: Sequence[Order], days: int = FORECAST_DAYS
) -> DataFrame:
    """Fit every order to each line's whole series by exact maximum likelihood, and forecast its next points.

    ``coefficients`` holds the constant, then the AR and MA terms. ``converged`` is false if the optimiser was still
    improving when it stopped. AIC values are comparable between orders with the same ``d``.
    """
    orders = _validate_orders(orders)
    train_df = _build_training_sets(series, orders, train_points=None).withColumn(
        "steps", F.lit(days)
    )
    aic = F.expr("2 * (p + q + 2) - 2 * log_likelihood AS aic")
    return _fit(_expand_orders(train_df, orders), "likelihood").select(
        *_MODEL_KEY,
        "points",
        "fitted",
        "converged",
        "coefficients",
        "variance",
        "log_likelihood",
        aic,
        "forecast",
    )


def forecast_at_best_orders(
    series: DataFrame,
    train_points: int = TRAIN_POINTS,
    days: int = FORECAST_DAYS,
    method: str = "regression",
) -> DataFrame:
    """Refit each line's best order from the grid search on its whole series, and forecast the following days.

    ``holdout_rmse`` was used to select the order, so it is optimistically biased. A line needs more than
    ``train_points`` points to be included. If its refit fails, it gets one row with ``fitted`` false and no forecast.
    ``converged`` is true only if both the selected fit and the refit converged.
    """
    series = checkpoint(series)
    scored = search_orders(series, SEARCH_GRID, train_points, method)
    best_converged = (
        F.col("converged") if "converged" in scored.columns else F.lit(True)
    )
    best = scored.where("is_best").select(
        *_MODEL_KEY, F.col("rmse").alias("holdout_rmse"), best_converged.alias("won")
    )
    train_df = _build_training_sets(series, SEARCH_GRID, train_points=None).withColumn(
        "steps", F.lit(days)
    )
    step = F.col("index") + 1
    return (
        _fit(_repartition_for_fitting(train_df.join(best, ["line_id", "d"])), method)
        .select("*", F.posexplode_outer("forecast").alias("index", "delay"))
        .select(
            *_MODEL_KEY,
            "holdout_rmse",
            "fitted",
            (F.col("converged") & F.col("won")).alias("converged"),
            step.alias("step"),
            F.date_add("last_date", step).alias("forecast_date"),
            F.col("delay").alias("forecast"),
        )
    )
