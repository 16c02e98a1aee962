"""Ordinary least squares regression of daily delay on congestion and stop counts, with an intercept.

With two features, the normal equations have a closed-form solution in the means and covariances, so both pooled and
per-line fits take a single aggregation. Each line has at most one example per day, which bounds window partition size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.stats import rmse, squared_error
from kerbline.operators.features import FEATURES, LABEL
from kerbline.operators.grouping import with_global_aggregates

# Above this squared correlation, a single line has too few examples to separate the effects of the two features.
MAX_SQUARED_CORRELATION = 0.999999
# Above this squared correlation, the features are collinear to within floating-point error.
_COLLINEARITY_THRESHOLD = 1 - 1e-13
_COEFFICIENTS = ("intercept", "congestions_coef", "stops_coef")

# In moment column names, x and z are the two features and y is the label.
_COLUMNS = dict(zip("xzy", (*FEATURES, LABEL), strict=True))
_COVARIANCE_PAIRS = ("xx", "zz", "xz", "xy", "zy")


def _moment_aggregates(condition: Column | None = None) -> dict[str, Column]:
    """Return the aggregates needed for a fit: a count, three means, five covariances and the feature ranges."""
    values = {
        var: F.col(name) if condition is None else F.when(condition, F.col(name))
        for var, name in _COLUMNS.items()
    }
    return {
        "examples": F.count(values["y"]),
        **{f"mean_{var}": F.avg(value) for var, value in values.items()},
        **{a + b: F.covar_pop(values[a], values[b]) for a, b in _COVARIANCE_PAIRS},
        **{f"min_{var}": F.min(values[var]) for var in "xz"},
        **{f"max_{var}": F.max(values[var]) for var in "xz"},
    }


def _solve_coefficients(
    moments: DataFrame, max_squared_correlation: float, min_examples: int = 3
) -> DataFrame:
    """Add the coefficients computed from the :func:`_moment_aggregates` columns.

    They are null if there are too few examples, a feature is constant, or the features are collinear.
    """
    is_determined = f"""
        examples >= {min_examples} AND min_x < max_x AND min_z < max_z
        AND xz * xz <= {max_squared_correlation}D * xx * zz
    """
    determinant = f"CASE WHEN {is_determined} THEN xx * zz - xz * xz END"
    return moments.selectExpr(
        "*",
        f"try_divide(xy * zz - zy * xz, {determinant}) AS congestions_coef",
        f"try_divide(zy * xx - xy * xz, {determinant}) AS stops_coef",
    ).selectExpr(
        "*", "mean_y - congestions_coef * mean_x - stops_coef * mean_z AS intercept"
    )


def _prediction() -> Column:
    return (
        F.col("intercept")
        + F.col("congestions_coef") * F.col("congestions")
        + F.col("stops_coef") * F.col("stops")
    )


def fit_pooled(examples: DataFrame) -> DataFrame:
    """Fit one model for all lines and return a single row of coefficients, null if the fit is underdetermined."""
    moments = examples.agg(
        *(moment.alias(name) for name, moment in _moment_aggregates().items())
    )
    return _solve_coefficients(moments, _COLLINEARITY_THRESHOLD).select(*_COEFFICIENTS)


def score_pooled(split: DataFrame) -> DataFrame:
    """Fit a pooled model on the training rows and add its ``prediction`` and ``test_rmse``."""
    model = fit_pooled(split.filter(~F.col("is_test"))).first()
    coefficients = {
        name: F.lit(value).cast("double") for name, value in model.asDict().items()
    }
    scored = split.withColumns(coefficients).select(
        *split.columns, _prediction().alias("prediction")
    )
    return with_global_aggregates(
        scored, test_rmse=rmse(LABEL, F.when(F.col("is_test"), F.col("prediction")))
    )


def fit_per_line(examples: DataFrame, min_examples: int = 4) -> DataFrame:
    """Fit one model per line and return its example count, coefficients and in-sample ``rmse``.

    The model is null if there are too few examples, a feature is constant, or the features are nearly collinear.
    """
    line_window = Window.partitionBy("line_id")
    moments = examples.withColumns(
        {
            name: moment.over(line_window)
            for name, moment in _moment_aggregates().items()
        }
    )
    return (
        _solve_coefficients(moments, MAX_SQUARED_CORRELATION, min_examples)
        .groupBy("line_id", "examples", *_COEFFICIENTS)
        .agg(rmse(LABEL, _prediction()).alias("rmse"))
    )


def score_per_line(split: DataFrame, min_examples: int = 10) -> DataFrame:
    """Fit a model on each line's training rows and add its ``prediction`` and the line's test errors.

    ``test_rmse`` measures the model and ``baseline_rmse`` the training mean. Lines with fewer than ``min_examples``
    examples are dropped. See :func:`fit_per_line` for the cases in which a model is null.
    """
    line_window = Window.partitionBy("line_id")
    is_test = F.col("is_test")

    def holdout_rmse(prediction_col: str) -> Column:
        return F.sqrt(
            F.avg(F.when(is_test, squared_error(LABEL, prediction_col))).over(
                line_window
            )
        )

    moments = {
        name: moment.over(line_window)
        for name, moment in _moment_aggregates(~is_test).items()
    }
    eligible = split.withColumns(
        {**moments, "days": F.count("*").over(line_window)}
    ).filter(F.col("days") >= min_examples)
    metrics = holdout_rmse("prediction").alias("test_rmse"), holdout_rmse(
        "mean_y"
    ).alias("baseline_rmse")
    scored = _solve_coefficients(eligible, MAX_SQUARED_CORRELATION).withColumn(
        "prediction", _prediction()
    )
    return scored.select(*split.columns, "prediction", *metrics)


def _with_leave_one_out_moments(examples: DataFrame) -> DataFrame:
    """Add leave-one-out moments to each example by pooling those of its line's preceding and following days."""

    def running_moments(order: Column) -> Column:
        window = (
            Window.partitionBy("line_id")
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.struct(
            *(
                moment.over(window).alias(name)
                for name, moment in _moment_aggregates().items()
            )
        )

    def weighted_avg(name: str) -> str:
        return f"coalesce(share * before.{name}, 0) + coalesce((1 - share) * after.{name}, 0)"

    def mean_diff(var: str) -> str:
        return f"coalesce(before.mean_{var} - after.mean_{var}, 0)"

    partials = examples.withColumns(
        {
            "before": running_moments(F.asc("service_date")),
            "after": running_moments(F.desc("service_date")),
        }
    )
    return partials.selectExpr(
        "*", "try_divide(before.examples, before.examples + after.examples) AS share"
    ).selectExpr(
        *examples.columns,
        "before.examples + after.examples AS examples",
        *(f"{weighted_avg('mean_' + var)} AS mean_{var}" for var in _COLUMNS),
        *(
            f"{weighted_avg(a + b)} + share * (1 - share) * {mean_diff(a)} * {mean_diff(b)} AS {a}{b}"
            for a, b in _COVARIANCE_PAIRS
        ),
        *(f"least(before.min_{var}, after.min_{var}) AS min_{var}" for var in "xz"),
        *(f"greatest(before.max_{var}, after.max_{var}) AS max_{var}" for var in "xz"),
    )


def cross_validate(examples: DataFrame, min_examples: int = 5) -> DataFrame:
    """Return the leave-one-out RMSE of the mean baseline and the linear model for each line.

    Each fold is fitted from two running aggregates, which avoids a self-join.
    ``linear_rmse`` is null if any fold is underdetermined.
    """
    return (
        _solve_coefficients(
            _with_leave_one_out_moments(examples), MAX_SQUARED_CORRELATION
        )
        .groupBy("line_id")
        .agg(
            F.count("*").alias("examples"),
            rmse(LABEL, "mean_y").alias("mean_rmse"),
            F.when(
                F.count("intercept") == F.count("*"), rmse(LABEL, _prediction())
            ).alias("linear_rmse"),
        )
        .filter(F.col("examples") >= min_examples)
    )
