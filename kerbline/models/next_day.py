"""A pooled model that forecasts next-day delay from the weekday and each line's history.

A single line has too few days for its own model, but lines deviate from their typical levels in similar ways. Each
line's level (a trailing median) is therefore subtracted, and the residuals are fitted across all lines by least
squares. Fitting takes one aggregation to a small matrix. Each line has at most one example per day, which bounds window
partition size.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.stats import finite_or_null, rmse
from kerbline.operators.features import LABEL
from kerbline.operators.series import TRAIN_POINTS, line_date_window, lag_in_line
from kerbline.schema import LINE_DAY_KEYS
from kerbline.session import checkpoint

# Number of preceding examples in the trailing median that defines a line's level.
LEVEL_WINDOW_POINTS = 28
# Examples with larger deviations are scaled down to this limit, so outliers cannot dominate the fit.
_MAX_DEVIATION_SECONDS = 3_600.0
_RIDGE_PENALTY = 1.0


def _append_next_day(examples: DataFrame) -> DataFrame:
    """Append a row with a null label for the day after each line's last example."""
    is_last = F.lead("service_date").over(line_date_window()).isNull()
    exploded = examples.withColumn("extra", is_last.cast("int")).withColumn(
        "ahead", F.expr("explode(sequence(0, extra))")
    )
    label_sql = f"if(ahead = 0, {LABEL}, NULL) AS {LABEL}"
    return exploded.selectExpr(
        "line_id", "service_date + ahead AS service_date", label_sql
    )


def _trailing_median(*partition_cols: Column) -> Column:
    window = (
        Window.partitionBy("line_id", *partition_cols)
        .orderBy("service_date")
        .rowsBetween(-LEVEL_WINDOW_POINTS, -1)
    )
    return F.percentile(LABEL, 0.5).over(window)


def _feature_columns() -> list[Column]:
    """Return the one-hot day of week, preceded by two deviations from the line's level.

    The deviations are those of the previous delay and of the median for the same day type (weekday or weekend).
    """
    deviations = (
        F.zeroifnull(finite_or_null(F.col(name) - F.col("level")))
        for name in ("previous_delay", "level_of_kind")
    )
    return [
        *deviations,
        *((F.weekday("service_date") == day).cast("double") for day in range(7)),
    ]


def _fit(train_df: DataFrame) -> np.ndarray | None:
    """Return the feature weights, or ``None`` if there are no examples. A small ridge penalty keeps them unique."""
    columns = [
        *_feature_columns(),
        F.zeroifnull(finite_or_null(F.col(LABEL) - F.col("level"))),
    ]
    scale = _MAX_DEVIATION_SECONDS / F.greatest(
        F.lit(_MAX_DEVIATION_SECONDS), *map(F.abs, columns)
    )
    scaled = train_df.withColumn("scale", scale).select(
        F.array(*(x * F.col("scale") for x in columns)).alias("x")
    )
    index_pairs = combinations_with_replacement(range(len(columns)), 2)
    sums = scaled.selectExpr(*(f"sum(x[{i}] * x[{j}])" for i, j in index_pairs)).first()
    if sums[0] is None:
        return None
    gram = np.zeros((len(columns), len(columns)))
    upper_indices = np.triu_indices(len(columns))
    gram[upper_indices] = gram.T[upper_indices] = tuple(sums)
    return np.linalg.solve(
        gram[:-1, :-1] + _RIDGE_PENALTY * np.eye(len(columns) - 1), gram[:-1, -1]
    )


def forecast(examples: DataFrame, train_days: int = TRAIN_POINTS) -> DataFrame:
    """Return ``previous_delay`` and ``prediction`` for dates after the training period and for each line's next day.

    Predictions use only the training dates and earlier days of the same line. A line's first example has no history
    and is dropped. Predictions are null only if no line has two examples to train on.
    """
    history_cols = {
        "previous_delay": lag_in_line(LABEL),
        "level": _trailing_median(),
        "level_of_kind": _trailing_median(F.dayname("service_date").isin("Sat", "Sun")),
    }
    daily_df = checkpoint(_append_next_day(examples).withColumns(history_cols))
    dates = (
        daily_df.dropna(subset=[LABEL])
        .select("service_date")
        .distinct()
        .orderBy("service_date")
    )
    train_end = (
        dates.limit(train_days).agg(F.max(F.unix_date("service_date"))).first()[0]
    )
    is_training = F.isnotnull(LABEL) & (F.unix_date("service_date") <= F.lit(train_end))

    daily_df = daily_df.dropna(subset=["previous_delay"])
    weights = _fit(daily_df.filter(is_training))
    prediction = F.lit(None).cast("double")
    if weights is not None:
        fitted = sum(
            (
                weight * x
                for weight, x in zip(weights.tolist(), _feature_columns(), strict=True)
            ),
            F.col("level"),
        )
        prediction = F.coalesce(finite_or_null(fitted), "previous_delay")
    return daily_df.filter(~is_training).select(
        *LINE_DAY_KEYS, LABEL, "previous_delay", prediction.alias("prediction")
    )


def compute_holdout_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the holdout example count and the RMSE of the model and the previous-day baseline."""
    return predictions.agg(
        F.count(LABEL).alias("examples"),
        rmse(LABEL, "prediction").alias("model_rmse"),
        rmse(LABEL, "previous_delay").alias("previous_rmse"),
    )
