"""Predict a bus's remaining time to its last stop as the median of the most similar rides in the training period.

The medians are lookup tables joined to the examples, so the model scales to any number of lines and stops.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.times import MICROS_PER_SECOND, micros_between, utc_date
from kerbline.operators.grouping import (
    join_per_group,
    with_group_aggregates,
    with_global_aggregates,
)
from kerbline.operators.journeys import find_arrivals
from kerbline.operators.series import TRAIN_POINTS
from kerbline.schema import JOURNEY_KEYS
from kerbline.session import checkpoint

# Grouping keys for similar rides, from coarsest to finest. The finest level with a match in the training data is used.
LEVELS = (("line_id",), ("line_id", "stop_id"), ("line_id", "stop_id", "last_stop"))


def to_examples(pings: DataFrame, train_days: int = TRAIN_POINTS) -> DataFrame:
    """Label each arrival, except those at the journey's last stop, with the seconds remaining.

    Journeys that end on the first ``train_days`` dates form the training set.
    """
    last_arrival = F.max(F.struct("ts", "stop_id"))
    arrivals = checkpoint(
        with_group_aggregates(
            checkpoint(find_arrivals(pings)), JOURNEY_KEYS, end=last_arrival
        )
    )
    end_date = utc_date("end.ts")
    train_dates = (
        arrivals.select(end_date.alias("day"))
        .distinct()
        .orderBy("day")
        .limit(train_days)
    )
    return arrivals.filter("stop_id != end.stop_id").select(
        *JOURNEY_KEYS,
        "stop_id",
        F.col("ts").alias("arrival_ts"),
        F.col("end.stop_id").alias("last_stop"),
        (micros_between("ts", "end.ts") / MICROS_PER_SECOND).alias("actual_seconds"),
        (end_date <= F.lit(train_dates.agg(F.max("day")).first()[0])).alias(
            "is_training"
        ),
    )


def predict_holdout(examples: DataFrame) -> DataFrame:
    """Return the holdout examples with ``predicted_seconds`` and the global ``median_seconds`` as a baseline."""
    median = F.percentile_approx(
        F.when(F.col("is_training"), F.col("actual_seconds")), 0.5
    )
    holdout = (
        with_global_aggregates(examples, median_seconds=median)
        .filter("NOT is_training")
        .drop("is_training")
    )
    holdout = holdout.withColumn("predicted_seconds", F.col("median_seconds"))
    for group_keys in LEVELS:
        group_medians = (
            examples.filter("is_training")
            .groupBy(*group_keys)
            .agg(median.alias("closer"))
        )
        holdout = join_per_group(holdout, group_medians, group_keys, "left")
        holdout = holdout.withColumn(
            "predicted_seconds", F.coalesce("closer", "predicted_seconds")
        ).drop("closer")
    return holdout


def compute_mean_absolute_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the prediction count and the MAE of the model and of the training-median baseline."""
    return predictions.selectExpr(
        "count(*) AS examples",
        "avg(abs(predicted_seconds - actual_seconds)) AS model_mae",
        "avg(abs(median_seconds - actual_seconds)) AS median_mae",
    )
