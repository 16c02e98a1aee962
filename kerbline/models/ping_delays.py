"""An additive model of per-ping delay: a global mean plus hour, congestion, line and stop effects.

Each effect is the mean residual left by the preceding effects, shrunk toward zero when estimated from few pings.
Effects are stored as lookup tables and joined to the pings, so the model scales to any number of lines and stops, and
unseen values contribute zero.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.stats import squared_error
from kerbline.functions.times import utc_hour
from kerbline.operators.grouping import join_per_group
from kerbline.operators.series import TRAIN_POINTS
from kerbline.schema import LINE_DAY_KEYS
from kerbline.session import checkpoint

# The predictors of each effect, from the most general to the most specific.
EFFECTS = (
    ("is_weekend", "hour"),
    ("congestion",),
    ("line_id",),
    ("line_id", "direction", "stop_id"),
)
_PREDICTORS = tuple(dict.fromkeys(name for effect in EFFECTS for name in effect))
# An effect estimated from this many pings is shrunk by half.
SHRINKAGE_PINGS = 200
_SATURDAY = 5


@dataclass(frozen=True)
class EffectsModel:
    """A fitted model: the mean delay and one ``(*predictors, effect)`` lookup table per effect."""

    mean: float | None
    effects: tuple[DataFrame, ...] = ()

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` based on the predictor columns, treating null as its own category."""
        df = df.withColumn("prediction", F.lit(self.mean).cast("double"))
        adjusted = F.col("prediction") + F.coalesce("effect", F.lit(0.0))
        for table in self.effects:
            df = (
                join_per_group(df, table, table.columns[:-1], "left")
                .withColumn("prediction", adjusted)
                .drop("effect")
            )
        return df


def aggregate_to_cells(pings: DataFrame) -> DataFrame:
    """Aggregate clean pings to the count, mean and variance of delay per day and combination of predictors."""
    return (
        pings.dropna(subset=["ts", "line_id", "delay"])
        .withColumns(
            {
                "is_weekend": F.weekday("service_date") >= _SATURDAY,
                "hour": utc_hour("ts"),
            }
        )
        .groupBy("service_date", *_PREDICTORS)
        .agg(
            F.count("*").alias("pings"),
            F.sum("delay").alias("delay_sum"),
            F.var_pop("delay").alias("variance"),
        )
        .withColumn("delay", F.col("delay_sum") / F.col("pings"))
    )


def fit_effects(cells: DataFrame, shrinkage: int = SHRINKAGE_PINGS) -> EffectsModel:
    """Fit the effects sequentially on cell totals summed across all days."""
    totals = (F.sum(name).alias(name) for name in ("pings", "delay_sum"))
    cells = checkpoint(cells.groupBy(*_PREDICTORS).agg(*totals))
    model = EffectsModel(cells.agg(F.sum("delay_sum") / F.sum("pings")).first()[0])
    residual_sum = F.sum(F.col("delay_sum") - F.col("pings") * F.col("prediction"))
    effect = (residual_sum / (F.sum("pings") + shrinkage)).alias("effect")
    for predictors in EFFECTS:
        table = model.predict(cells).groupBy(*predictors).agg(effect)
        model = EffectsModel(model.mean, (*model.effects, checkpoint(table)))
    return model


def score_holdout(pings: DataFrame, train_days: int = TRAIN_POINTS) -> DataFrame:
    """Train on the first dates of clean pings and return model and mean-baseline RMSE per line and holdout day."""
    cells = checkpoint(aggregate_to_cells(pings))
    train_dates = (
        cells.select("service_date")
        .distinct()
        .orderBy("service_date")
        .limit(train_days)
    )
    is_training = F.col("service_date") <= F.lit(
        train_dates.agg(F.max("service_date")).first()[0]
    )
    model = fit_effects(cells.filter(is_training))

    def ping_weighted_avg(value: Column) -> Column:
        return F.sum(F.col("pings") * value) / F.sum("pings")

    def ping_rmse(prediction: Column) -> Column:
        return F.sqrt(
            ping_weighted_avg(F.col("variance") + squared_error("delay", prediction))
        )

    return (
        model.predict(cells.filter(~is_training))
        .groupBy(*LINE_DAY_KEYS)
        .agg(
            F.sum("pings").alias("pings"),
            (F.sum("delay_sum") / F.sum("pings")).alias("avg_delay"),
            ping_weighted_avg(F.col("prediction")).alias("avg_prediction"),
            ping_rmse(F.col("prediction")).alias("rmse"),
            ping_rmse(F.lit(model.mean).cast("double")).alias("baseline_rmse"),
        )
    )
