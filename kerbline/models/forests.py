"""A single MLlib random forest for all lines that predicts daily delay from congestion and stop counts."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.stats import finite_or_null, rmse
from kerbline.models.splits import SEED
from kerbline.operators.features import FEATURES, LABEL
from kerbline.operators.grouping import with_global_aggregates
from kerbline.session import checkpoint

NUM_TREES = 100
# Limits the size of the model sent to every task: a tree has fewer than 2 ** (depth + 1) nodes.
MAX_DEPTH = 6
_SPLIT_BINS = 64
_EXAMPLES_PER_TASK = 200_000


def _build_output_stage(prediction_sql: str) -> SQLTransformer:
    return SQLTransformer(
        statement=f"SELECT *, {prediction_sql} AS prediction FROM __THIS__"
    )


def _repartition_deterministically(df: DataFrame, row_count: int) -> DataFrame:
    """Repartition and sort rows by value alone, salting duplicates to spread them across partitions.

    Bootstrap sampling depends on row position. A deterministic layout makes the forest independent of input order and
    ensures that a lost partition is recomputed identically.
    """
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, row_count // _EXAMPLES_PER_TASK
    )
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
        .selectExpr(
            "*", f"explode(sequence(1, least(copies, {num_partitions}))) AS lot"
        )
        .repartition(num_partitions, *df.columns, "lot")
        .sortWithinPartitions(*df.columns)
        .selectExpr(
            *df.columns, f"explode(sequence(lot, copies, {num_partitions})) AS copy"
        )
        .drop("copy")
    )


def train_forest(
    examples: DataFrame,
    trees: int = NUM_TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = SEED,
) -> PipelineModel:
    """Train a random forest on the labelled rows. If there are none, the model predicts null.

    Predictions are clipped to the label range, since rounding or a tree with an empty sample could push them outside.
    """
    labelled = examples.select(*FEATURES, LABEL).dropna()
    row_count, min_label, max_label = labelled.agg(
        F.count("*"), F.min(LABEL), F.max(LABEL)
    ).first()
    if not row_count:
        return PipelineModel([_build_output_stage("CAST(NULL AS DOUBLE)")])
    forest = RandomForestRegressor(
        labelCol=LABEL,
        predictionCol="forest_mean",
        numTrees=trees,
        maxDepth=max_depth,
        maxBins=_SPLIT_BINS,
        featureSubsetStrategy="all",
        seed=seed,
    )
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        forest,
        _build_output_stage(
            f"least(greatest(forest_mean, {min_label!r}D), {max_label!r}D)"
        ),
    ]
    return Pipeline(stages=stages).fit(
        _repartition_deterministically(labelled, row_count)
    )


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the model's ``prediction`` column. Rows must have both features."""
    return model.transform(df).select(*df.columns, "prediction")


def score_forest(
    split: DataFrame,
    trees: int = NUM_TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = SEED,
) -> DataFrame:
    """Fit on the training rows and add ``prediction``, ``test_rmse`` and the training mean's ``baseline_rmse``."""
    is_test = F.col("is_test")
    scored = predict(
        train_forest(split.filter(~is_test), trees, max_depth, seed), split
    )
    test_labels = F.when(is_test, F.col(LABEL))
    baseline_bias = F.avg(F.when(~is_test, F.col(LABEL))) - F.avg(test_labels)
    return with_global_aggregates(
        checkpoint(scored),
        test_rmse=rmse(LABEL, F.when(is_test, F.col("prediction"))),
        baseline_rmse=F.hypot(baseline_bias, F.stddev_pop(test_labels)),
    )


def filter_scorable_rows(archive: DataFrame) -> DataFrame:
    """Return the archived rows that have both features, with non-finite labels set to null."""
    return archive.dropna(subset=list(FEATURES)).withColumn(
        LABEL, finite_or_null(F.col(LABEL))
    )


def assert_same_predictions(model: PipelineModel, scored: DataFrame) -> None:
    """Raise ``RuntimeError`` unless ``model`` reproduces the ``prediction`` of every row in ``scored``."""
    rescored = predict(model, scored.withColumnRenamed("prediction", "expected"))
    if not rescored.filter(
        ~F.col("prediction").eqNullSafe(F.col("expected"))
    ).isEmpty():
        raise RuntimeError("the saved forest does not predict as the trained one does")
