"""Jobs that predict delay, either per line and day from congestion and stop counts, or per ping.

The source is archived line features, unless a job states that it reads pings. Every job accepts a ``lines`` filter,
which defaults to all lines.
"""

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from kerbline.inputs import (
    LineIds,
    Paths,
    Source,
    load_clean,
    load_fingerprinted,
    load_line_features,
    load_sample,
    split_sorted_days,
)
from kerbline.models import forests, line_forests, linear, next_day, ping_delays, splits
from kerbline.models.forests import MAX_DEPTH, NUM_TREES
from kerbline.models.splits import SEED, TEST_PERCENT
from kerbline.operators import features
from kerbline.operators.series import TRAIN_POINTS
from kerbline.schema import DELAY_FIELDS, LINE_FEATURES_SCHEMA, column_names
from kerbline.session import resolve_output_path
from kerbline.sources.csv_files import save_and_reload, write_csv


def _load_examples(spark: SparkSession, source: Paths, lines: LineIds) -> DataFrame:
    return features.to_examples(load_line_features(spark, source, lines))


def daily_line_features(
    spark: SparkSession, source: Source, lines: LineIds = None
) -> DataFrame:
    """Build regression features from pings: congestion count, stop count and mean delay per line and day."""
    sorted_days, remaining_source = split_sorted_days(spark, source, lines)
    feature_dfs = (
        []
        if sorted_days is None
        else [features.compute_daily_features_from_store(sorted_days)]
    )
    if remaining_source is not None:
        pings = load_fingerprinted(spark, remaining_source, lines)
        feature_dfs.append(
            features.compute_daily_features(
                pings, load_sample(spark, remaining_source, lines)
            )
        )
    return reduce(DataFrame.unionByName, feature_dfs)


def reload_feature_file(
    spark: SparkSession, source: Paths, output: str | None = None, lines: LineIds = None
) -> DataFrame:
    """Save the features as five-column CSV and reload them, parsing the timestamp string into a time and a date."""
    path = resolve_output_path(spark, output, "features")
    return features.parse_archive(
        save_and_reload(
            load_line_features(spark, source, lines), path, LINE_FEATURES_SCHEMA
        )
    )


def train_test_split(
    spark: SparkSession,
    source: Paths,
    test_percent: int = TEST_PERCENT,
    seed: int = SEED,
    lines: LineIds = None,
) -> DataFrame:
    """Assemble feature vectors and labels, with a reproducible random train/test split per line."""
    return splits.assemble_features(
        splits.split_per_line(_load_examples(spark, source, lines), test_percent, seed)
    )


def linear_regression_fit(
    spark: SparkSession, source: Paths, lines: LineIds = None
) -> DataFrame:
    """Fit a separate linear model of daily delay for each line."""
    return linear.fit_per_line(_load_examples(spark, source, lines))


def linear_regression_score(
    spark: SparkSession,
    source: Paths,
    test_percent: int = TEST_PERCENT,
    seed: int = SEED,
    lines: LineIds = None,
) -> DataFrame:
    """Fit one pooled linear model of daily delay for all lines and evaluate it on a holdout set."""
    return linear.score_pooled(
        splits.split_globally(_load_examples(spark, source, lines), test_percent, seed)
    )


def line_regression_holdout(
    spark: SparkSession,
    source: Paths,
    test_percent: int = TEST_PERCENT,
    seed: int = SEED,
    lines: LineIds = None,
) -> DataFrame:
    """Fit a linear model per line and evaluate it on the same holdout set as that line's random forest."""
    return linear.score_per_line(
        splits.split_per_line(_load_examples(spark, source, lines), test_percent, seed)
    )


def regression_cross_validation(
    spark: SparkSession, source: Paths, lines: LineIds = None
) -> DataFrame:
    """Compare each line's linear model with a mean baseline using leave-one-day-out cross-validation."""
    return linear.cross_validate(_load_examples(spark, source, lines))


def regression_from_pings(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    lines: LineIds = None,
) -> DataFrame:
    """Fit a linear model per line from raw pings. Writes the CSV directories ``line_features`` and ``coefficients``."""
    output_dir = resolve_output_path(spark, output, "regression")
    features_df = daily_line_features(spark, source, lines).select(
        *column_names(LINE_FEATURES_SCHEMA)
    )
    models = linear.fit_per_line(
        features.to_examples(
            save_and_reload(features_df, f"{output_dir}/line_features")
        )
    )
    return save_and_reload(
        models.withColumnRenamed("examples", "days"), f"{output_dir}/coefficients"
    )


def random_forest_regression(
    spark: SparkSession,
    source: Paths,
    trees: int = NUM_TREES,
    max_depth: int = MAX_DEPTH,
    test_percent: int = TEST_PERCENT,
    seed: int = SEED,
    lines: LineIds = None,
) -> DataFrame:
    """Train one random forest on daily delay for all lines and compare it with a mean baseline on a holdout set."""
    split_df = splits.split_globally(
        _load_examples(spark, source, lines), test_percent, seed
    )
    return forests.score_forest(split_df, trees, max_depth, seed)


def line_random_forests(
    spark: SparkSession,
    source: Paths,
    trees: int = NUM_TREES,
    test_percent: int = TEST_PERCENT,
    seed: int = SEED,
    lines: LineIds = None,
) -> DataFrame:
    """Train a separate random forest per line and evaluate each on its own holdout set."""
    split_df = splits.split_per_line(
        _load_examples(spark, source, lines), test_percent, seed
    )
    return line_forests.score_line_forests(split_df, trees, seed=seed)


def score_with_forest(
    spark: SparkSession, source: Paths, model: str, lines: LineIds = None
) -> DataFrame:
    """Load the random forest saved at ``model`` and predict the delay of every feature row, labelled or not."""
    return forests.predict(
        PipelineModel.load(model),
        forests.filter_scorable_rows(load_line_features(spark, source, lines)),
    )


def score_saved_forest(
    spark: SparkSession,
    source: Paths,
    output: str | None = None,
    trees: int = NUM_TREES,
    max_depth: int = MAX_DEPTH,
    lines: LineIds = None,
) -> DataFrame:
    """Train a random forest on all labelled rows, save it, and score every row with the reloaded model.

    Writes ``model`` and the Parquet table ``scores``. Fails if the reloaded model's predictions differ from the original's.
    """
    output_dir = resolve_output_path(spark, output, "forest")
    model = forests.train_forest(
        forests.filter_scorable_rows(load_line_features(spark, source, lines)),
        trees,
        max_depth,
    )
    model.save(f"{output_dir}/model")
    scores = score_with_forest(spark, source, f"{output_dir}/model", lines)
    scores.write.parquet(f"{output_dir}/scores")
    saved_scores = spark.read.schema(scores.schema).parquet(f"{output_dir}/scores")
    forests.assert_same_predictions(model, saved_scores)
    return saved_scores


def ping_delay_model(
    spark: SparkSession,
    source: Source,
    train_days: int = TRAIN_POINTS,
    lines: LineIds = None,
) -> DataFrame:
    """Train a model on pings to predict delay from line, stop, hour and congestion, and evaluate it on later days."""
    pings = load_clean(
        spark,
        source,
        lines,
        fields=(*DELAY_FIELDS, "direction", "stop_id", "congestion"),
    )
    return ping_delays.score_holdout(pings, train_days)


def next_day_delay_model(
    spark: SparkSession,
    source: Paths,
    output: str | None = None,
    train_days: int = TRAIN_POINTS,
    lines: LineIds = None,
) -> DataFrame:
    """Forecast each line's next-day delay with one pooled model, for the holdout days and the day after them.

    Writes the Parquet table ``predictions`` and the CSV directory ``errors``, which contains the number of holdout
    days and the RMSE of both the model and a baseline that predicts the previous day's delay.
    """
    output_dir = resolve_output_path(spark, output, "next-day")
    predictions = next_day.forecast(_load_examples(spark, source, lines), train_days)
    predictions.write.parquet(f"{output_dir}/predictions")
    saved_predictions = spark.read.schema(predictions.schema).parquet(
        f"{output_dir}/predictions"
    )
    write_csv(
        next_day.compute_holdout_errors(saved_predictions), f"{output_dir}/errors"
    )
    return saved_predictions
