"""Tests for train/test splits, linear models, random forests and the per-ping delay model."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from kerbline.inputs import load_line_features
from kerbline.models import forests, linear, ping_delays, splits
from kerbline.models.line_forests import fit_predict_forest
from kerbline.operators.cleaning import to_clean_pings
from kerbline.operators.features import FEATURES, to_examples
from kerbline.plans import regressions
from tests.comparison import assert_same_rows
from tests.samples import (
    SECONDS_PER_DAY,
    format_first_seen,
    make_ping,
    make_raw_pings_df,
    write_tables,
)


def make_examples_df(spark, rows):
    dated_rows = [
        (1, date(2024, 12, 1) + timedelta(day), *row) for day, row in enumerate(rows)
    ]
    schema = "line_id bigint, service_date date, congestions bigint, stops bigint, avg_delay double"
    return spark.createDataFrame(dated_rows, schema)


def root_mean_square(errors) -> float:
    return math.sqrt(np.mean(np.square(errors)))


@pytest.mark.parametrize(
    ("count", "held_out"), [(1, 1), (10, 3), (11, 4), (9_000, 2_700)]
)
def test_holdout_has_exact_size_and_ignores_row_order(spark, count, held_out):
    examples_df = make_examples_df(spark, [(day, 0, 0.0) for day in range(count)])
    split_df = splits.split_globally(examples_df)
    assert split_df.where("is_test").count() == held_out
    assert_same_rows(split_df, splits.split_per_line(examples_df.repartition(3)))


def test_split_is_stratified_by_line_without_date_bias(spark, network_tables):
    split_pdf = regressions.train_test_split(spark, network_tables).toPandas()
    by_line = split_pdf.groupby("line_id").is_test
    assert (by_line.sum() == -(-3 * by_line.size() // 10)).all()
    weekly_test_fraction = split_pdf.groupby(
        [day.day // 8 for day in split_pdf.service_date]
    ).is_test.mean()
    assert weekly_test_fraction.between(0.24, 0.4).all()
    reseeded_pdf = regressions.train_test_split(
        spark, network_tables, seed=1
    ).toPandas()
    assert set(reseeded_pdf[reseeded_pdf.is_test].label) != set(
        split_pdf[split_pdf.is_test].label
    )


def test_pooled_model_matches_mllib(spark, network_tables):
    scored_df = regressions.linear_regression_score(spark, network_tables)
    assembled_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(scored_df)
    estimator = LinearRegression(
        labelCol="avg_delay", predictionCol="mllib", solver="normal"
    )
    model = estimator.fit(assembled_df.where("NOT is_test"))
    pdf = model.transform(assembled_df).drop("features").toPandas()
    assert pdf.prediction.to_numpy() == pytest.approx(pdf.mllib.to_numpy())
    assert pdf.test_rmse.unique() == pytest.approx(
        [root_mean_square((pdf.avg_delay - pdf.mllib)[pdf.is_test])]
    )


@pytest.mark.parametrize(
    "features",
    [
        [],
        [(1, 2), (3, 1)],
        [(7, n) for n in range(9)],
        [(n * n, 10**6 - 3 * n * n) for n in range(99)],
    ],
)
def test_rank_deficient_features_give_null_coefficients(spark, features):
    examples_df = make_examples_df(
        spark, [(*row, float(day)) for day, row in enumerate(features)]
    )
    assert tuple(linear.fit_pooled(examples_df).first()) == (None, None, None)


def test_leave_one_out_keeps_precision_with_extreme_outlier(spark):
    rows = np.random.default_rng(8).integers(0, 99, (9, 3))
    rows[4, 0] = 10**9
    design = np.column_stack([np.ones(9), rows[:, :2]])
    errors = []
    for test_index in range(9):
        coefficients = np.linalg.lstsq(
            np.delete(design, test_index, axis=0), np.delete(rows[:, 2], test_index)
        )[0]
        errors.append(rows[test_index, 2] - design[test_index] @ coefficients)
    examples_df = make_examples_df(
        spark, [(x, z, float(y)) for x, z, y in rows.tolist()]
    )
    assert linear.cross_validate(examples_df).first().linear_rmse == pytest.approx(
        root_mean_square(errors)
    )


def test_forest_beats_mean_baseline_on_holdout(spark, network_tables):
    pdf = regressions.random_forest_regression(spark, network_tables).toPandas()
    test_pdf = pdf[pdf.is_test]
    train_labels = pdf[~pdf.is_test].avg_delay
    assert pdf.test_rmse.unique() == pytest.approx(
        [root_mean_square(test_pdf.avg_delay - test_pdf.prediction)]
    )
    assert pdf.baseline_rmse.unique() == pytest.approx(
        [root_mean_square(test_pdf.avg_delay - train_labels.mean())]
    )
    assert pdf.test_rmse[0] < 0.8 * pdf.baseline_rmse[0]
    assert pdf.prediction.between(train_labels.min(), train_labels.max()).all()
    assert (pdf.groupby(list(FEATURES)).prediction.nunique() == 1).all()


def test_forest_ignores_row_order(spark, awkward_tables):
    examples_df = to_examples(load_line_features(spark, awkward_tables))
    model, repartitioned_model = (
        forests.train_forest(df, trees=5)
        for df in (examples_df, examples_df.repartition(5))
    )
    assert_same_rows(
        forests.predict(model, examples_df),
        forests.predict(repartitioned_model, examples_df),
    )
    with pytest.raises(RuntimeError):
        forests.assert_same_predictions(
            model, examples_df.withColumn("prediction", F.lit(0.0))
        )


def test_saved_forest_scores_every_row_with_features(spark, network_tables, tmp_path):
    scored_df = regressions.score_saved_forest(spark, network_tables, str(tmp_path))
    assert_same_rows(
        regressions.score_with_forest(spark, network_tables, str(tmp_path / "model")),
        scored_df,
    )
    pdf = scored_df.toPandas()
    labelled_pdf = pdf.dropna(subset="avg_delay")
    assert (
        len(labelled_pdf)
        < len(pdf)
        == load_line_features(spark, network_tables)
        .dropna(subset=list(FEATURES))
        .count()
    )
    assert pdf.prediction.notna().all()
    assert root_mean_square(
        labelled_pdf.avg_delay - labelled_pdf.prediction
    ) < 0.8 * labelled_pdf.avg_delay.std(ddof=0)


@pytest.mark.parametrize("label", [-1e-7, None])
def test_forest_predicts_single_label_or_null_without_labels(spark, tmp_path, label):
    tables = write_tables(
        tmp_path,
        features=[(1, 2, 3, label, format_first_seen(0)), (None, 9, 9, math.nan, None)],
    )
    assert [
        row.prediction
        for row in regressions.score_saved_forest(spark, tables).collect()
    ] == [label, label]


def reference_tree_predict(features, labels, queries, min_leaf) -> np.ndarray:
    """Fit one regression tree by exhaustive recursive split search and return its predictions for ``queries``."""
    candidate_splits = [
        (
            labels[left].var() * left.sum() + labels[~left].var() * (~left).sum(),
            column,
            threshold,
        )
        for column, values in enumerate(features.T)
        for threshold in (np.unique(values)[1:] + np.unique(values)[:-1]) / 2
        if min_leaf <= (left := values <= threshold).sum() <= len(labels) - min_leaf
    ]
    if not candidate_splits:
        return np.full(len(queries), labels.mean())
    _, column, threshold = min(candidate_splits)
    left = features[:, column] <= threshold
    left_preds, right_preds = (
        reference_tree_predict(features[mask], labels[mask], queries, min_leaf)
        for mask in (left, ~left)
    )
    return np.where(queries[:, column] <= threshold, left_preds, right_preds)


@pytest.mark.parametrize("min_leaf", [1, 4])
def test_batched_trees_match_reference_trees(min_leaf):
    rng = np.random.default_rng(4)
    features = rng.integers(0, 12, (40, 2)) * 1.0
    labels = rng.normal(size=40)
    samples = rng.choice(30, (7, 30))
    first_feature = features[:, :1]
    expected = np.mean(
        [
            reference_tree_predict(
                first_feature[sample], labels[sample], first_feature, min_leaf
            )
            for sample in samples
        ],
        axis=0,
    )
    assert fit_predict_forest(
        first_feature, labels, samples, min_leaf
    ) == pytest.approx(expected)
    # Two features can split a bootstrap sample identically, so only in-bag rows have a unique expected prediction.
    for sample in samples:
        expected = reference_tree_predict(
            features[sample], labels[sample], features[sample], min_leaf
        )
        assert fit_predict_forest(features, labels, sample[None], min_leaf)[
            sample
        ] == pytest.approx(expected)


def test_line_forests_beat_per_line_mean_baseline(spark, network_tables):
    scored_df = regressions.line_random_forests(spark, network_tables)
    forest_sse = baseline_sse = 0
    for _, line_pdf in scored_df.toPandas().groupby("line_id"):
        test_pdf = line_pdf[line_pdf.is_test]
        train_labels = line_pdf[~line_pdf.is_test].avg_delay
        assert (
            len(line_pdf) >= 10
            and line_pdf.prediction.between(
                train_labels.min(), train_labels.max()
            ).all()
        )
        assert line_pdf.test_rmse.unique() == pytest.approx(
            [root_mean_square(test_pdf.avg_delay - test_pdf.prediction)]
        )
        forest_sse += np.square(test_pdf.avg_delay - test_pdf.prediction).sum()
        baseline_sse += np.square(test_pdf.avg_delay - train_labels.mean()).sum()
    assert 0 < forest_sse < baseline_sse
    assert_same_rows(regressions.line_random_forests(spark, network_tables), scored_df)


def test_ping_model_beats_mean_baseline_on_later_days(spark, network_tables):
    daily_pdf = regressions.ping_delay_model(spark, network_tables).toPandas()
    assert min(daily_pdf.service_date) == date(2025, 1, 23)
    assert (daily_pdf.pings * daily_pdf.rmse**2).sum() < 0.9 * (
        daily_pdf.pings * daily_pdf.baseline_rmse**2
    ).sum()


def test_pings_with_unseen_features_fall_back_to_training_mean(spark):
    train_pings = [make_ping(0, delay=10), make_ping(3 * SECONDS_PER_DAY, delay=30)]
    unseen_features = {"line_id": 9, "stop_id": None, "congestion": None}
    holdout_pings = [
        make_ping(9 * SECONDS_PER_DAY + 7_200, delay=17, **unseen_features),
        make_ping(9 * SECONDS_PER_DAY + 7_220, delay=24, **unseen_features),
    ]
    (row,) = ping_delays.score_holdout(
        to_clean_pings(make_raw_pings_df(spark, train_pings + holdout_pings)),
        train_days=2,
    ).collect()
    assert row[:4] == (9, date(2025, 1, 10), 2, 20.5)
    assert row[4:] == pytest.approx(
        [20, root_mean_square([3, 4]), root_mean_square([3, 4])]
    )
