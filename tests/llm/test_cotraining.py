import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kerbline.llm import logistic
from kerbline.llm.cotraining import (
    CoTrainingConfig,
    classify,
    co_train,
    score_quality_and_toxicity,
)
from kerbline.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from kerbline.llm.tables import SCHEMAS, load_table
from kerbline.llm.views import VIEWS, extract_view_features
from tests.llm.samples import make_df, prose

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"


def test_logistic_regression_recovers_known_weights():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(20_000, 3))
    labels = rng.random(20_000) < sigmoid(features @ [2, -1, 0] + 0.5)
    assert fit_logistic(
        SparseMatrix.from_dense(features), labels, 0.1
    ) == pytest.approx([2, -1, 0, 0.5], abs=0.08)


def test_fit_logistic_raises_when_not_converged(monkeypatch):
    monkeypatch.setattr(logistic, "_MAX_STEPS", 2)
    with pytest.raises(ArithmeticError, match="did not converge"):
        fit_logistic(
            SparseMatrix.from_dense(np.array([[1.0, 9], [2, 0], [0, 3]])),
            np.array([1, 0, 1]),
            0.01,
        )


def fit_logistic_newton(
    x: np.ndarray, y: np.ndarray, penalty: float, prior: list[float] | float = 0.0
) -> np.ndarray:
    """Fit a dense logistic regression with Newton's method. ``x`` must include the intercept column."""
    weights = np.zeros(x.shape[1])
    for _ in range(60):
        probs = sigmoid(x @ weights)
        hessian = x.T * probs * (1 - probs) @ x + penalty * np.eye(len(weights))
        weights -= np.linalg.solve(
            hessian, x.T @ (probs - y) + penalty * (weights - prior)
        )
    return weights


def build_design_matrix(
    feature_sets: list[list[int]], labels: np.ndarray, is_training: np.ndarray
) -> np.ndarray:
    """Build a matrix with one column per feature that passes the G-test, plus an intercept column."""

    def log_likelihood(y: np.ndarray) -> float:
        return sum(
            count * np.log(count / len(y))
            for count in (y.sum(), len(y) - y.sum())
            if count
        )

    train_labels, columns = labels[is_training], []
    for feature in set().union(*feature_sets):
        present = np.array([feature in doc_features for doc_features in feature_sets])
        split_ll = log_likelihood(train_labels[present[is_training]]) + log_likelihood(
            train_labels[~present[is_training]]
        )
        if split_ll - log_likelihood(train_labels) > 0.75 * np.log1p(len(train_labels)):
            columns.append(present)
    return np.column_stack([*columns, np.ones(len(feature_sets))])


def reference_co_training(
    features: dict, labels: np.ndarray, is_holdout: np.ndarray, exchanges: int
) -> tuple[np.ndarray, dict]:
    """Co-train in a single process and return the document scores and each view's training example count.

    A label of -1 marks an unlabelled document.
    """
    ones = np.ones(len(labels))
    threshold = np.log(0.97 / 0.03)
    is_training = (labels >= 0) & ~is_holdout
    design_matrices = {
        view: build_design_matrix(features[view].to_pylist(), labels, is_training)
        for view in VIEWS
    }
    view_labels = {view: np.where(is_training, labels, -1) for view in VIEWS}

    def predict_logits(view: str) -> np.ndarray:
        x = design_matrices[view]
        is_labelled = view_labels[view] >= 0
        uncalibrated = np.column_stack(
            [
                x
                @ fit_logistic_newton(
                    x[is_labelled], view_labels[view][is_labelled], 0.3
                ),
                ones,
            ]
        )
        return uncalibrated @ fit_logistic_newton(
            uncalibrated[is_holdout], labels[is_holdout], 1, [1, 0]
        )

    for _ in range(exchanges):
        logits = {view: predict_logits(view) for view in VIEWS}
        for teacher, student in (VIEWS, VIEWS[::-1]):
            is_accepted = (abs(logits[teacher]) >= threshold) & (
                np.sign(logits[teacher]) * logits[student] > -threshold
            )
            is_pseudo_labelled = is_accepted & (labels < 0) & (view_labels[student] < 0)
            view_labels[student][is_pseudo_labelled] = (
                logits[teacher][is_pseudo_labelled] > 0
            )
    stacked_logits = np.column_stack([*map(predict_logits, VIEWS), ones])
    holdout_labels = labels[is_holdout]
    independence_prior = [
        1,
        1,
        -np.log(
            (holdout_labels.sum() + 1)
            / (len(holdout_labels) - holdout_labels.sum() + 1)
        ),
    ]
    scores = sigmoid(
        stacked_logits
        @ fit_logistic_newton(
            stacked_logits[is_holdout], holdout_labels, 1, independence_prior
        )
    )
    return scores, {view: (view_labels[view] >= 0).sum() for view in VIEWS}


def test_co_training_matches_reference_with_heavily_duplicated_row(spark):
    # Synthetic spam that usually contains an indicator word and usually comes from one source.
    rng = random.Random(4)
    rows = [
        (
            n,
            f"{prose(rng, 20)} {rng.choice([('news', 'jackpot')[n % 2]] * 3 + [''])}",
            "en",
            source,
        )
        for n in range(900)
        for source in [rng.choice([("press", "farm")[n % 2]] * 3 + ["blog"])]
    ]
    documents = make_df(spark, rows + rows[:1] * 5_000, DOCUMENTS_SCHEMA)
    config = CoTrainingConfig(max_labelled=400, exchanges=2)
    labels = make_df(spark, [(n, n % 2) for n in range(400)], "doc_id bigint, spam int")
    models = co_train(documents, labels, ["spam"], config)
    scored_df = classify(
        make_df(spark, rows, DOCUMENTS_SCHEMA), models, config
    ).orderBy("doc_id")
    actual = (
        scored_df.selectExpr(
            "*", "doc_id < 400 AND pmod(xxhash64(text), 5) = 0 AS held"
        )
        .toArrow()
        .combine_chunks()
    )

    text, *metadata = (actual[name].chunk(0) for name in ("text", "lang", "source"))
    known_labels = np.where(np.arange(900) < 400, np.arange(900) % 2, -1)
    scores, example_counts = reference_co_training(
        extract_view_features(text, metadata),
        known_labels,
        actual["held"].to_numpy(),
        exchanges=2,
    )
    assert {
        view: model.n_examples for view, model in models["spam"].views.items()
    } == example_counts
    assert min(example_counts.values()) > 400 and actual[
        "spam_score"
    ].to_pylist() == pytest.approx(scores, abs=5e-3)


def test_each_view_depends_only_on_its_own_inputs():
    views = extract_view_features(
        pa.array(["red bus", "big van", "Bus RED red"]), [pa.array(["a", "a", "b"])]
    )
    content = views["content"].to_pylist()
    metadata = views["metadata"].to_pylist()
    assert (
        content[0] == content[2] != content[1]
        and metadata[0] == metadata[1] != metadata[2]
    )


def test_metadata_pseudo_labels_improve_content_view_accuracy(spark):
    # Synthetic spam. Labelled spam always has two indicator words; in the unlabelled data only one of them predicts spam.
    rng = random.Random(2)

    def make_document(doc_id: int, is_spam: bool, keywords: str) -> tuple:
        return (
            doc_id,
            f"{prose(rng, 30)} {keywords}",
            "en",
            "farm" if is_spam else "press",
        )

    rows = [
        make_document(doc_id, doc_id % 2, "jackpot lucky" * (doc_id % 2))
        for doc_id in range(100)
    ]
    rows += [
        make_document(doc_id, doc_id % 2, ("lucky", "jackpot")[doc_id % 2])
        for doc_id in range(100, 700)
    ]
    documents = make_df(spark, rows, DOCUMENTS_SCHEMA)
    labels = make_df(
        spark,
        [(doc_id, doc_id % 2) for doc_id in range(100)],
        "doc_id bigint, spam int",
    )

    def compute_content_accuracy(config: CoTrainingConfig) -> float:
        scored_df = classify(
            documents.filter("doc_id >= 100"),
            co_train(documents, labels, ["spam"], config),
            config,
        )
        return scored_df.selectExpr(
            "avg(int(abs(spam_content_score - doc_id % 2) < 0.2))"
        ).first()[0]

    assert compute_content_accuracy(CoTrainingConfig(exchanges=0)) < 0.6
    assert compute_content_accuracy(CoTrainingConfig(exchanges=2)) > 0.95


def test_edge_case_rows_and_labels(spark):
    rng = random.Random(3)
    # Clean text, synthetic low-quality text, and toxic text with a made-up insult.
    variants = [
        (lambda text: text, 1, 0),
        (lambda text: text.replace(" ", "### "), 0, 0),
        ("you snarg {}".format, 1, 1),
    ]
    rows = [
        (doc_id, variants[doc_id % 3][0](prose(rng, 40)), "en", "web")
        for doc_id in range(150)
    ]
    labels = [(doc_id, *variants[doc_id % 3][1:]) for doc_id in range(120)]
    labels += [
        (0, 1, 0),
        (3, 0, 1),
        (None, 0, 0),
        (120, None, None),
        (123, 7, -1),
        (9_999, 0, 0),
    ]
    edge_cases = [
        (None, rows[0][1], None, None),
        (200, None, None, None),
        (201, "", "", ""),
        rows[0],
        rows[1],
    ]
    edge_cases.append((202, prose(rng, 500_000) + " snarg", "en", "web"))
    documents = make_df(spark, rows + edge_cases, DOCUMENTS_SCHEMA)
    config = CoTrainingConfig(exchanges=1)
    scored_rows = (
        score_quality_and_toxicity(
            documents, make_df(spark, labels, SCHEMAS["labels"]), config
        )
        .drop("text")
        .collect()
    )
    by_id = {row.doc_id: row for row in scored_rows}
    assert len(scored_rows) == len(rows + edge_cases) and len(set(scored_rows)) == len(
        by_id
    )
    assert all(by_id[doc_id].keep == (doc_id % 3 == 0) for doc_id in range(150))
    assert (
        by_id[None].keep
        and by_id[202].toxic_score > 0.5
        and by_id[200].quality_score == by_id[201].quality_score
    )
    assert (by_id[0].labels, by_id[0].label) == ("mine", "mine")


@pytest.mark.parametrize(
    "rows", [[], [(1, "some text", "en", "web")]], ids=["no rows", "one row"]
)
def test_empty_labels_give_neutral_scores_and_keep_all_rows(spark, rows):
    labels = make_df(spark, [], SCHEMAS["labels"])
    scored_df = score_quality_and_toxicity(
        make_df(spark, rows, DOCUMENTS_SCHEMA), labels, CoTrainingConfig(exchanges=1)
    )
    assert scored_df.select("quality_score", "toxic_score", "keep").collect() == [
        (0.5, 0.5, True)
    ] * len(rows)


def test_holdout_accuracy_on_corpus(spark, corpus):
    documents, labels = (
        load_table(spark, corpus, name) for name in ("documents", "labels")
    )
    is_holdout = F.col("doc_id") % 4 == 0
    scored_df = score_quality_and_toxicity(documents, labels.filter(~is_holdout)).join(
        labels.filter(is_holdout), "doc_id"
    )
    quality_accuracy, toxicity_accuracy, clean_keep_rate = scored_df.selectExpr(
        "avg(int(round(quality_score) = quality))",
        "avg(int(round(toxic_score) = toxic))",
        "avg(int(keep)) FILTER (WHERE quality = 1 AND toxic = 0)",
    ).first()
    assert (
        quality_accuracy > 0.96 and toxicity_accuracy > 0.92 and clean_keep_rate > 0.96
    )
