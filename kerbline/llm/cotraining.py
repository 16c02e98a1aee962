"""Semi-supervised document classification by co-training two classifiers on a small labelled set.

See Blum and Mitchell, "Combining Labeled and Unlabeled Data with Co-Training" (1998). Each view of a document has a
logistic classifier, calibrated on a holdout set. In each round both classifiers score all unlabelled documents, and
the confident predictions of one become pseudo-labels for the other.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.batches import (
    Columns,
    bounded_sample,
    map_partitions,
    map_slices,
    materialise,
    with_computed_columns,
)
from kerbline.llm.logistic import SparseMatrix, fit_logistic, predict_log_odds, sigmoid
from kerbline.llm.ragged import from_lists, lengths_to_offsets, parent_indices, to_lists
from kerbline.llm.views import VIEWS, extract_view_features

_L2_PENALTY = 0.3
_CALIBRATION_L2_PENALTY = 1.0
_CALIBRATION_HOLDOUT_MODULUS = 5
_DESIGN_CHUNK_ROWS = 2048
_FEATURES_SCHEMA = ", ".join(f"{view} array<int>" for view in VIEWS)


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings. The first three limit the size of the training sets, as fitting runs in one process."""

    max_labelled: int = 30_000
    """Maximum number of labelled documents to train on, sampled by hash. The rest are treated as unlabelled."""
    exchanges: int = 3
    max_pseudo_labels: int = 2000
    """Maximum number of pseudo-labels exchanged per round, sampled by hash from all confident predictions."""
    confidence: float = 0.97
    metadata: Sequence[str] = ("lang", "source")
    """Columns used as categorical features by the metadata view."""
    seed: int = 42


def _build_design_matrix(
    feature_sets: pa.ListArray | pa.ChunkedArray, features: np.ndarray
) -> SparseMatrix:
    """Build a binary matrix with one row per feature set and one column per feature, in chunks to limit memory use."""
    rows = [np.zeros(0, np.uint8)]
    columns = [np.zeros(0, np.uint8)]
    vocabulary = pa.array(features)
    for start in range(0, len(feature_sets), _DESIGN_CHUNK_ROWS):
        chunk = feature_sets[start : start + _DESIGN_CHUNK_ROWS]
        col_indices = pc.index_in(pc.list_flatten(chunk), value_set=vocabulary)
        row_indices = (
            start
            + parent_indices(
                lengths_to_offsets(pc.list_value_length(chunk).to_numpy())
            )[np.asarray(col_indices.is_valid())]
        )
        rows.append(row_indices.astype(np.min_scalar_type(len(feature_sets))))
        columns.append(
            col_indices.drop_null().to_numpy().astype(np.min_scalar_type(len(features)))
        )
    ones = np.broadcast_to(1.0, sum(map(len, rows)))
    return SparseMatrix(
        np.concatenate(rows),
        np.concatenate(columns),
        ones,
        (len(feature_sets), len(features)),
    )


@dataclass(frozen=True)
class ViewClassifier:
    """Calibrated classifier over one view's ``features``, trained on ``n_examples`` labels and pseudo-labels."""

    features: np.ndarray
    weights: np.ndarray
    n_examples: int

    @classmethod
    def fit(
        cls, view: str, features: np.ndarray, training: pa.Table, holdout: pa.Table
    ) -> "ViewClassifier":
        """Fit the classifier, then calibrate its log odds on the holdout set with Platt scaling (Platt, 1999)."""
        x_train, x_holdout = (
            _build_design_matrix(table[view], features) for table in (training, holdout)
        )
        weights = fit_logistic(x_train, training["label"].to_numpy(), _L2_PENALTY)
        raw_log_odds = SparseMatrix.from_dense(
            predict_log_odds(x_holdout, weights)[:, None]
        )
        identity_weights = np.array([1.0, 0.0])
        slope, intercept = fit_logistic(
            raw_log_odds,
            holdout["label"].to_numpy(),
            _CALIBRATION_L2_PENALTY,
            identity_weights,
        )
        return cls(
            features,
            np.append(slope * weights[:-1], slope * weights[-1] + intercept),
            len(training),
        )

    def log_odds(self, feature_sets: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
        return predict_log_odds(
            _build_design_matrix(feature_sets, self.features), self.weights
        )


@dataclass(frozen=True)
class TwoViewClassifier:
    """An ensemble of one classifier per view, with weights that combine their log odds."""

    views: dict[str, ViewClassifier]
    blend: np.ndarray

    @classmethod
    def fit(
        cls, views: dict[str, ViewClassifier], holdout: pa.Table
    ) -> "TwoViewClassifier":
        """Fit the blend weights on the holdout set, starting from a prior that treats the views as independent."""
        labels = holdout["label"].to_numpy()
        base_odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
        prior_weights = np.append(np.ones(len(views)), -np.log(base_odds))
        view_log_odds = np.column_stack(
            [views[view].log_odds(holdout[view]) for view in VIEWS]
        )
        return cls(
            views,
            fit_logistic(
                SparseMatrix.from_dense(view_log_odds),
                labels,
                _CALIBRATION_L2_PENALTY,
                prior_weights,
            ),
        )

    def probabilities(self, feature_sets: dict[str, pa.ListArray]) -> list[np.ndarray]:
        """Return the positive-class probabilities from the ensemble, followed by those from each view."""
        view_log_odds = [
            self.views[view].log_odds(feature_sets[view]) for view in VIEWS
        ]
        return [
            sigmoid(log_odds)
            for log_odds in (
                predict_log_odds(np.column_stack(view_log_odds), self.blend),
                *view_log_odds,
            )
        ]


def _input_columns(config: CoTrainingConfig) -> dict[str, Column]:
    categories = {
        f"category_{i}": F.col(name).cast("string")
        for i, name in enumerate(config.metadata)
    }
    return {"text": F.col("text"), **categories}


def _extract_view_features(batch: pa.RecordBatch) -> dict[str, pa.ListArray]:
    return extract_view_features(
        batch["text"],
        [batch[name] for name in batch.schema.names if name.startswith("category_")],
    )


def _with_labels(
    documents: DataFrame,
    labels: DataFrame,
    targets: Sequence[str],
    config: CoTrainingConfig,
) -> DataFrame:
    """Return the classifier inputs with a ``held_back`` holdout flag and, for a bounded sample, a ``labels`` array."""
    label_cols = [
        F.when(F.col(target).isin(0, 1), F.col(target).cast("int"))
        for target in targets
    ]
    consistent_labels = F.array(
        *(F.when(F.min(label) == F.max(label), F.min(label)) for label in label_cols)
    )
    valid_labels_df = (
        labels.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(consistent_labels.alias("labels"))
    )
    valid_labels_df = valid_labels_df.filter(F.exists("labels", F.isnotnull)).join(
        documents.select("doc_id").distinct(), "doc_id"
    )
    sample_df = materialise(
        bounded_sample(valid_labels_df, config.max_labelled, config.seed), "labels"
    )
    inputs_df = documents.select(
        "doc_id",
        *(column.alias(name) for name, column in _input_columns(config).items()),
    )
    # Split by text hash so that duplicates of a training document cannot leak into the calibration set.
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_HOLDOUT_MODULUS)) == 0
    return inputs_df.join(F.broadcast(sample_df), "doc_id", "left").withColumn(
        "held_back", is_holdout
    )


def _featurise(
    df: DataFrame, selected_features: dict[str, np.ndarray] | None = None
) -> DataFrame:
    def filter_features(
        feature_sets: pa.ListArray, features: np.ndarray
    ) -> pa.ListArray:
        values, offsets = from_lists(feature_sets)
        is_selected = np.isin(values, features, kind="table")
        return to_lists(values[is_selected], lengths_to_offsets(is_selected)[offsets])

    def featurise_batch(batch: pa.RecordBatch) -> Columns:
        feature_sets = _extract_view_features(batch)
        features = (
            (
                filter_features(feature_sets[view], selected_features[view])
                if selected_features
                else feature_sets[view]
            )
            for view in VIEWS
        )
        return batch["doc_id"], batch["labels"], batch["held_back"], *features

    schema = f"doc_id bigint, labels array<int>, held_back boolean, {_FEATURES_SCHEMA}"
    return map_slices(df, "text", featurise_batch, schema)


def _select_features(training_df: DataFrame, view: str) -> np.ndarray:
    """Select the features associated with ``label``, using a G-test whose threshold grows with the row count.

    Features are 22-bit hashes, which bounds the size of the result.
    """

    def log_likelihood(n_positive: Column, n_rows: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / n_rows)).otherwise(0)
            for count in (n_positive, n_rows - n_positive)
        )

    total_rows, total_positive = map(
        F.lit, training_df.selectExpr("count(*)", "count_if(label = 1)").first()
    )
    n_rows, n_positive = F.count("*"), F.sum("label")
    split_log_likelihood = log_likelihood(n_positive, n_rows) + log_likelihood(
        total_positive - n_positive, total_rows - n_rows
    )
    significant_df = (
        training_df.select(F.explode(view).alias("feature"), "label")
        .groupBy("feature")
        .agg(
            (split_log_likelihood - log_likelihood(total_positive, total_rows)).alias(
                "gain"
            )
        )
        .filter(F.col("gain") > 0.75 * F.log1p(total_rows))
    )
    return np.sort(significant_df.select("feature").toArrow()["feature"].to_numpy())


def _pseudo_labels(
    unlabelled_df: DataFrame, views: dict[str, ViewClassifier], confidence: float
) -> DataFrame:
    """Emit a pseudo-label for a ``learner`` view where the other is confident, unless it confidently disagrees."""
    log_odds_threshold = np.log(confidence / (1 - confidence))

    def generate_pseudo_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            log_odds = {view: views[view].log_odds(batch[view]) for view in VIEWS}
            for teacher, learner in (VIEWS, VIEWS[::-1]):
                sign = np.sign(log_odds[teacher])
                is_accepted = (sign * log_odds[teacher] >= log_odds_threshold) & (
                    sign * log_odds[learner] > -log_odds_threshold
                )
                labels = (sign[is_accepted] > 0).astype(np.int32)
                yield *batch.filter(is_accepted).columns, labels, [learner] * len(
                    labels
                )

    schema = f"doc_id bigint, {_FEATURES_SCHEMA}, label int, learner string"
    return map_partitions(
        unlabelled_df.select("doc_id", *VIEWS), generate_pseudo_labels, schema
    )


def _co_train_target(
    examples_df: DataFrame, features: dict[str, np.ndarray], config: CoTrainingConfig
) -> TwoViewClassifier:
    columns = ["doc_id", *VIEWS, "label"]
    distinct_df = (
        examples_df.filter("label IS NOT NULL").select(*columns, "held_back").distinct()
    )
    labelled = bounded_sample(distinct_df, config.max_labelled, config.seed).toArrow()
    holdout = labelled.filter(pc.field("held_back"))
    training_sets = dict.fromkeys(
        VIEWS, labelled.filter(~pc.field("held_back")).select(columns)
    )

    def fit_views() -> dict[str, ViewClassifier]:
        return {
            view: ViewClassifier.fit(view, features[view], training_sets[view], holdout)
            for view in VIEWS
        }

    views = fit_views()
    for round_index in range(config.exchanges):
        candidates_df = _pseudo_labels(
            examples_df.filter("label IS NULL"), views, config.confidence
        )
        pseudo_labelled = bounded_sample(
            candidates_df, config.max_pseudo_labels, config.seed + round_index
        ).toArrow()
        for view, existing in training_sets.items():
            is_new = (pc.field("learner") == view) & ~pc.field("doc_id").isin(
                existing["doc_id"]
            )
            training_sets[view] = pa.concat_tables(
                [
                    existing,
                    pseudo_labelled.filter(is_new)
                    .select(columns)
                    .cast(existing.schema),
                ]
            )
        views = fit_views()
    return TwoViewClassifier.fit(views, holdout)


def co_train(
    documents: DataFrame,
    labels: DataFrame,
    targets: Sequence[str],
    config: CoTrainingConfig = CoTrainingConfig(),
) -> dict[str, TwoViewClassifier]:
    """Train a classifier for each of the binary ``targets`` columns in ``labels``, joined to documents on ``doc_id``.

    Texts are read twice: first the labelled ones for feature selection, then all of them to build the compact feature
    table used by the co-training rounds. Labels that are null, not 0 or 1, conflicting or without a matching document
    are ignored. Labels and labelled rows are deduplicated so that duplicates cannot dominate the sample. With no
    labels, a classifier always predicts 0.5.
    """
    inputs_df = _with_labels(documents, labels, targets, config)
    training_df = materialise(
        _featurise(inputs_df.filter("labels IS NOT NULL AND NOT held_back")).distinct(),
        "training",
    )

    def with_target_label(df: DataFrame, target: str) -> DataFrame:
        return df.withColumn("label", F.get("labels", targets.index(target)))

    features = {
        target: {
            view: _select_features(
                with_target_label(training_df, target).dropna(subset="label"), view
            )
            for view in VIEWS
        }
        for target in targets
    }
    selected_features = {
        view: np.concatenate([by_view[view] for by_view in features.values()])
        for view in VIEWS
    }
    examples_df = materialise(_featurise(inputs_df, selected_features), "features")
    return {
        target: _co_train_target(
            with_target_label(examples_df, target), features[target], config
        )
        for target in targets
    }


def classify(
    documents: DataFrame,
    classifiers: dict[str, TwoViewClassifier],
    config: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Add positive-class probabilities as ``<target>_score`` and, for each view, ``<target>_<view>_score``."""

    def score_batch(batch: pa.RecordBatch) -> Columns:
        feature_sets = _extract_view_features(batch)
        return [
            scores
            for classifier in classifiers.values()
            for scores in classifier.probabilities(feature_sets)
        ]

    prefixes = [
        prefix
        for target in classifiers
        for prefix in (target, *(f"{target}_{view}" for view in VIEWS))
    ]
    return with_computed_columns(
        documents,
        _input_columns(config),
        score_batch,
        ", ".join(f"{prefix}_score double" for prefix in prefixes),
    )


def score_quality_and_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Score every document for the ``quality`` and ``toxic`` labels, and add a ``keep`` flag.

    A document is kept if its quality score is at least 0.5 and its toxicity score is at most 0.5, so with no labels
    every document is kept. Null texts and metadata are treated as empty, and long texts are not truncated. Rows with a
    null ID are scored as unlabelled, and duplicate rows get identical results. Empty input gives empty output. Other
    columns pass through, but any with the same name as an output column are overwritten.
    """
    scored_df = classify(
        documents, co_train(documents, labels, ("quality", "toxic"), config), config
    )
    return scored_df.withColumn(
        "keep", (F.col("quality_score") >= 0.5) & (F.col("toxic_score") <= 0.5)
    )
