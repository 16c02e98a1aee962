"""Per-line random forests.

MLlib trains one model per job, which does not scale to thousands of small models. Instead, lines are distributed across
tasks, and all of a line's trees are trained together on that line's examples (at most one per day).
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.stats import squared_error
from kerbline.models.forests import NUM_TREES
from kerbline.models.splits import SEED
from kerbline.operators.features import FEATURES, LABEL
from kerbline.session import get_parallelism

# Pickle this module by value, so executors need NumPy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Minimum number of bootstrap samples per leaf; tree depth is unlimited.
MIN_SAMPLES_LEAF = 3
_PREDICTION_SCHEMA = "line_id bigint, service_date date, avg_delay double, is_test boolean, prediction double"


def _find_best_splits(
    node_ids: np.ndarray, values: np.ndarray, labels: np.ndarray, min_leaf: int
) -> np.ndarray:
    """Return the gain (reduction in squared error) and threshold of each node's best split on one feature.

    Rows must be sorted by ``values`` in ascending order.
    """
    order = np.argsort(
        node_ids.astype(np.min_scalar_type(len(node_ids))), kind="stable"
    )
    node_ids = node_ids[order]
    values = values[order]
    labels = labels[order]
    sizes = np.bincount(node_ids)
    offsets = np.cumsum(sizes) - sizes
    left_count = np.arange(1, len(node_ids) + 1) - offsets[node_ids]
    right_count = sizes[node_ids] - left_count
    # Deviations from a node's mean sum to zero, so a single cumulative sum resets at every node boundary.
    left_sum = np.cumsum(labels - (np.bincount(node_ids, labels) / sizes)[node_ids])
    next_values = np.roll(values, -1)
    can_split = (np.minimum(left_count, right_count) >= min_leaf) & (
        next_values > values
    )
    gain = np.where(
        can_split,
        left_sum**2 * sizes[node_ids] / np.maximum(left_count * right_count, 1),
        0.0,
    )
    max_gain_indices = np.flatnonzero(
        ~(gain < np.maximum.reduceat(gain, offsets)[node_ids])
    )
    best = max_gain_indices[np.searchsorted(max_gain_indices, offsets)]
    midpoint = np.minimum(
        (values[best] + next_values[best]) / 2, np.nextafter(next_values[best], -np.inf)
    )
    return np.array([gain[best], np.where(gain[best] > 0, midpoint, np.inf)])


def fit_predict_forest(
    features: np.ndarray,
    labels: np.ndarray,
    sample_indices: np.ndarray,
    min_leaf: int = MIN_SAMPLES_LEAF,
) -> np.ndarray:
    """Fit one regression tree per row of ``sample_indices`` and return the mean prediction for every example.

    All trees are grown together, level by level. Every example is routed through every tree during training, so the
    trees are never stored.
    """
    num_trees = len(sample_indices)
    num_rows = len(labels)
    node_ids = np.repeat(np.arange(num_trees), num_rows).reshape(num_trees, num_rows)
    sample_features = features[sample_indices.ravel()]
    sample_labels = labels[sample_indices.ravel()]
    presorted = [
        (values.argsort(kind="stable"), np.sort(values)) for values in sample_features.T
    ]
    while True:
        sample_nodes = np.take_along_axis(node_ids, sample_indices, axis=1).ravel()
        splits = [
            _find_best_splits(
                sample_nodes[order], values, sample_labels[order], min_leaf
            )
            for order, values in presorted
        ]
        gains, thresholds = np.stack(splits, axis=1)
        best_feature = gains.argmax(axis=0)
        goes_right = (
            features[np.arange(num_rows), best_feature[node_ids]]
            > np.choose(best_feature, thresholds)[node_ids]
        )
        if not goes_right.any():
            leaf_means = np.bincount(sample_nodes, sample_labels) / np.bincount(
                sample_nodes
            )
            return (
                leaf_means[node_ids]
                .mean(axis=0)
                .clip(sample_labels.min(), sample_labels.max())
            )
        node_ids = np.unique(2 * node_ids + goes_right, return_inverse=True)[1].reshape(
            num_trees, num_rows
        )


def score_line_forests(
    split: DataFrame, trees: int = NUM_TREES, min_examples: int = 10, seed: int = SEED
) -> DataFrame:
    """Fit a forest on each line's training rows and return every example's ``prediction`` and the line's ``test_rmse``.

    Lines with fewer than ``min_examples`` examples are dropped.
    """

    def score_line(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.drop(columns="examples").sort_values("service_date")
        train_indices = np.flatnonzero(~pdf["is_test"].to_numpy())
        rng = np.random.default_rng([seed, int(pdf["line_id"].iloc[0]) % 2**64])
        features = np.column_stack([pdf.pop(name) for name in FEATURES]).astype(float)
        if not len(train_indices):
            return pdf.assign(prediction=np.nan)
        sample_indices = rng.choice(train_indices, (trees, len(train_indices)))
        return pdf.assign(
            prediction=fit_predict_forest(
                features, pdf[LABEL].to_numpy(), sample_indices
            )
        )

    line_window = Window.partitionBy("line_id")
    # Training is expensive relative to the data size, so repartition the lines across all cores. The second key adds
    # no groups, but without it Spark would reuse the input's few existing partitions by line.
    num_partitions = get_parallelism(split.sparkSession)
    test_error = squared_error(LABEL, F.when(F.col("is_test"), F.col("prediction")))
    return (
        split.withColumn("examples", F.count("*").over(line_window))
        .where(F.col("examples") >= min_examples)
        .repartition(num_partitions, "line_id", "examples")
        .groupBy("line_id", "examples")
        .applyInPandas(score_line, _PREDICTION_SCHEMA)
        .withColumn("test_rmse", F.sqrt(F.avg(test_error).over(line_window)))
    )
