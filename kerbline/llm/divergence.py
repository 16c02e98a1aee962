"""Per-language divergence between the term distributions of a corpus's sources, and each source's distinctive terms.

A *group* is a (language, source) pair, stored sparsely as sorted arrays of term ids and counts. Groups are compared
one vocabulary range at a time, so task size does not grow with the vocabulary or the source. A galloping search finds
the shared terms, the remaining entries occur on one side only, and all terms absent from both contribute equally.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.llm.batches import Columns, map_partitions, materialise, top_n_per_group
from kerbline.llm.ragged import from_lists, run_offsets
from kerbline.llm.term_counts import count_terms, iter_text_shards

GROUP_KEYS = ("lang", "source")
_PAIR_KEYS = ("lang", "source", "other", "mass", "other_mass")
_DISTANCE_COLUMNS = ("shared", "only_source", "only_other", "terms")
_COUNTS_SCHEMA = (
    "lang string, source string, term string, count bigint, documents bigint"
)
# Consecutive values per lane. Searches run sequentially within a lane and are vectorised across lanes.
_LANE = 32


def _smoothed_share(count_expr: str, mass_expr: str, smoothing: int) -> Column:
    """Return the smoothed count's share of the mass in integer parts per billion, plus one."""
    return F.expr(
        f"1 + CAST({count_expr} + {smoothing} AS decimal(20)) * 1000000000 DIV nullif({mass_expr}, 0)"
    )


def smoothed_shares(
    counts: np.ndarray | int, mass: int, smoothing: int
) -> np.ndarray | int:
    """Compute ``_smoothed_share`` for arrays, using long division because ``count * 10**9`` overflows for frequent terms."""
    quotients, remainders = 0, counts + smoothing
    for _ in range(3):
        digits, remainders = divmod(1_000 * remainders, mass)
        quotients = 1_000 * quotients + digits
    return 1 + quotients


def _galloping_search(
    targets: np.ndarray, values: np.ndarray, low: np.ndarray
) -> np.ndarray:
    """Return the first index from ``low`` whose value is >= each target, using exponential then binary search."""
    low, high, step = low.copy(), low.copy(), 1
    active = np.flatnonzero(high < len(values))
    while len(active := active[values[high[active]] < targets[active]]):
        low[active], high[active] = high[active] + 1, np.minimum(
            high[active] + step, len(values)
        )
        active = active[high[active] < len(values)]
        step = 2 * step
    active = np.arange(len(targets))
    while len(active := active[low[active] < high[active]]):
        middle = (low[active] + high[active]) // 2
        is_less = values[middle] < targets[active]
        low[active[is_less]], high[active[~is_less]] = (
            middle[is_less] + 1,
            middle[~is_less],
        )
    return low


def galloping_intersection(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the common values in each of two strictly ascending arrays.

    Each value of the shorter array is looked up in the longer one, resuming from the previous position, so the cost
    scales with the shorter array. See Bentley and Yao, "An Almost Optimal Algorithm for Unbounded Searching" (1976).
    """
    if len(left) > len(right):
        return galloping_intersection(right, left)[::-1]
    positions = np.empty(len(left), np.int64)
    cursors = np.zeros(len(left), np.int64)
    for step in range(min(_LANE, len(left))):
        targets = left[step::_LANE]
        positions[step::_LANE] = cursors = _galloping_search(
            targets, right, cursors[: len(targets)]
        )
    matches = np.flatnonzero(right[np.minimum(positions, len(right) - 1)] == left)
    return matches, positions[matches]


def _count_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for shard in iter_text_shards(batches):
        term_counts = count_terms(shard["text"], with_digits=False)
        langs, sources = (
            shard[name].dictionary_encode().indices.to_numpy().astype(np.int64)
            for name in GROUP_KEYS
        )
        _, first_rows, group_ids = np.unique(
            langs << 32 | sources, return_index=True, return_inverse=True
        )
        order = np.argsort(
            group_ids.astype(np.uint16)[term_counts.texts], kind="stable"
        )
        keys = (group_ids[term_counts.texts] << 32 | term_counts.terms)[order]
        key_offsets = run_offsets(keys)
        keys = keys[key_offsets[:-1]]
        counts = np.add.reduceat(term_counts.counts[order], key_offsets[:-1])
        group_columns = shard.select(GROUP_KEYS).take(first_rows[keys >> 32]).columns
        yield *group_columns, term_counts.distinct.take(
            keys & 0xFFFFFFFF
        ), counts, np.diff(key_offsets)


def _count_vocabulary_terms(texts: DataFrame, min_documents: int) -> DataFrame:
    """Return the ``count`` of each vocabulary term a group uses, with the term's id and language-wide count."""
    term_window = Window.partitionBy("lang", "term")
    return (
        map_partitions(texts, _count_shards, _COUNTS_SCHEMA)
        .repartition("lang", "term")
        .groupBy(*GROUP_KEYS, "term")
        .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
        .withColumn("row", F.monotonically_increasing_id())
        .withColumns(
            {
                f"lang_{name}": F.sum(name).over(term_window)
                for name in ("count", "documents")
            }
        )
        .withColumn("term_id", F.min("row").over(term_window))
        .filter(F.col("lang_documents") >= min_documents)
        .select(
            *GROUP_KEYS,
            "term",
            "term_id",
            "count",
            "lang_count",
            F.expr("row = term_id AS is_first"),
        )
    )


def _compute_group_totals(
    texts: DataFrame, counts: DataFrame, smoothing: int
) -> DataFrame:
    """Return each group with its language's ``vocabulary`` size and the smoothed totals ``mass`` and ``lang_mass``."""
    totals = counts.groupBy(*GROUP_KEYS).agg(
        F.sum("count").alias("total"), F.count_if("is_first").alias("terms")
    )
    groups = (
        texts.select(*GROUP_KEYS)
        .distinct()
        .join(totals, list(GROUP_KEYS), "left")
        .fillna(0)
    )
    lang_window = Window.partitionBy("lang")
    vocabulary_size = F.sum("terms").over(lang_window)
    return groups.select(
        *GROUP_KEYS,
        vocabulary_size.alias("vocabulary"),
        (F.col("total") + smoothing * vocabulary_size).alias("mass"),
        (F.sum("total").over(lang_window) + smoothing * vocabulary_size).alias(
            "lang_mass"
        ),
    )


def _pairwise_distances(
    counts: DataFrame, groups: DataFrame, smoothing: int, range_terms: int
) -> DataFrame:
    """Return the L1 distance for each ordered pair of a language's sources, broken down by which side uses a term."""

    def compute_partial_distance(
        key: tuple[pa.Scalar, ...], left: pa.Table, right: pa.Table
    ) -> pa.Table:
        pair = {
            name: value.as_py() for name, value in zip(_PAIR_KEYS, key, strict=False)
        }
        left_ids, right_ids, left_counts, right_counts = (
            from_lists(side[name].combine_chunks())[0]
            for name in ("ids", "counts")
            for side in (left, right)
        )
        p, p_absent = (
            smoothed_shares(count, pair["mass"], smoothing)
            for count in (left_counts, 0)
        )
        q, q_absent = (
            smoothed_shares(count, pair["other_mass"], smoothing)
            for count in (right_counts, 0)
        )
        left_idx, right_idx = galloping_intersection(left_ids, right_ids)
        diffs = (
            p[left_idx] - q[right_idx],
            np.delete(p, left_idx) - q_absent,
            np.delete(q, right_idx) - p_absent,
        )
        metrics = *(int(np.abs(diff).sum()) for diff in diffs), len(left_ids) + len(
            right_ids
        ) - len(left_idx)
        return pa.Table.from_pylist(
            [pair | dict(zip(_DISTANCE_COLUMNS, metrics, strict=True))]
        )

    term_range = F.pmod(
        F.hash("term"), F.ceil(F.col("vocabulary") / range_terms)
    ).alias("term_range")
    term_arrays = (
        counts.groupBy(*GROUP_KEYS, term_range)
        .agg(
            F.sort_array(F.collect_list(F.struct("term_id", "count"))).alias("entries")
        )
        .selectExpr(
            "lang",
            "source AS owner",
            "term_range",
            "entries.term_id AS ids",
            "entries.count AS counts",
        )
    )
    term_arrays = materialise(term_arrays, "term-arrays")
    other_groups = groups.selectExpr("lang", "source AS other", "mass AS other_mass")
    pairs = materialise(
        groups.join(other_groups, "lang").filter("source < other"), "source-pairs"
    )
    left, right = (
        term_arrays.withColumnRenamed("owner", side)
        .join(pairs, ["lang", side])
        .select(
            *(
                F.col(name).alias(name)
                for name in (*_PAIR_KEYS, "term_range", "ids", "counts")
            )
        )
        .groupBy(*_PAIR_KEYS, "term_range")
        for side in ("source", "other")
    )
    schema = ", ".join(
        [
            pairs.select(*_PAIR_KEYS).schema.toDDL(),
            *(f"{name} bigint" for name in _DISTANCE_COLUMNS),
        ]
    )
    partial_distances = left.cogroup(right).applyInArrow(
        compute_partial_distance, schema
    )
    totals = partial_distances.groupBy(*_PAIR_KEYS).agg(
        *(F.sum(name).alias(name) for name in _DISTANCE_COLUMNS)
    )
    absent_diff = F.zeroifnull(
        F.abs(
            _smoothed_share("0", "mass", smoothing)
            - _smoothed_share("0", "other_mass", smoothing)
        )
    )
    both_directions = "stack(2, source, other, only_source, only_other, other, source, only_other, only_source)"
    return (
        pairs.join(totals, list(_PAIR_KEYS), "left")
        .fillna(0)
        .withColumn("absent", (F.col("vocabulary") - F.col("terms")) * absent_diff)
        .selectExpr(
            "lang",
            "shared",
            f"{both_directions} AS (source, item, only_source, only_item)",
            "absent",
        )
        .withColumn("value", F.expr("shared + only_source + only_item + absent"))
    )


def audit_sources(
    documents: DataFrame,
    min_documents: int = 30,
    smoothing: int = 5,
    top_terms: int = 50,
    range_terms: int = 1 << 16,
) -> DataFrame:
    """For each ``lang`` and ``source``, rank the other sources by distance and list its most overrepresented terms.

    A language's vocabulary is the terms that occur in at least ``min_documents`` of its texts. Term shares are computed
    per group and per language in parts per billion, after adding ``smoothing`` to every count. All arithmetic is exact.

    * ``part`` is ``pair``: ``item`` is another source in the language, and ``value`` is the L1 distance between their
      shares. ``shared``, ``only_source``, ``only_item`` and ``absent`` break it down by which of the two use a term.
    * ``part`` is ``term``: ``item`` is one of the ``top_terms`` terms used by the source whose share most exceeds the
      language-wide share, and ``value`` is that excess.

    ``rank`` orders by descending value, with ties broken by ascending item in UTF-8 order. ``range_terms`` only affects
    how the work is partitioned. A null text, language or source is treated as empty, and groups with no terms still get
    distances. Texts are never truncated, duplicate rows are each counted, empty input gives empty output, and other
    columns are ignored.
    """
    texts = documents.select(
        *(F.coalesce(name, F.lit("")).alias(name) for name in (*GROUP_KEYS, "text"))
    )
    counts = materialise(_count_vocabulary_terms(texts, min_documents), "term-counts")
    groups = materialise(
        _compute_group_totals(texts, counts, smoothing), "source-masses"
    )
    counts = counts.join(groups, list(GROUP_KEYS))
    order = [F.desc("value"), F.asc("item")]

    excess = _smoothed_share("count", "mass", smoothing) - _smoothed_share(
        "lang_count", "lang_mass", smoothing
    )
    overrepresented = counts.select(
        *GROUP_KEYS, F.col("term").alias("item"), excess.alias("value")
    ).filter("value > 0")
    terms = top_n_per_group(overrepresented, GROUP_KEYS, order, top_terms).selectExpr(
        *GROUP_KEYS, "'term' AS part", "item", "value", "rank"
    )
    rank_columns = {
        "part": F.lit("pair"),
        "rank": F.row_number().over(Window.partitionBy(*GROUP_KEYS).orderBy(*order)),
    }
    pairs = _pairwise_distances(counts, groups, smoothing, range_terms).withColumns(
        rank_columns
    )
    return terms.unionByName(pairs, allowMissingColumns=True)
