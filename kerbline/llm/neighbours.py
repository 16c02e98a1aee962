"""Largest-inner-product search over randomly rotated one-bit codes.

See Gao and Long, "RaBitQ: Quantizing High-Dimensional Vectors with a Theoretical Error Bound for Approximate Nearest
Neighbor Search" (2024). A vector's code is the signs of its offset from the centre, after a random rotation. With two
scalars, the code gives an unbiased estimate of any inner product and a bound on its error.

Queries meet only codes. The best estimates are scored exactly first, which gives each query a floor. Then only the
vectors whose upper bound reaches a floor are fetched and scored.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.batches import Columns, map_partitions, materialise, top_n_per_group
from kerbline.llm.ragged import (
    from_binary,
    from_lists,
    parent_indices,
    run_offsets,
    to_binary,
    to_lists,
)
from kerbline.session import get_parallelism

_CODES_SCHEMA = "vec_id bigint, code binary, scale double, error double, tail double"
_CANDIDATES_SCHEMA = "block int, vec_id bigint, askers array<smallint>"
_ESTIMATES_SCHEMA = "block int, asker smallint, vec_id bigint, estimate double"
_TILE_KEYS = ["block", "group"]
_SCORES_SCHEMA = "query_id bigint, vec_id bigint, score double"
# For each neighbour that is wanted, so many of the best estimates are scored to find a floor.
_TRIALS = 3
_QUERY_CHUNK_SIZE = 128
_CODE_CHUNK_SIZE = 2_048
_MAX_BLOCK_QUERIES = 1 << 13


@dataclass(frozen=True)
class OneBitIndex:
    """``vectors`` holds ``(vec_id, embedding)`` for each of ``size`` vectors, and ``codes`` what stands for them."""

    vectors: DataFrame
    codes: DataFrame
    size: int
    centre: np.ndarray
    rotation: np.ndarray


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    embedding = F.col("embedding")
    is_finite = F.forall(embedding, lambda value: F.abs(value) < math.inf)
    return (
        vectors.filter(
            F.col("vec_id").isNotNull()
            & is_finite
            & F.exists(embedding, lambda value: value != 0)
        )
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.max(embedding).cast("array<double>").alias("embedding"))
    )


def _to_matrix(embeddings: pa.ListArray, width: int) -> np.ndarray:
    """The vectors as rows of ``width`` components. Those that a vector lacks are zero."""
    values, offsets = from_lists(embeddings)
    rows = parent_indices(offsets)
    columns = np.arange(len(values)) - offsets[rows]
    matrix = np.zeros((len(embeddings), width))
    inside = columns < width
    matrix[rows[inside], columns[inside]] = values[inside]
    return matrix


def _tail_norms(embeddings: pa.ListArray, width: int) -> np.ndarray:
    """The length of what each vector has beyond ``width`` components."""
    values, offsets = from_lists(embeddings)
    rows = parent_indices(offsets)
    beyond = np.arange(len(values)) - offsets[rows] >= width
    return np.sqrt(np.bincount(rows[beyond], values[beyond] ** 2, len(embeddings)))


def _normalise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors and lengths. A zero vector stays zero."""
    lengths = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(lengths > 0, lengths, 1)[:, None], lengths


def quantise(
    vectors: np.ndarray, centre: np.ndarray, rotation: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Packed sign bits, and for each vector a ``scale`` and an ``error``.

    For a unit query q, ``q @ centre + scale * (q @ rotation @ signs)`` estimates the inner product, with a standard
    deviation of ``error`` at most.
    """
    directions, lengths = _normalise(vectors - centre)
    rotated = directions @ rotation
    bits = rotation.shape[1]
    alignment = np.where(lengths > 0, np.abs(rotated).sum(axis=1) / math.sqrt(bits), 1)
    error = lengths * np.sqrt(np.maximum(alignment**-2 - 1, 0) / (bits - 1))
    return (
        np.packbits(rotated > 0, axis=1),
        lengths / (alignment * math.sqrt(bits)),
        error,
    )


def build_index(
    vectors: DataFrame, code_bits: int = 256, seed: int = 42, max_width: int = 4_096
) -> OneBitIndex:
    """Index every row of ``(vec_id, embedding)``. A code has ``code_bits`` bits, or one per component if that is more.

    Codes cover the components that 99 in 100 vectors have, up to ``max_width``. What a longer vector has beyond them is
    bounded exactly by its length, so it is found like any other and widens nothing. Shorter ones are padded with zeros.

    Rows without an id take no part, nor do vectors that are null, empty or zero or hold a null or non-finite
    component. An id that repeats counts once, with its greatest vector. No rows give an empty index. Other columns are
    ignored.
    """
    usable = materialise(_clean_vectors(vectors), "vectors")
    size, usual = usable.agg(
        F.count("*"), F.percentile_approx(F.size("embedding"), 0.99)
    ).first()
    width = min(usual or 1, max_width)
    sums = (
        usable.select(F.posexplode(F.slice("embedding", 1, width)))
        .groupBy("pos")
        .agg(F.sum("col"))
        .collect()
    )
    centre = np.array([total / size for _, total in sorted(sums)] or [0.0])
    bits = 8 * math.ceil(max(code_bits, width) / 8)
    rotation = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((bits, width))
    ).Q.T

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            codes, scale, error = quantise(
                _to_matrix(batch["embedding"], width), centre, rotation
            )
            packed = to_binary(
                codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1]
            )
            yield batch["vec_id"], packed, scale, error, _tail_norms(
                batch["embedding"], width
            )

    return OneBitIndex(
        usable,
        materialise(map_partitions(usable, encode, _CODES_SCHEMA), "codes"),
        size,
        centre,
        rotation,
    )


@dataclass(frozen=True)
class _BlockSearcher:
    """What a task does with a numbered block of queries, and with some codes or vectors."""

    centre: np.ndarray
    rotation: np.ndarray
    k: int
    deviations: float

    def _bounds(
        self, queries: pa.StructArray, codes: pa.StructArray, deviations: float
    ) -> Iterator[np.ndarray]:
        """Upper bounds of the inner products, a few queries at a time. That of a query with itself is not a number."""
        signs = (
            np.unpackbits(from_binary(codes.field("code"))[0])
            .reshape(len(codes), -1)
            .astype(np.float32)
            * 2
            - 1
        )
        ids, scale, error, tails = (
            codes.field(name).to_numpy()
            for name in ("vec_id", "scale", "error", "tail")
        )
        for first in range(0, len(queries), _QUERY_CHUNK_SIZE):
            part = queries[first : first + _QUERY_CHUNK_SIZE]
            vectors = _to_matrix(part.field("embedding"), len(self.centre))
            directions, lengths = _normalise(vectors)
            bounds = (directions @ self.rotation).astype(
                np.float32
            ) @ signs.T * scale + deviations * error
            bounds = (
                bounds * lengths[:, None] + (vectors * self.centre).sum(axis=1)[:, None]
            )
            bounds[:, tails > 0] += np.outer(
                _tail_norms(part.field("embedding"), len(self.centre)), tails[tails > 0]
            )
            bounds[part.field("vec_id").to_numpy()[:, None] == ids] = np.nan
            yield bounds

    def likeliest(
        self, block: int, queries: pa.StructArray, shard: pa.StructArray
    ) -> Iterator[Columns]:
        """Each query's best estimates in a shard. A query goes by its place in the block."""
        ids, losses, wanted = (
            np.zeros((len(queries), 0), np.int64),
            np.zeros((len(queries), 0)),
            _TRIALS * self.k,
        )
        for codes in _pieces(shard):
            kept, best = min(wanted, len(codes)), []
            for estimates in self._bounds(queries, codes, deviations=0):
                places = np.argpartition(-estimates, kept - 1)[:, :kept]
                best.append(
                    (
                        codes.field("vec_id").to_numpy()[places],
                        -np.take_along_axis(estimates, places, axis=1),
                    )
                )
            ids, losses = (
                np.hstack([old, np.vstack(new)])
                for old, *new in zip((ids, losses), *best, strict=True)
            )
            places = np.argsort(losses)[:, :wanted]
            ids, losses = (
                np.take_along_axis(values, places, axis=1) for values in (ids, losses)
            )
        askers, places = np.nonzero(~np.isnan(losses))
        yield np.full(len(askers), block), askers, ids[askers, places], -losses[
            askers, places
        ]

    def candidates(
        self, block: int, queries: pa.StructArray, shard: pa.StructArray
    ) -> Iterator[Columns]:
        """The vectors whose bound reaches the ``floor`` of some queries, with the places of those in the block."""
        floors = np.split(
            queries.field("floor").to_numpy(),
            range(_QUERY_CHUNK_SIZE, len(queries), _QUERY_CHUNK_SIZE),
        )
        for codes in _pieces(shard):
            bounds = zip(
                self._bounds(queries, codes, self.deviations), floors, strict=True
            )
            found, askers = np.nonzero(
                np.vstack([upper >= floor[:, None] for upper, floor in bounds]).T
            )
            offsets = run_offsets(found)
            vec_ids = codes.field("vec_id").take(found[offsets[:-1]])
            yield np.full(len(vec_ids), block), vec_ids, to_lists(
                askers.astype(np.int16), offsets
            )

    def nearest(
        self, _block: int, queries: pa.StructArray, candidates: pa.StructArray
    ) -> Iterator[Columns]:
        """Each query's ``k`` best candidates by their exact scores, among those that reach its ``floor``."""
        ids = candidates.field("vec_id").to_numpy()
        width = len(self.centre)
        asking = queries.field("embedding")
        embeddings = candidates.field("embedding")
        own = _to_matrix(asking, width)
        vectors = _to_matrix(embeddings, width)
        has_tail = _tail_norms(embeddings, width) > 0
        (askers, offsets), floors = (
            from_lists(candidates.field("askers")),
            queries.field("floor").to_numpy(),
        )
        order = np.argsort(askers, kind="stable")
        found = []
        starts = run_offsets(askers[order])[:-1]
        for query, rows in zip(
            askers[order[starts]],
            np.split(parent_indices(offsets)[order], starts[1:]),
            strict=True,
        ):
            # A matrix product could round equal vectors differently, and so break their tie.
            scores = (vectors[rows] * own[query]).sum(axis=1)
            for at in np.flatnonzero(has_tail[rows]):
                one, other = (
                    np.asarray(vector.values)[width:]
                    for vector in (asking[query], embeddings[rows[at]])
                )
                scores[at] += (one[: len(other)] * other[: len(one)]).sum()
            best = np.lexsort((ids[rows], -scores))[
                : min(self.k, np.count_nonzero(scores >= floors[query]))
            ]
            found.append((np.full(len(best), query), ids[rows[best]], scores[best]))
        places, vec_ids, scores = map(np.concatenate, zip(*found, strict=True))
        yield queries.field("vec_id").take(places), vec_ids, scores


def _pieces(shard: pa.StructArray) -> Iterator[pa.StructArray]:
    return (
        shard[first : first + _CODE_CHUNK_SIZE]
        for first in range(0, len(shard), _CODE_CHUNK_SIZE)
    )


def _hash_bucket(groups: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")


def _collect_groups(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Each group, which is of bounded size, as one row with a list in the order of ``vec_id``."""
    member = F.struct("vec_id", *rows.drop("vec_id", *keys).columns)
    return rows.groupBy(*keys).agg(F.sort_array(F.collect_list(member)).alias(name))


def _repartition_by_tile(rows: DataFrame) -> DataFrame:
    return rows.repartition(get_parallelism(rows.sparkSession), *_TILE_KEYS)


def _meet(
    blocks: DataFrame,
    groups: DataFrame,
    n_groups: int,
    kernel: Callable[..., Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """The kernel's columns for the ``members`` of each ``block`` and ``group``, with the ``queries`` of that block."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for tile in (tile for batch in batches for tile in batch.to_struct_array()):
            yield from kernel(
                tile["block"].as_py(), tile["queries"].values, tile["members"].values
            )

    copies = blocks.withColumn(
        "group", F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1)))
    )
    return map_partitions(
        _repartition_by_tile(groups).join(
            _repartition_by_tile(copies).hint("merge"), _TILE_KEYS
        ),
        apply,
        schema,
    )


def _score_candidates(
    candidates: DataFrame,
    blocks: DataFrame,
    index: OneBitIndex,
    search: _BlockSearcher,
    size: int,
) -> DataFrame:
    """Fetch the candidates' vectors, and score them in groups that hold about ``size`` numbers."""
    candidates = materialise(candidates, "candidates")
    numbers = candidates.groupBy("block").agg(
        F.sum(F.size("askers") + len(index.centre)).alias("numbers")
    )
    n_groups = (numbers.agg(F.max("numbers")).first()[0] or 0) // size + 1
    fetched = candidates.join(index.vectors, "vec_id").withColumn(
        "group", _hash_bucket(n_groups)
    )
    return _meet(
        blocks,
        _collect_groups(_repartition_by_tile(fetched), _TILE_KEYS, "members"),
        n_groups,
        search.nearest,
        _SCORES_SCHEMA,
    )


def search_index(
    index: OneBitIndex,
    queries: DataFrame,
    k: int = 20,
    deviations: float = 3.0,
    tile_components: int = 1 << 19,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)`` of the ``k`` vectors with the largest inner product found for each query.

    Scores are exact, in double precision; ties go to the smaller ``vec_id``. A true neighbour is missed only if its
    estimate is too low by more than ``deviations`` standard deviations. A query never finds its own id, and finds all
    others if there are fewer than ``k``. Queries ``(vec_id, embedding)`` are cleaned as ``build_index`` describes.

    Each block of queries meets each shard of codes, both as large as about ``tile_components`` doubles. A vector is
    sent only to the blocks for which it is a candidate.
    """
    search = _BlockSearcher(index.centre, index.rotation, k, deviations)
    queries = materialise(_clean_vectors(queries), "queries")
    (width, bits), cores = (
        index.rotation.shape,
        queries.sparkSession.sparkContext.defaultParallelism,
    )
    tile_rows = min(max(tile_components // width, 1), _MAX_BLOCK_QUERIES)
    n_blocks = queries.count() // tile_rows + 1
    n_shards = max(
        index.size * (bits // 64 + 4) // tile_components + 1, cores // n_blocks
    )
    shards = _collect_groups(
        index.codes.withColumn("group", _hash_bucket(n_shards)), ["group"], "members"
    )
    shards = shards.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )

    def in_blocks(floored: DataFrame) -> DataFrame:
        return _collect_groups(
            floored.withColumn("block", _hash_bucket(n_blocks)), ["block"], "queries"
        )

    def ranked(scores: DataFrame) -> DataFrame:
        return top_n_per_group(
            scores, ["query_id"], [F.desc("score"), F.asc("vec_id")], k
        )

    blocks = in_blocks(queries.withColumn("floor", F.lit(-math.inf)))
    estimates = _meet(blocks, shards, n_shards, search.likeliest, _ESTIMATES_SCHEMA)
    trials = top_n_per_group(
        estimates,
        ["block", "asker"],
        [F.desc("estimate"), F.asc("vec_id")],
        _TRIALS * k,
    )
    trials = trials.groupBy("block", "vec_id").agg(
        F.collect_list("asker").alias("askers")
    )
    first = materialise(
        ranked(_score_candidates(trials, blocks, index, search, tile_components)),
        "neighbours",
    )

    floors = first.filter(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS floor"
    )
    blocks = in_blocks(
        queries.join(floors, "vec_id", "left").fillna({"floor": -math.inf})
    )
    candidates = _meet(blocks, shards, n_shards, search.candidates, _CANDIDATES_SCHEMA)
    found = (
        _score_candidates(candidates, blocks, index, search, tile_components)
        .union(first.drop("rank"))
        .distinct()
    )
    return ranked(found).select("query_id", "rank", "vec_id", "score")
