"""Exact BM25 ranking of a corpus for a set of queries, using integer scores and posting lists in blocks of similar documents.

The inverted index is built once, per shard, so even the most frequent term has short posting lists. Queries are
partitioned into batches, and a join on the term gives each batch the lists it needs. The lists for one batch and one
shard form a tile (see ``posting_blocks``), and the tiles are materialised. A quick first pass over all tiles finds a
lower bound on each query's k-th best score. A second pass scores only the blocks whose summaries allow that score.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.batches import (
    Columns,
    map_groups,
    map_partitions,
    map_slices,
    materialise,
    with_unique_id,
    top_n_per_group,
)
from kerbline.llm.posting_blocks import BlockedTile, Tile
from kerbline.llm.ragged import (
    from_binary,
    from_lists,
    lengths_to_offsets,
    parent_indices,
    run_offsets,
    to_binary,
    to_lists,
)
from kerbline.llm.term_counts import SHARD_ROWS, count_terms, iter_text_shards

# Sentinel term that never occurs in a text. Its posting list has every document in the shard, with ids, and lengths as counts.
_ALL_TERMS_KEY = ""
_POSTING_DTYPE = np.dtype([("document", "<u2"), ("count", "<u4")])
_POSTING_LISTS_SCHEMA = "shard bigint, term string, holders bigint, occurrences bigint, postings binary, doc_ids array<bigint>"
_TILES_SCHEMA = "batch int, shard bigint, doc_ids array<bigint>, " + ", ".join(
    f"{x} binary" for x in BlockedTile.columns()
)
# Maximum tile size (terms x documents). A shard is split into several tiles when a batch has very many terms.
_TILE_CELLS = 1 << 24


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters for term frequency saturation (k1) and document length normalisation (b)."""

    k1_tenths: int = 12
    b_percent: int = 75

    def length_percents(
        self, doc_lengths: np.ndarray, num_docs: int, total_tokens: int
    ) -> np.ndarray:
        relative_lengths = [
            self.b_percent * length * num_docs // total_tokens
            for length in doc_lengths.tolist()
        ]
        return 100 - self.b_percent + np.array(relative_lengths, np.int64)

    def impacts(
        self, term_freqs: np.ndarray, length_percents: np.ndarray
    ) -> np.ndarray:
        """Return the saturated term frequencies, in millionths."""
        return (
            1_000_000_000
            * term_freqs
            // (1_000 * term_freqs + self.k1_tenths * length_percents)
        )


def _pack_postings(
    doc_indices: np.ndarray, counts: np.ndarray, offsets: np.ndarray
) -> pa.BinaryArray:
    return to_binary(
        np.rec.fromarrays([doc_indices, counts], dtype=_POSTING_DTYPE), offsets
    )


def build_inverted_index(
    documents: DataFrame, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Materialise posting lists for ``(doc_id, text)``, one row per shard and term. The index is reusable across queries."""
    if shard_rows > 1 << 16:
        raise ValueError("a shard holds at most 65,536 documents")

    def build_posting_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard, rows in enumerate(
            iter_text_shards(batches, shard_rows), TaskContext.get().partitionId() << 32
        ):
            term_counts = count_terms(rows["text"], with_digits=True)
            if not (num_terms := len(term_counts.distinct)):
                continue
            offsets = run_offsets(term_counts.terms)
            shard_offsets = lengths_to_offsets([len(rows)])
            postings = _pack_postings(term_counts.texts, term_counts.counts, offsets)
            totals = np.add.reduceat(term_counts.counts, offsets[:-1])
            yield np.full(num_terms, shard), term_counts.distinct, np.diff(
                offsets
            ), totals, postings, pa.nulls(num_terms)
            doc_lengths = np.bincount(
                term_counts.texts, term_counts.counts, len(rows)
            ).astype(np.int64)
            postings = _pack_postings(np.arange(len(rows)), doc_lengths, shard_offsets)
            doc_ids = to_lists(rows["doc_id"], shard_offsets)
            yield [shard], [_ALL_TERMS_KEY], [np.count_nonzero(doc_lengths)], [
                doc_lengths.sum()
            ], postings, doc_ids

    return materialise(
        map_partitions(
            documents.select("doc_id", "text"),
            build_posting_lists,
            _POSTING_LISTS_SCHEMA,
        ),
        "posting-lists",
    )


def _tokenize_queries(queries: DataFrame) -> DataFrame:
    """Return one row per ``item_id`` that has terms, with its distinct ``terms`` and a unique ``query`` id."""

    def extract_terms(batch: pa.RecordBatch) -> Columns:
        term_counts = count_terms(batch["text"], with_digits=True)
        return batch["item_id"].take(term_counts.texts), term_counts.distinct.take(
            term_counts.terms
        )

    item_terms = map_slices(
        queries.select("item_id", "text"),
        "text",
        extract_terms,
        "item_id bigint, term string",
    )
    return with_unique_id(
        item_terms.groupBy("item_id").agg(F.collect_set("term").alias("terms")),
        "query",
        "query-terms",
    )


def _iter_shard_tiles(
    posting_lists: pa.RecordBatch, length_percents: np.ndarray, scoring: Bm25Params
) -> Iterator[tuple[int, int, Tile]]:
    """Yield ``(first document index, width in documents, tile)`` for a shard's posting lists, given rarest term first."""
    postings, offsets = from_binary(posting_lists["postings"], _POSTING_DTYPE)
    term_indices = parent_indices(offsets)
    doc_indices = postings["document"].astype(np.int64)
    impacts = scoring.impacts(
        postings["count"].astype(np.int64), length_percents[doc_indices]
    )
    width = max(_TILE_CELLS // max(len(posting_lists), 1), 1)
    for start in range(0, len(length_percents), width):
        in_tile = (doc_indices >= start) & (doc_indices < start + width)
        if in_tile.any():
            list_offsets = run_offsets(term_indices[in_tile])
            tile_terms = posting_lists.select(["queries", "weight"]).take(
                term_indices[in_tile][list_offsets[:-1]]
            )
            query_ids, term_offsets = from_lists(tile_terms["queries"])
            query_order = np.argsort(query_ids, kind="stable")
            query_offsets = run_offsets(query_ids[query_order])
            query_arrays = (
                query_ids[query_order][query_offsets[:-1]],
                parent_indices(term_offsets)[query_order],
                query_offsets,
            )
            posting_arrays = (
                tile_terms["weight"].to_numpy(),
                doc_indices[in_tile] - start,
                impacts[in_tile],
                list_offsets,
            )
            yield start, width, Tile(*query_arrays, *posting_arrays)


def _build_tiles(
    posting_lists: DataFrame, queries: DataFrame, scoring: Bm25Params, block_size: int
) -> DataFrame:
    num_docs, total_tokens = (
        posting_lists.filter(F.col("term") == _ALL_TERMS_KEY)
        .agg(F.sum("holders"), F.sum("occurrences"))
        .first()
    )
    query_terms = (
        queries.select(
            "batch",
            "query",
            F.explode(F.array_append("terms", _ALL_TERMS_KEY)).alias("term"),
        )
        .groupBy("batch", "term")
        .agg(F.collect_list("query").alias("queries"))
    )
    query_terms = materialise(query_terms, "asked-terms")
    idf = F.floor(1_000 * F.ln((2 * F.lit(num_docs) + 2) / (2 * F.sum("holders") + 1)))
    weights = (
        posting_lists.join(query_terms, "term", "left_semi")
        .groupBy("term")
        .agg(idf.alias("weight"))
    )
    weighted_terms = materialise(query_terms.join(weights, "term"), "term-weights")

    def build_group_tiles(table: pa.Table) -> Iterator[Columns]:
        is_sentinel = pc.equal(table["term"], _ALL_TERMS_KEY)
        (sentinel_row,) = table.filter(is_sentinel).to_pylist()
        length_percents = scoring.length_percents(
            np.frombuffer(sentinel_row["postings"], _POSTING_DTYPE)["count"],
            num_docs,
            total_tokens,
        )
        sorted_by_idf = table.filter(pc.invert(is_sentinel)).sort_by(
            [("weight", "descending"), ("term", "ascending")]
        )
        for term_lists in sorted_by_idf.combine_chunks().to_batches():
            for start, width, tile in _iter_shard_tiles(
                term_lists, length_percents, scoring
            ):
                tile_metadata = (
                    sentinel_row["batch"],
                    sentinel_row["shard"],
                    sentinel_row["doc_ids"][start : start + width],
                )
                yield [
                    [value]
                    for value in (
                        *tile_metadata,
                        *tile.in_blocks(block_size).to_bytes(),
                    )
                ]

    matched_lists = posting_lists.drop("holders", "occurrences").join(
        weighted_terms, "term"
    )
    return materialise(
        map_groups(matched_lists, ["batch", "shard"], build_group_tiles, _TILES_SCHEMA),
        "search-tiles",
    )


def _top_k_documents(tiles: DataFrame, k: int, stop_at_k: bool) -> DataFrame:
    """Return each query's top ``k`` among the documents that are scored in the tiles and meet its threshold in ``floors``."""

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for row in (
            record.as_py() for batch in batches for record in batch.to_struct_array()
        ):
            tile = BlockedTile.from_bytes(row)
            thresholds = dict(row["floors"] or ())
            hits = []
            doc_ids = pa.array(row["doc_ids"], pa.int64())
            id_ranks = pc.rank(doc_ids).to_numpy()
            for query_index, query_id in enumerate(tile.queries.tolist()):
                threshold = thresholds.get(query_id, 1)
                scored_docs, scores = tile.search(query_index, k, threshold, stop_at_k)
                top_k = np.lexsort((id_ranks[scored_docs], -scores))[
                    : min(k, np.count_nonzero(scores >= threshold))
                ]
                hits.append(
                    (np.full(len(top_k), query_id), scored_docs[top_k], scores[top_k])
                )
            query_ids, doc_indices, scores = map(
                np.concatenate, zip(*hits, strict=True)
            )
            yield query_ids, doc_ids.take(doc_indices), scores

    tile_hits = map_partitions(
        tiles, search_tiles, "query bigint, doc_id bigint, score bigint"
    )
    return top_n_per_group(
        tile_hits, ["query"], [F.desc("score"), F.asc_nulls_last("doc_id")], k
    )


def search_inverted_index(
    posting_lists: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scoring: Bm25Params | None = None,
    block_size: int = 8,
    batch_terms: int = 1 << 13,
) -> DataFrame:
    """Return ``item_id``, ``rank``, ``doc_id`` and ``score`` for the top ``k`` documents of each query.

    ``posting_lists`` is the output of ``build_inverted_index``. Queries have an ``item_id`` and a ``text``, and each
    distinct query term counts once. A term that occurs in ``df`` of the ``N`` documents with at least one term has the
    IDF weight ``floor(1000 * ln((N + 1) / (df + 0.5)))``. Only positive scores are returned. ``block_size`` and
    ``batch_terms`` (query terms per batch) only control how the work is partitioned.

    Null and empty texts have no terms, so they never match, as queries or as documents. Texts are never truncated. Ties
    are broken by ascending ``doc_id``, nulls last. Duplicate documents are counted and ranked separately. Queries with
    the same ``item_id``, including null, are merged into one query with the union of their terms. Empty input returns
    no rows. Other columns are ignored.
    """
    tokenized_queries = _tokenize_queries(queries)
    num_batches = math.ceil(
        (tokenized_queries.agg(F.sum(F.size("terms"))).first()[0] or 1) / batch_terms
    )
    tokenized_queries = tokenized_queries.withColumn(
        "batch", F.pmod(F.hash("item_id"), F.lit(num_batches))
    )
    tiles = _build_tiles(
        posting_lists, tokenized_queries, scoring or Bm25Params(), block_size
    )

    unbounded_tiles = tiles.withColumn(
        "floors", F.lit(None).cast("map<bigint, bigint>")
    )
    kth_scores = (
        _top_k_documents(unbounded_tiles, k, stop_at_k=True)
        .filter(F.col("rank") == k)
        .join(tokenized_queries, "query")
    )
    thresholds = kth_scores.groupBy("batch").agg(
        F.expr("map_from_entries(collect_list((query, score))) AS floors")
    )
    # Add shard to the join key to avoid skew: joining on batch alone could send all tiles of a batch to one task.
    thresholds = materialise(
        tiles.select("batch", "shard").distinct().join(thresholds, "batch"),
        "score-floors",
    )
    top_docs = _top_k_documents(
        tiles.join(thresholds, ["batch", "shard"], "left"), k, stop_at_k=False
    )
    return top_docs.join(tokenized_queries, "query").select(
        "item_id", "rank", "doc_id", "score"
    )
