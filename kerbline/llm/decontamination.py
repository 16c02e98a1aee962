"""Detect benchmark contamination in a corpus, including paraphrases and excerpts, using latent semantic analysis.

A randomised SVD of the TF-IDF vectors of all passages defines a shared latent space. A cosine similarity search in it
retrieves candidate spans for each item, which are then verified on their terms by longest common subsequence (LCS) and
answer matching. A short excerpt, or a paraphrase without the item's rare words, can score as low as unrelated text, so
an exact screen runs afterwards as a fallback. Each match records which of the two searches found it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.batches import (
    Columns,
    fingerprint,
    map_slices,
    materialise,
    with_unique_id,
)
from kerbline.llm.latent import (
    PASSAGE_TERMS,
    PASSAGE_STRIDE,
    LatentSpace,
    Passages,
    hashed_terms,
    randomised_svd,
)
from kerbline.llm.paraphrases import MatchRule, LcsPattern, answer_window_size
from kerbline.llm.ragged import (
    cuts,
    from_binary,
    lengths_to_offsets,
    run_offsets,
    to_lists,
)
from kerbline.llm.screening import CandidateFilter
from kerbline.llm.shards import SLICE_BYTES, map_shards

# Total SVD weight of the item passages relative to the corpus passages, so that the latent space separates the items.
_ITEM_WEIGHT = 4
# Approximate number of blocks searched per corpus scan. At the default block size they total 16 MB.
_BLOCKS_PER_BATCH = 64
_MAX_SCORES_PER_CHUNK = 1 << 20
_BLOCKS_SCHEMA = (
    "block int, item_ids array<bigint>, texts array<binary>, answers array<binary>"
)
_MATCH_FIELDS = (
    "item_id",
    "cosine",
    "lcs_share",
    "has_answer",
    "near_term",
    "found_by",
)
_MATCHES_SCHEMA = """row bigint, item_id bigint, cosine double, lcs_share double, has_answer boolean, near_term bigint,
    found_by string"""


@dataclass(frozen=True)
class RetrievalConfig:
    """Settings for retrieving and scoring matches."""

    rank: int = 128
    svd_passes: int = 1
    min_cosine: float = 0.35
    """Minimum cosine similarity to one of an item's passages for a corpus passage to be a candidate for that item."""
    block_terms: int = 1 << 16
    """Maximum number of benchmark terms that a task searches for at once, unless a single item has more."""
    rule: MatchRule = MatchRule()
    seed: int = 42


def _patterns(item: np.ndarray, answer: bytes) -> tuple[LcsPattern, LcsPattern]:
    """Build the LCS patterns for an item and its answer. An empty answer defaults to the last quarter of the item."""
    terms = item.tolist()
    return LcsPattern(terms), LcsPattern(
        np.frombuffer(answer, np.uint32).tolist() or terms[-math.ceil(len(terms) / 4) :]
    )


class _ItemBlockSearcher:
    """Searches for a block of benchmark items, using their passages as query vectors in the latent space."""

    def __init__(
        self, block: pa.StructScalar, space: LatentSpace, config: RetrievalConfig
    ):
        self._item_ids = block["item_ids"].as_py()
        self._space = space
        self._settings = config
        texts = block["texts"].values
        self._passages = Passages(texts)
        # Rescale so that a passage's cosine with itself is 1, however much of its norm the projection loses.
        embeddings = space.embed(self._passages)
        self._probes = embeddings / np.maximum(
            (embeddings**2).sum(axis=1, keepdims=True), 1e-12
        )

        items = [np.frombuffer(text, np.uint32) for text in texts.to_pylist()]
        self._patterns = list(map(_patterns, items, block["answers"].as_py()))
        answer_window_sizes = [
            answer_window_size(answer) for _, answer in self._patterns
        ]
        self._screen = CandidateFilter(
            items,
            list(map(space.columns.weights, items)),
            answer_window_sizes,
            config.rule,
        )

    def _near_passages(
        self, texts: pa.BinaryArray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the start positions of passages similar to an item's passage, packed as ``item << 32 | position``."""
        passages = Passages(texts)
        chunk_size = max(1, _MAX_SCORES_PER_CHUNK // len(self._probes))
        embeddings = self._space.embed(passages)
        positions = offsets[passages.text] + passages.start
        for start in range(0, len(embeddings), chunk_size):
            is_similar = (
                embeddings[start : start + chunk_size] @ self._probes.T
                >= self._settings.min_cosine
            )
            passage_indices, probe_indices = np.divmod(
                np.flatnonzero(is_similar), len(self._probes)
            )
            yield self._passages.text[probe_indices] << 32 | positions[
                start + passage_indices
            ]

    def _closest(
        self, texts: pa.BinaryArray, item_indices: list[int]
    ) -> Iterator[tuple[float, int]]:
        """For each text, yield the highest latent cosine with its item's passages and the best passage's offset."""
        passages = Passages(texts)
        embeddings = self._space.embed(passages)
        for text_embeddings, item in zip(
            np.split(embeddings, run_offsets(passages.text)[1:-1]),
            item_indices,
            strict=True,
        ):
            probes = self._probes[
                slice(*np.searchsorted(self._passages.text, [item, item + 1]))
            ]
            chunk_size = max(1, _MAX_SCORES_PER_CHUNK // len(probes))
            cosines = np.concatenate(
                [
                    (text_embeddings[i : i + chunk_size] @ probes.T).max(axis=1)
                    for i in range(0, len(text_embeddings), chunk_size)
                ]
            )
            yield float(cosines.max().clip(-1, 1)), int(
                cosines.argmax()
            ) * PASSAGE_STRIDE

    def matches(self, batch: pa.RecordBatch) -> list[tuple]:
        """Return the best verified match for each item in each text."""
        terms, offsets = from_binary(batch["terms"], np.uint32)
        candidates = {
            "cosine": self._screen.around(
                self._near_passages(batch["terms"], offsets), offsets, PASSAGE_TERMS
            ),
            "screen": self._screen.places(terms, offsets),
        }
        best_matches, found_by = {}, {}
        for method, item, text, start, stop in (
            (name, *span) for name in candidates for span in candidates[name]
        ):
            current_best = best_matches.get((text, item))
            if current_best and current_best[0] == (1, True):
                continue
            match = self._settings.rule.best_match(
                *self._patterns[item], terms[start:stop].tolist()
            )
            if match and (not current_best or match > current_best[0]):
                window_start = (
                    int(start - offsets[text]) // PASSAGE_STRIDE * PASSAGE_STRIDE
                )
                best_matches[text, item] = (
                    match,
                    window_start,
                    terms[offsets[text] + window_start : stop],
                )
                found_by.setdefault((text, item), method)
        row_ids = batch["row"].to_pylist()
        pairs = list(best_matches)
        results = []
        for start, stop in cuts(
            lengths_to_offsets([window.nbytes for *_, window in best_matches.values()]),
            SLICE_BYTES,
        ):
            chunk = pairs[start:stop]
            texts = pa.array(
                [best_matches[pair][2].tobytes() for pair in chunk], pa.binary()
            )
            closest = self._closest(texts, [item for _, item in chunk])
            for (text, item), (cosine, passage_offset) in zip(
                chunk, closest, strict=True
            ):
                (match, window_start, _), method = (
                    best_matches[text, item],
                    found_by[text, item],
                )
                results.append(
                    (
                        row_ids[text],
                        self._item_ids[item],
                        cosine,
                        *match,
                        window_start + passage_offset,
                        method,
                    )
                )
        return results


def _deduplicate_items(benchmark: DataFrame) -> DataFrame:
    def encode(batch: pa.RecordBatch) -> Columns:
        return (
            batch["item_id"],
            hashed_terms(batch["text"]),
            hashed_terms(batch["answer"]),
        )

    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items_df = benchmark.select(
        "item_id", "text", answer.cast("string").alias("answer")
    )
    encoded_df = map_slices(
        items_df, "text", encode, "item_id bigint, terms binary, answer binary"
    )
    return materialise(encoded_df.filter("length(terms) > 0").distinct(), "items")


def _iter_item_batches(items_df: DataFrame, block_terms: int) -> Iterator[DataFrame]:
    """Yield the deduplicated items in batches of blocks. Each block is a row with arrays of IDs, texts and answers."""

    def pack_blocks(table: pa.Table) -> pa.Table:
        sorted_table = table.sort_by(
            [(name, "ascending") for name in table.column_names]
        )
        ids, texts, answers = (
            sorted_table[name].combine_chunks()
            for name in ("item_id", "terms", "answer")
        )
        block_offsets = np.array(
            [
                0,
                *(
                    stop
                    for _, stop in cuts(from_binary(texts, np.uint32)[1], block_terms)
                ),
            ]
        )
        list_arrays = (
            to_lists(values, block_offsets) for values in (ids, texts, answers)
        )
        return pa.table(
            [np.arange(len(block_offsets) - 1, dtype=np.int32), *list_arrays],
            ["block", "item_ids", "texts", "answers"],
        )

    n_terms = (items_df.agg(F.sum(F.length("terms"))).first()[0] or 0) // np.dtype(
        np.uint32
    ).itemsize
    n_batches = math.ceil(n_terms / (_BLOCKS_PER_BATCH * block_terms))
    bucketed_df = items_df.withColumn(
        "wave", F.pmod(F.xxhash64(*items_df.columns), F.lit(n_batches))
    )
    for batch_id in range(n_batches):
        yield bucketed_df.filter(F.col("wave") == batch_id).groupBy(
            "wave"
        ).applyInArrow(pack_blocks, _BLOCKS_SCHEMA)


def _find_matches(
    blocks_df: DataFrame,
    corpus_df: DataFrame,
    space: LatentSpace,
    config: RetrievalConfig,
) -> DataFrame:
    def search_block(
        block: pa.StructScalar, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        for matches in filter(
            None, map(_ItemBlockSearcher(block, space, config).matches, batches)
        ):
            yield list(zip(*matches, strict=True))

    matches_df = map_shards(
        materialise(blocks_df, "blocks"),
        corpus_df.select("row", "terms"),
        search_block,
        _MATCHES_SCHEMA,
    )
    return materialise(matches_df, "matches")


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: RetrievalConfig = RetrievalConfig(),
) -> DataFrame:
    """Return ``(doc_id, fingerprint, contaminated, matches)`` for every ``(doc_id, text)`` row.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. Matching ignores case and punctuation. Each entry
    in ``matches`` has ``item_id``, the latent ``cosine``, ``lcs_share`` (the fraction of the item's terms that appear
    in order), ``has_answer``, ``near_term`` (the approximate term offset in the document) and ``found_by`` (``cosine``,
    or ``screen`` if only the exact screen found it). An item is listed if and only if ``config.rule`` accepts it
    somewhere in the document. Texts are read once and never shuffled.

    Documents and items can be of any length, and match nothing if they are null or have no terms. Null IDs are
    preserved. Ties go to the first location found, and nearby locations count as one. Duplicate documents get identical
    results, and items are deduplicated. An empty corpus gives no rows, and an empty benchmark marks every document as
    uncontaminated. Other columns are ignored.
    """

    def encode(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], batch["fingerprint"], hashed_terms(batch["text"])

    texts_df = documents.select("doc_id", fingerprint(), "text")
    encoded_df = map_slices(
        texts_df, "text", encode, "doc_id bigint, fingerprint binary, terms binary"
    )
    corpus_df = with_unique_id(encoded_df, "row", "terms")
    items_df = _deduplicate_items(benchmark)
    match_dfs = []
    if item_batches := list(_iter_item_batches(items_df, config.block_terms)):
        space = randomised_svd(
            items_df,
            corpus_df,
            _ITEM_WEIGHT,
            config.rank,
            config.svd_passes,
            config.seed,
        )
        match_dfs = [
            _find_matches(blocks_df, corpus_df, space, config)
            for blocks_df in item_batches
        ]
    matches_df = reduce(
        DataFrame.union,
        match_dfs,
        documents.sparkSession.createDataFrame([], _MATCHES_SCHEMA).limit(0),
    )

    best_match = F.max_by(
        F.struct(*_MATCH_FIELDS),
        F.struct("lcs_share", "has_answer", -F.col("near_term"), "cosine"),
    )
    per_item_df = matches_df.groupBy("row", "item_id").agg(best_match.alias("match"))
    per_row_df = per_item_df.groupBy("row").agg(
        F.sort_array(F.collect_list("match")).alias("matches")
    )
    return corpus_df.join(per_row_df, "row", "left").select(
        "doc_id",
        "fingerprint",
        F.col("matches").isNotNull().alias("contaminated"),
        F.coalesce("matches", F.array()).alias("matches"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: RetrievalConfig = RetrievalConfig(),
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all columns."""
    contaminated_df = (
        find_contamination(documents, benchmark, config)
        .filter("contaminated")
        .select("fingerprint")
        .distinct()
    )
    keyed_df = documents.select(fingerprint(), F.struct("*").alias("given"))
    return keyed_df.join(
        materialise(contaminated_df, "leaks"), "fingerprint", "left_anti"
    ).select("given.*")
