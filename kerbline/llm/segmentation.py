"""N-best SentencePiece segmentation of texts, and decoding of piece ids back to text.

A forward Viterbi pass computes the best score for every lattice node. A* then searches backwards from the end of the
text, using those scores as an exact heuristic, so complete paths are popped from the priority queue best first
(Nagata, "A Stochastic Japanese Morphological Analyzer Using a Forward-DP Backward-A* N-Best Search Algorithm", 1994).
"""

import heapq
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.batches import Columns, with_computed_columns
from kerbline.llm.lattice import Lattice, PieceVocabulary, pretokenize
from kerbline.llm.ragged import (
    from_binary,
    lengths_to_offsets,
    run_offsets,
    to_binary,
    to_lists,
)

# Scores are summed in fixed point with this unit, so ties are exact and rounding errors cannot affect the search.
_SCORE_UNIT = 2.0**-20
_NO_CHOICE = np.iinfo(np.int64).max
_SLICE_BYTES = 1 << 20
_ENCODED_SCHEMA = """ids array<int>, score double, round_trip boolean,
    alternatives array<struct<score: double, edits: array<struct<start: int, length: int, ids: array<int>>>>>"""


class _ViterbiLattice(Lattice):
    """A lattice with forward Viterbi scores.

    An arc's ``slack`` is the best score at its end node minus the best score that reaches that node through the arc.
    """

    def __init__(self, words: pa.Array, vocabulary: PieceVocabulary):
        super().__init__(words, vocabulary)
        piece_scores = np.rint(vocabulary.log_probs / _SCORE_UNIT).astype(np.int64)
        node_scores = self.forward(piece_scores, np.maximum)
        self.best_scores = node_scores[self.last]
        self.slack = (
            node_scores[self.end] - node_scores[self.start] - piece_scores[self.piece]
        )
        self.target_of = np.full(self.n_nodes, -1, np.int32)
        self.target_of[self.targets] = np.arange(len(self.targets))

        zero_slack_arcs = np.flatnonzero(self.slack == 0)
        best_arcs = zero_slack_arcs[run_offsets(self.end[zero_slack_arcs])[:-1]]
        path = self._trace_back(best_arcs)
        path_offsets = np.searchsorted(
            self.targets[path], np.append(self.first, self.n_nodes)
        )
        self.best_ids = to_lists(self.piece[best_arcs[path]], path_offsets)
        self.best_lengths = np.diff(path_offsets)

        alternative_slack = self.slack.copy()
        alternative_slack[best_arcs] = _NO_CHOICE
        min_alternative_slack = np.minimum.reduceat(
            alternative_slack, self.arc_offsets[:-1]
        )
        self.runner_up_loss = np.minimum.reduceat(
            min_alternative_slack[path], path_offsets[:-1]
        )

    def _trace_back(self, best_arcs: np.ndarray) -> np.ndarray:
        """Return the target indices on the best path of every word, in text order."""
        on_path = np.zeros(self.n_nodes, bool)
        targets = self.target_of[self.last]
        while len(targets):
            on_path[self.targets[targets]] = True
            targets = self.target_of[self.start[best_arcs[targets]]]
            targets = targets[targets >= 0]
        return self.target_of[on_path]

    def paths(self, word_codes: list[int]) -> Iterator[tuple[int, list[list[int]]]]:
        """Run backward A* over a word sequence, yielding each path's loss and per-word ids by ascending loss.

        A hypothesis is a partial path from a node to the end. Its loss is the sum of its slacks, which equals the best
        total score minus its own score and that node's Viterbi score. Ties go to the hypothesis nearest the start.
        """
        tiebreaker = count()
        heap = [
            (
                0,
                len(word_codes) - 1,
                int(self.last[word_codes[-1]]),
                next(tiebreaker),
                None,
            )
        ]
        while heap:
            loss, word_idx, node, _, suffix = heapq.heappop(heap)
            target = self.target_of[node]
            if target < 0 and word_idx == 0:
                ids = [[] for _ in word_codes]
                while suffix:
                    word_idx, piece, suffix = suffix
                    ids[word_idx].append(piece)
                yield loss, ids
                continue
            if target < 0:
                word_idx -= 1
                target = self.target_of[self.last[word_codes[word_idx]]]
            arcs = slice(self.arc_offsets[target], self.arc_offsets[target + 1])
            in_arcs = zip(
                self.slack[arcs].tolist(),
                self.start[arcs].tolist(),
                self.piece[arcs].tolist(),
                strict=True,
            )
            for slack, start, piece in in_arcs:
                heapq.heappush(
                    heap,
                    (
                        loss + slack,
                        word_idx,
                        start,
                        next(tiebreaker),
                        (word_idx, piece, suffix),
                    ),
                )


def _find_alternatives(
    lattice: _ViterbiLattice, word_codes: np.ndarray, best_score: float, limit: int
) -> list[dict]:
    """Return up to ``limit`` next-best segmentations of one text, as edits to the best segmentation.

    Only the ``limit`` words with the smallest runner-up loss are searched: changing one of them at a time already
    gives that many paths, none worse than any path that changes another word.
    """
    if not limit or not len(word_codes):
        return []
    losses = lattice.runner_up_loss[word_codes]
    kth = min(limit, len(word_codes)) - 1
    candidates = np.flatnonzero(losses <= np.partition(losses, kth)[kth])
    positions = np.sort(
        candidates[np.argsort(losses[candidates], kind="stable")[:limit]]
    )
    starts = lengths_to_offsets(lattice.best_lengths[word_codes])[positions].tolist()
    (_, best), *alternatives = islice(
        lattice.paths(word_codes[positions].tolist()), limit + 1
    )
    return [
        {
            "score": best_score - loss * _SCORE_UNIT,
            "edits": [
                (start, len(old), new)
                for start, old, new in zip(starts, best, ids, strict=True)
                if new != old
            ],
        }
        for loss, ids in alternatives
    ]


def _decode(ids: pa.ListArray, vocabulary: PieceVocabulary) -> pa.BinaryArray:
    data, piece_offsets = from_binary(
        vocabulary.surfaces.take(ids.flatten()).fill_null(b"")
    )
    texts = to_binary(
        data,
        piece_offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
    )
    return pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts
    )


def encode_n_best(
    documents_df: DataFrame, model_path: str, n_best: int = 5
) -> DataFrame:
    """Add the ``n_best`` most probable segmentations of each full ``text``, without a shuffle.

    ``ids`` and ``score`` (a natural log probability) describe the best segmentation, and ``round_trip`` indicates
    whether it decodes back to the text. ``alternatives`` holds the rest in rank order, each as a score and a list of
    edits to ``ids``; ``explode_segmentations`` expands them into full id arrays. No Unicode normalisation is applied.
    A character with no piece falls back to byte pieces, or to unknown ids if the model has none.

    A null or empty text has no ids, score 0 and no alternatives; a short text may have fewer than requested. Texts are
    not truncated. Ties are broken deterministically, so duplicate rows get the same result. Empty input gives empty
    output. Other columns pass through, except that those with the same name as an output column are overwritten.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    vocabulary = PieceVocabulary(model_path)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].fill_null("")
        words = pretokenize(texts, vocabulary)
        lattice = _ViterbiLattice(words.distinct, vocabulary)
        ids = to_lists(*words.expand(lattice.best_ids))
        scores = words.sum_by_text(lattice.best_scores) * _SCORE_UNIT
        alternatives = [
            _find_alternatives(lattice, codes, score, n_best - 1)
            for codes, score in zip(
                np.split(words.codes, words.offsets[1:-1]), scores.tolist(), strict=True
            )
        ]
        return (
            ids,
            scores,
            pc.equal(_decode(ids, vocabulary), texts.cast(pa.binary())),
            alternatives,
        )

    return with_computed_columns(
        documents_df,
        {"text": F.col("text")},
        encode_batch,
        _ENCODED_SCHEMA,
        _SLICE_BYTES,
    )


def explode_segmentations(encoded_df: DataFrame) -> DataFrame:
    """Return one ``(doc_id, rank, score, ids)`` row per segmentation from ``encode_n_best``, ranked from 1."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        end = edit["start"] + edit["length"]
        return F.concat(
            F.slice(ids, 1, edit["start"]),
            edit["ids"],
            F.slice(ids, end + 1, F.size(ids) - end),
        )

    best = F.struct("score", F.array().alias("edits"))
    segmentations = F.posexplode(F.concat(F.array(best), "alternatives")).alias(
        "place", "choice"
    )
    return encoded_df.select("doc_id", "ids", segmentations).select(
        "doc_id",
        (F.col("place") + 1).alias("rank"),
        "choice.score",
        F.aggregate(F.reverse("choice.edits"), F.col("ids"), apply_edit).alias("ids"),
    )


def decode_pieces(ids: Column | str, model_path: str) -> Column:
    """Decode an array of piece ids to text. Nulls and control ids are skipped; invalid UTF-8 becomes U+FFFD."""
    vocabulary = PieceVocabulary(model_path)

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        return _decode(id_lists, vocabulary)

    return F.make_valid_utf8(decode(ids).cast("string"))
