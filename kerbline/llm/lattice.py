"""Segmentation lattices over a SentencePiece vocabulary, vectorised across many words."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from kerbline.llm.ragged import from_binary, concat_ranges, run_offsets, to_binary
from kerbline.llm.words import Words

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_WORD_END = 0xFF  # sentinel byte that never occurs in UTF-8
_WINDOW_BYTES = 1 << 16
_WORD_BYTES = 64


class PieceVocabulary:
    """The pieces of a SentencePiece model file, with their natural log probabilities and a byte-level trie.

    Unigram scores are already log probabilities. BPE scores are merge ranks, which are converted using Zipf's law.
    In both cases, the end-of-text token and byte-fallback tokens get the probability of the rarest piece. Pieces may
    only contain leading spaces, which holds unless the model was trained across word boundaries.
    """

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        texts = {
            i: model.id_to_piece(i).replace(SPACE_MARKER, " ")
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        if any(" " in text.lstrip(" ") for text in texts.values()):
            raise ValueError(f"{model_file} has pieces that span several words")
        self.end_id = model.eos_id() if model.eos_id() >= 0 else model.unk_id()
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        self.is_character = np.array([len(texts.get(i, "")) == 1 for i in ids])

        pieces = {i: text.encode() for i, text in texts.items()}
        surfaces = pieces | {
            i: bytes([byte])
            for byte, i in enumerate(self.byte_ids.tolist())
            if model.is_byte(i)
        }
        self.surfaces = pa.array([surfaces.get(i, b"") for i in ids], pa.binary())
        self.log_probs = _scores_to_log_probs(
            np.array([model.get_score(i) for i in ids]), list(texts)
        )
        self.longest_piece = max(map(len, pieces.values()))
        self.trie_edges, self.piece_at_node = _build_trie(pieces)


def _scores_to_log_probs(scores: np.ndarray, normal_ids: list[int]) -> np.ndarray:
    normal_scores = scores[normal_ids]
    are_ranks = np.array_equal(normal_scores, np.round(normal_scores))
    if are_ranks:
        normal_scores = -np.log(np.arange(1, len(normal_ids) + 1))
    log_probs = np.full(len(scores), normal_scores.min())
    log_probs[normal_ids] = normal_scores
    return log_probs - np.logaddexp.reduce(log_probs) if are_ranks else log_probs


def _build_trie(pieces: dict[int, bytes]) -> tuple[pd.Index, np.ndarray]:
    """Return the trie edges, keyed by ``node * 256 + byte``, and each node's piece id or -1.

    Edge ``i`` leads to node ``i + 1``.
    """
    edges, node_to_piece = {}, {}
    for piece_id, surface in pieces.items():
        node = 0
        for byte in surface:
            node = edges.setdefault(node * 256 + byte, len(edges) + 1)
        node_to_piece[node] = piece_id
    return pd.Index(list(edges)), np.array(
        [node_to_piece.get(node, -1) for node in range(len(edges) + 1)], np.int32
    )


def _find_arcs(data: np.ndarray, vocabulary: PieceVocabulary) -> tuple[np.ndarray, ...]:
    """Return ``(start, end, piece)`` arrays for every occurrence of a piece, longest pieces first."""
    start = np.arange(len(data), dtype=np.int32)
    node = np.zeros(len(data), np.int64)
    is_covered, arcs = data == _WORD_END, []
    while len(start):
        node = (
            vocabulary.trie_edges.get_indexer(node * 256 + data[start + len(arcs)]) + 1
        )
        in_trie = np.flatnonzero(node)
        start = start[in_trie]
        node = node[in_trie]
        length = len(arcs) + 1
        piece = vocabulary.piece_at_node[node]
        matches = np.flatnonzero(piece >= 0)
        arc_start = start[matches]
        arc_piece = piece[matches]
        arcs.append((arc_start, arc_start + length, arc_piece))
        is_covered[
            arc_start[vocabulary.is_character[arc_piece], None] + np.arange(length)
        ] = True
    uncovered = np.flatnonzero(~is_covered).astype(np.int32)
    fallback_arcs = (uncovered, uncovered + 1, vocabulary.byte_ids[data[uncovered]])
    return tuple(
        np.concatenate(column)
        for column in zip(*reversed(arcs), fallback_arcs, strict=True)
    )


def find_split_points(data: np.ndarray, vocabulary: PieceVocabulary) -> np.ndarray:
    """Return the byte offsets that no piece spans. Every path passes through them, so a lattice can be split there.

    The input is scanned in overlapping windows to keep memory use low at any length.
    """
    is_spanned = np.zeros(len(data) + 1, bool)
    for offset in range(0, len(data), _WINDOW_BYTES):
        window = data[offset : offset + _WINDOW_BYTES + vocabulary.longest_piece]
        start, end, _ = _find_arcs(np.append(window, np.uint8(_WORD_END)), vocabulary)
        max_end = np.zeros(len(window), end.dtype)
        np.maximum.at(max_end, start, end)
        is_spanned[offset + 1 : offset + 1 + len(window)] |= np.maximum.accumulate(
            max_end
        ) > np.arange(1, len(window) + 1)
    return np.flatnonzero(~is_spanned)


def pretokenize(texts: pa.Array, vocabulary: PieceVocabulary) -> Words:
    """Prepend a space to each non-empty text and split it at boundaries that no piece spans.

    Texts are split before every run of spaces. Words longer than ``_WORD_BYTES`` are also split at ``find_split_points``.
    """
    prefixed = pc.if_else(
        pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
    )
    data, offsets = from_binary(prefixed)
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    long_words = np.flatnonzero(np.diff(bounds) > _WORD_BYTES)
    if len(long_words):
        byte_indices = concat_ranges(bounds[long_words], np.diff(bounds)[long_words])
        is_boundary[
            byte_indices[find_split_points(data[byte_indices], vocabulary)[:-1]]
        ] = True
        bounds = np.flatnonzero(is_boundary)
    return Words.encode(to_binary(data, bounds), np.searchsorted(bounds, offsets))


class Lattice:
    """A segmentation lattice whose nodes are byte positions in the words. Each arc ``start -> end`` is a ``piece``.

    Arcs are sorted by their end position within the word (depth), so dynamic programming takes one vectorised step per
    byte of the longest word. The arcs into ``targets[i]`` are ``arc_offsets[i]:arc_offsets[i + 1]``, longest first.
    """

    def __init__(self, words: pa.Array, vocabulary: PieceVocabulary):
        data, offsets = from_binary(words)
        data = np.insert(data, offsets[1:], _WORD_END)
        lengths = np.diff(offsets)
        self.n_nodes = len(data)
        self.first = offsets[:-1] + np.arange(len(words))
        self.last = self.first + lengths
        depth = np.arange(self.n_nodes) - np.repeat(self.first, lengths + 1)
        depth = depth.astype(np.min_scalar_type(lengths.max(initial=0)))

        start, end, piece = _find_arcs(data, vocabulary)
        order = np.argsort(end, kind="stable")
        order = order[np.argsort(depth[end[order]], kind="stable")]
        self.start = start[order]
        self.end = end[order]
        self.piece = piece[order]
        self.arc_offsets = run_offsets(self.end)
        self.targets = self.end[self.arc_offsets[:-1]]
        self._level_offsets = run_offsets(depth[self.targets])

    def _levels(self, step: int = 1) -> Iterator[tuple[slice, slice]]:
        """Yield the target slice and arc slice for each depth."""
        for low, high in zip(
            self._level_offsets[:-1][::step],
            self._level_offsets[1:][::step],
            strict=True,
        ):
            yield slice(low, high), slice(self.arc_offsets[low], self.arc_offsets[high])

    def forward(self, scores: np.ndarray, combine: np.ufunc) -> np.ndarray:
        """Compute each node's forward score from the start of its word.

        Pass ``np.maximum`` as ``combine`` for the Viterbi score, or ``np.logaddexp`` for the total log probability.
        """
        forward_scores = np.zeros(self.n_nodes, scores.dtype)
        arc_scores = scores[self.piece]
        for targets, arcs in self._levels():
            candidates = forward_scores[self.start[arcs]] + arc_scores[arcs]
            forward_scores[self.targets[targets]] = combine.reduceat(
                candidates, self.arc_offsets[targets] - arcs.start
            )
        return forward_scores

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute each piece's expected count over all segmentations, weighting words by ``word_counts``."""
        forward_scores = self.forward(log_probs, np.logaddexp)
        arc_counts = np.exp(
            forward_scores[self.start]
            + log_probs[self.piece]
            - forward_scores[self.end]
        )
        node_counts = np.zeros(self.n_nodes)
        node_counts[self.last] = word_counts
        for _, arcs in self._levels(step=-1):
            arc_counts[arcs] *= node_counts[self.end[arcs]]
            node_counts[self.start[arcs]] += arc_counts[arcs]
        return np.bincount(self.piece, arc_counts, len(log_probs)).astype(float)
