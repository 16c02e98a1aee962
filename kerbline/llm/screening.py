"""Find every candidate span where a ``MatchRule`` could match a benchmark item, without an all-pairs comparison.

A span containing ``needed`` of an item's ``size`` terms contains at least ``k`` of any ``size - needed + k`` of them,
so only the rarest terms need to be looked up (Wang, Li and Feng, "Can We Beat the Prefix Filtering?", 2012). Excerpts
are found by comparing rolling sums of term hashes with those of the item. Neither filter has false negatives.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd

from kerbline.llm.paraphrases import MatchRule
from kerbline.llm.ragged import (
    cuts,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    sorted_distinct,
)

# ``k`` as a fraction of ``needed``. Higher values mean more lookups and fewer candidates, but the same matches.
_RARE_TERM_FRACTION = 1 / 3
_MAX_HITS_PER_CHUNK = 1 << 18
# An item index and a term position are packed into one integer as ``item << 32 | position``.
_POSITION_MASK = (1 << 32) - 1

# Item index, text index, and the start and stop of a range of terms.
CandidateSpan = tuple[int, int, int, int]


class _Postings:
    """An index of the distinct lookup keys of each item."""

    def __init__(self, keys: list[np.ndarray]):
        distinct_keys = [sorted_distinct(item_keys) for item_keys in keys]
        self._offsets = lengths_to_offsets(
            [len(item_keys) for item_keys in distinct_keys]
        )
        self._codes, self._keys = pd.Index(np.concatenate(distinct_keys)).factorize()

    def hits(self, keys: np.ndarray) -> Iterator[np.ndarray]:
        """Yield sorted, packed (item, position) pairs for all matches in ``keys``. Chunks never split an item."""
        codes = self._keys.get_indexer(keys)
        positions = np.flatnonzero(codes >= 0)
        positions_by_code = np.sort(codes[positions] << 32 | positions) & _POSITION_MASK
        code_offsets = lengths_to_offsets(
            np.bincount(codes[positions], minlength=len(self._keys))
        )
        starts = code_offsets[self._codes]
        counts = np.diff(code_offsets)[self._codes]
        hit_offsets = lengths_to_offsets(counts)[self._offsets]
        for start, stop in cuts(hit_offsets, _MAX_HITS_PER_CHUNK):
            chunk = slice(self._offsets[start], self._offsets[stop])
            items = start + parent_indices(hit_offsets[start : stop + 1])
            yield np.sort(
                items << 32
                | positions_by_code[concat_ranges(starts[chunk], counts[chunk])]
            )


def _rolling_sums(terms: np.ndarray, length: int) -> np.ndarray:
    prefix_sums = lengths_to_offsets(terms)
    return prefix_sums[length:] - prefix_sums[:-length]


def _merged(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping spans, given as a row of starts and a row of stops."""
    starts, stops = np.sort(spans, axis=1)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] >= stops[:-1]
    return np.stack([starts[is_gap[:-1]], stops[is_gap[1:]]])


class CandidateFilter:
    """Candidate span filter built from each item's hashed terms, their rarities and the item's answer window size."""

    def __init__(
        self,
        items: list[np.ndarray],
        rarities: list[np.ndarray],
        answer_windows: list[int],
        rule: MatchRule,
    ):
        min_overlaps = np.array([rule.needed(len(item)) for item in items])
        self._least = np.ceil(_RARE_TERM_FRACTION * min_overlaps).astype(np.int64)
        self._widths = np.array([rule.width(len(item)) for item in items])
        self._rooms = np.array(answer_windows)
        rare_terms = [
            item[np.argsort(rarity, kind="stable")[n_skipped:]]
            for item, rarity, n_skipped in zip(
                items, rarities, min_overlaps - self._least, strict=True
            )
        ]
        self._rarest = _Postings(rare_terms)
        self._run_terms = rule.excerpt_terms
        self._runs = _Postings([_rolling_sums(item, self._run_terms) for item in items])

    def _anchors(self, terms: np.ndarray) -> Iterator[np.ndarray]:
        """Yield packed (item, position) anchors, at least one in every span or excerpt that the rule accepts."""
        for hits in self._rarest.hits(terms):
            items = hits >> 32
            last_index = np.arange(len(hits)) + self._least[items] - 1
            yield hits[
                (last_index < len(hits))
                & (hits.take(last_index, mode="clip") - hits < self._widths[items])
            ]
        yield from self._runs.hits(_rolling_sums(terms, self._run_terms))

    def places(self, terms: np.ndarray, offsets: np.ndarray) -> Iterator[CandidateSpan]:
        """Return candidate spans of ``terms`` that cover every match, including its answer."""
        return self.around(self._anchors(terms), offsets)

    def around(
        self, anchor_chunks: Iterable[np.ndarray], offsets: np.ndarray, length: int = 1
    ) -> Iterator[CandidateSpan]:
        """Return sorted candidate spans covering every match that overlaps the ``length`` terms from an anchor."""
        spans = [np.zeros((2, 0), np.int64)]
        for anchors in anchor_chunks:
            items = anchors >> 32
            positions = anchors & _POSITION_MASK
            text_indices = np.searchsorted(offsets, positions, side="right") - 1
            starts = np.maximum(
                positions - self._widths[items] + 1, offsets[text_indices]
            )
            stops = np.minimum(
                positions + length - 1 + self._widths[items] + self._rooms[items],
                offsets[text_indices + 1],
            )
            spans.append(_merged(items << 32 | np.stack([starts, stops])))
        merged = _merged(np.hstack(spans))
        starts, stops = merged & _POSITION_MASK
        return zip(
            merged[0] >> 32,
            np.searchsorted(offsets, starts, side="right") - 1,
            starts,
            stops,
            strict=True,
        )
