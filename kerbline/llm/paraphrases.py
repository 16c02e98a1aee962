"""Detect exact, paraphrased and partial matches of a benchmark item in a sequence of terms."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

# Maximum length of a paraphrase relative to the length of the benchmark item.
MAX_SPAN_RATIO = 1.5
_MAX_ANSWER_GAP = 16


class LcsPattern:
    """A sequence preprocessed for bit-parallel longest common subsequence (LCS) matching (Hyyrö, 2004)."""

    def __init__(self, terms: Sequence[int]):
        self.size, self.masks = len(terms), {}
        for position, term in enumerate(terms):
            self.masks[term] = self.masks.get(term, 0) | 1 << position

    def common_length(self, terms: Sequence[int]) -> int:
        unmatched = full_mask = (1 << self.size) - 1
        for mask in filter(None, map(self.masks.get, terms)):
            matched = unmatched & mask
            unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
        return self.size - unmatched.bit_count()

    def shares_run(self, terms: Sequence[int], length: int) -> bool:
        """Return whether ``terms`` and the pattern share an n-gram of the given ``length``."""
        for start in range(len(terms) - length + 1):
            match_mask = self.masks.get(terms[start])
            n_matched = 1
            while match_mask and n_matched < length:
                match_mask = match_mask << 1 & self.masks.get(
                    terms[start + n_matched], 0
                )
                n_matched = n_matched + 1
            if match_mask:
                return True
        return False


class Match(NamedTuple):
    lcs_share: float
    has_answer: bool


@dataclass(frozen=True)
class MatchRule:
    """Thresholds for matching an item against a span of at most ``MAX_SPAN_RATIO`` times its length."""

    share: float = 0.7
    """Minimum fraction of the item's terms that must appear in order."""
    share_with_answer: float = 0.5
    """Minimum fraction when the answer is also present."""
    answer_share: float = 0.6
    """Minimum fraction of the answer's terms that must appear in order, within the span or shortly after it."""
    min_terms: int = 10
    """Minimum overlap, to avoid chance matches. Items with fewer terms must match exactly and contiguously."""
    excerpt_terms: int = 13
    """Number of consecutive item terms that counts as a match regardless of the fraction of the item covered."""

    def width(self, size: int) -> int:
        """Return the maximum length of a span that can match an item of ``size`` terms."""
        return size if size < self.min_terms else math.ceil(MAX_SPAN_RATIO * size)

    def needed(self, size: int) -> int:
        """Return the minimum number of terms a span must share with an item of ``size`` terms."""
        return max(math.ceil(self.share_with_answer * size), min(self.min_terms, size))

    def best_match(
        self, item: LcsPattern, answer: LcsPattern, terms: list[int]
    ) -> Match | None:
        """Return the best match among the spans of ``terms``, falling back to an excerpt match or ``None``."""
        width = self.width(item.size)
        min_overlap = self.needed(item.size)
        max_lcs, best = item.common_length(terms), None
        hits = (
            [position for position, term in enumerate(terms) if term in item.masks]
            if max_lcs >= min_overlap
            else []
        )
        for start in (
            first
            for first, last in zip(hits, hits[min_overlap - 1 :], strict=False)
            if last - first < width
        ):
            span_lcs = item.common_length(terms[start : start + width])
            if span_lcs >= min_overlap:
                answer_lcs = answer.common_length(
                    terms[start : start + width + answer_window_size(answer)]
                )
                match = Match(
                    span_lcs / item.size, answer_lcs >= self.answer_share * answer.size
                )
                if (match.has_answer or match.lcs_share >= self.share) and (
                    best is None or match > best
                ):
                    best = match
                if span_lcs == max_lcs and match.has_answer:
                    break
        if (
            best is None
            and max_lcs >= self.excerpt_terms
            and item.shares_run(terms, self.excerpt_terms)
        ):
            return Match(max_lcs / item.size, has_answer=False)
        return best


def answer_window_size(answer: LcsPattern) -> int:
    """Return the number of terms after a span to search for the answer."""
    return answer.size + _MAX_ANSWER_GAP
