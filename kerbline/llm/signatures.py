"""b-bit MinHash signatures of word shingles, and bucket keys on which nearby signatures are guaranteed to collide.

See Li and König, "b-Bit Minwise Hashing" (2010), and Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with
Multi-Index Hashing" (2012).
"""

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbline.llm.ragged import lengths_to_offsets, concat_ranges, sorted_distinct
from kerbline.llm.words import hash_strings, mix64, split_words

_SYMBOLS = 128
# Maximum probability that a pair at the similarity threshold has a signature distance above ``radius`` and ``reach``,
# respectively.
_RADIUS_TAIL_PROBABILITY = 5e-4
_MAX_DISTANCE_TAIL_PROBABILITY = 1e-8
_SEED = 42


def _random_odd_integers(count: int) -> np.ndarray:
    """Return deterministic pseudo-random odd 64-bit integers."""
    return mix64(np.arange(_SEED, _SEED + count, dtype=np.uint64)) | 1


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct word shingles, and the per-text offsets.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_size`` words has one shingle, and a text with
    no words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    starts = lengths_to_offsets(words.counts + shingle_size - 1)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = hash_strings(words.distinct)[
        words.codes
    ]
    hashes = sum(
        padded[i : i + starts[-1]] * factor
        for i, factor in enumerate(_random_odd_integers(shingle_size))
    )
    counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    sets = [
        sorted_distinct(hashes[start : start + count])
        for start, count in zip(starts[:-1], counts, strict=True)
    ]
    return np.concatenate(sets), lengths_to_offsets(
        [len(shingles) for shingles in sets]
    )


@dataclass(frozen=True)
class HammingIndex:
    """Multi-index hashing of signatures with ``chunks * width`` symbols, each an 8-bit MinHash.

    The Hamming distance is the number of mismatched symbols. If every chunk of two signatures had more than ``errors``
    mismatches, their distance would exceed ``radius``. So any two within the radius match on at least one chunk once
    some ``errors`` of its positions are masked. A signature's keys enumerate all such masks.
    """

    chunks: int
    width: int
    errors: int = 1

    @classmethod
    def for_similarity(cls, similarity: float) -> "HammingIndex":
        """Return the index with the widest (most selective) chunks whose radius covers nearly all similar pairs."""
        for width in range(16, 1, -1):
            index = cls(_SYMBOLS // width, width)
            if (
                index.chance_beyond(index.radius, similarity)
                <= _RADIUS_TAIL_PROBABILITY
            ):
                return index
        raise ValueError(
            f"a similarity of {similarity} is too low to be found by signatures"
        )

    @property
    def symbols(self) -> int:
        return self.chunks * self.width

    @property
    def radius(self) -> int:
        return self.chunks * (self.errors + 1) - 1

    def chance_beyond(self, distance: int, similarity: float) -> float:
        """Return an upper bound on P(signature distance > ``distance``) for two sets with this Jaccard similarity."""
        return sum(
            math.comb(self.symbols, k)
            * (1 - similarity) ** k
            * similarity ** (self.symbols - k)
            for k in range(distance + 1, self.symbols + 1)
        )

    def reach(self, similarity: float) -> int:
        """Return the maximum distance at which signatures that share a key are verified against their shingle sets.

        Signatures beyond the radius still share a key unless their mismatches are spread evenly, which is very rare.
        """
        distances = range(self.radius, self.symbols + 1)
        return next(
            distance
            for distance in distances
            if self.chance_beyond(distance, similarity)
            <= _MAX_DISTANCE_TAIL_PROBABILITY
        )

    def sign(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one signature row per shingle set. The signature of an empty set is meaningless."""
        non_empty = np.flatnonzero(np.diff(offsets))
        hashes = (mix64(shingles) >> 32).astype(np.uint32)
        starts = offsets[non_empty]
        min_hashes = np.zeros((len(offsets) - 1, self.symbols), np.uint64)
        permuted = np.empty_like(hashes)
        for i, factor in enumerate(
            _random_odd_integers(self.symbols).astype(np.uint32)
        ):
            min_hashes[non_empty, i] = np.minimum.reduceat(
                np.multiply(hashes, factor, out=permuted), starts
            )
        return mix64(min_hashes).astype(np.uint8)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute one row of 64-bit bucket keys per signature, with a key for each chunk and mask."""
        symbol_hashes = mix64(
            (signatures.astype(np.uint64) + 1) * _random_odd_integers(self.symbols)
        )
        chunks = symbol_hashes.reshape(-1, self.chunks, self.width)
        chunk_hashes = chunks.sum(axis=2)
        masks = combinations(range(self.width), self.errors)
        return np.hstack(
            [chunk_hashes - chunks[:, :, list(mask)].sum(axis=2) for mask in masks]
        ).view(np.int64)
