"""Near-duplicate matching within a tile, a group of candidate texts small enough to fit in a task's memory."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from kerbline.llm.ragged import from_binary, lengths_to_offsets, concat_ranges


class Tile:
    """Candidate texts, each with its ``signature``, ``n_shingles`` and current connected component ``root``."""

    def __init__(
        self, members: pa.StructArray, max_distance: int, similarity: Fraction
    ):
        self._roots = members.field("root").to_numpy().copy()
        self._sizes = members.field("n_shingles").to_numpy()
        self._signatures = from_binary(members.field("signature"))[0].reshape(
            len(members), -1
        )
        self._reach = max_distance
        self._similarity = similarity

    def _similar(
        self, idx: int, candidates: np.ndarray, intersection: np.ndarray
    ) -> np.ndarray:
        """Return the candidates that meet the Jaccard threshold with member ``idx``, given the intersection sizes."""
        union = self._sizes[idx] + self._sizes[candidates] - intersection
        return candidates[
            intersection * self._similarity.denominator
            >= union * self._similarity.numerator
        ]

    def _partners(self, idx: int) -> np.ndarray:
        """Return the members after ``idx`` in other components that pass the set size and Hamming distance filters."""
        candidates = idx + np.flatnonzero(self._roots[idx:] != self._roots[idx])
        candidates = self._similar(
            idx, candidates, np.minimum(self._sizes[idx], self._sizes[candidates])
        )
        distances = (self._signatures[candidates] != self._signatures[idx]).sum(
            axis=1, dtype=np.uint16
        )
        return candidates[distances <= self._reach]

    def has_partner(self) -> np.ndarray:
        """Return a mask of the members with a candidate match in another component. Only their texts are needed."""
        has_candidate = np.zeros(len(self._roots), bool)
        for idx in range(len(self._roots) - 1):
            candidates = self._partners(idx)
            if len(candidates):
                has_candidate[idx] = has_candidate[candidates] = True
        return has_candidate

    def merge_similar(self, shingles: np.ndarray) -> Iterator[tuple[int, int]]:
        """Verify candidate pairs against their full shingle sets and yield ``(old_root, new_root)`` for each merge.

        ``shingles`` holds the members' sets concatenated in order. Pairs already in the same component are skipped, so
        a tile of near-duplicates takes roughly linear time.
        """
        _, codes, counts = np.unique(shingles, return_inverse=True, return_counts=True)
        is_shared = counts[codes] > 1
        shared_codes = codes[is_shared]
        offsets = lengths_to_offsets(is_shared)[lengths_to_offsets(self._sizes)]
        lengths = np.diff(offsets)
        in_current = np.zeros(len(counts), bool)
        initial_roots = self._roots.copy()
        for idx in range(len(self._roots) - 1):
            candidates = self._partners(idx)
            candidates = self._similar(
                idx, candidates, np.minimum(lengths[idx], lengths[candidates])
            )
            if not len(candidates):
                continue
            current_codes = shared_codes[offsets[idx] : offsets[idx + 1]]
            in_current[current_codes] = True
            hits = in_current[
                shared_codes[concat_ranges(offsets[candidates], lengths[candidates])]
            ]
            in_current[current_codes] = False
            intersection = np.add.reduceat(
                hits, lengths_to_offsets(lengths[candidates])[:-1], dtype=np.int64
            )
            matched_roots = self._roots[
                np.append(self._similar(idx, candidates, intersection), idx)
            ]
            self._roots[np.isin(self._roots, matched_roots)] = matched_roots.min()
        changed = initial_roots != self._roots
        yield from set(
            zip(
                initial_roots[changed].tolist(),
                self._roots[changed].tolist(),
                strict=True,
            )
        )
