"""Search index tiles: posting lists clustered into blocks of similar documents, with upper-bound summaries per block.

The layout follows Bruch, Nardini, Rulli and Venturini, "Efficient Inverted Indexes for Approximate Retrieval over
Learned Sparse Representations" (2024), but lists and summaries are not pruned heuristically, so the search is exact.

Term ids are assigned rarest first. A query first encounters a document in the posting list of their rarest shared
term, where only that term and more frequent ones can contribute to the score. A list's summaries therefore need only
those dimensions (its ``companions``), and the longest lists have the smallest summaries.
"""

from dataclasses import dataclass, fields
from functools import cached_property

import numpy as np

from kerbline.llm.ragged import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    sorted_distinct,
)

# Maximum dimensions per block summary. Any further co-occurring term is bounded by its maximum impact in the tile.
SUMMARY_TERMS = 64
_COMPACT_DTYPES = {
    "documents": np.uint16,
    "impacts": np.int32,
    "companions": np.int32,
    "summaries": np.int32,
}


def _find_cooccurring_terms(
    query_terms: np.ndarray, query_offsets: np.ndarray, n_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each term, list itself and the more frequent terms it shares a query with. Return term ids and offsets."""
    positions = np.arange(len(query_terms))
    counts = np.minimum(
        query_offsets[1:][parent_indices(query_offsets)] - positions, SUMMARY_TERMS
    )
    pairs = sorted_distinct(
        np.repeat(query_terms, counts) * n_terms
        + query_terms[concat_ranges(positions, counts)]
    )
    offsets = np.searchsorted(pairs, np.arange(n_terms + 1) * n_terms)
    widths = np.minimum(np.diff(offsets), SUMMARY_TERMS)
    return pairs[concat_ranges(offsets[:-1], widths)] % n_terms, lengths_to_offsets(
        widths
    )


def _cluster_vectors(
    vectors: np.ndarray, block_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster with every ``block_size``-th vector as a centroid. Return indices sorted by cluster and cluster sizes."""
    centroids = vectors[::block_size]
    assignments = np.argmax(
        vectors @ centroids.T - np.einsum("ij,ij->i", centroids, centroids) / 2, axis=1
    )
    sizes = np.bincount(assignments)
    return np.argsort(assignments, kind="stable"), sizes[sizes > 0]


@dataclass
class Tile:
    """Posting lists for a subset of documents and queries. A score is the dot product of ``weights`` and ``impacts``.

    The terms of query ``i`` are ``query_terms[query_offsets[i]:query_offsets[i + 1]]``, in ascending order. Likewise,
    ``list_offsets`` delimits each term's ``documents`` and ``impacts``. Posting lists are never empty.
    """

    queries: np.ndarray
    query_terms: np.ndarray
    query_offsets: np.ndarray
    weights: np.ndarray
    documents: np.ndarray
    impacts: np.ndarray
    list_offsets: np.ndarray

    @cached_property
    def matrix(self) -> np.ndarray:
        """The dense term-document matrix of impacts."""
        matrix = np.zeros((len(self.weights), int(self.documents.max()) + 1), np.int32)
        matrix[parent_indices(self.list_offsets), self.documents] = self.impacts
        return matrix

    def in_blocks(self, block_size: int) -> "BlockedTile":
        """Cluster each posting list on its co-occurring terms into blocks averaging ``block_size`` documents."""
        companions, companion_offsets = _find_cooccurring_terms(
            self.query_terms, self.query_offsets, len(self.weights)
        )
        posting_lists, block_sizes, summaries = [], [], []
        for term, postings in enumerate(
            np.split(self.documents, self.list_offsets[1:-1])
        ):
            dims = companions[companion_offsets[term] : companion_offsets[term + 1]]
            vectors = self.matrix[dims[:, None], postings].T
            sizes = np.array([len(postings)])
            if len(postings) > block_size:
                order, sizes = _cluster_vectors(
                    np.multiply(vectors, self.weights[dims], dtype=np.float32),
                    block_size,
                )
                postings = postings[order]
                vectors = vectors[order]
            posting_lists.append(postings)
            block_sizes.append(sizes)
            summaries.append(
                np.maximum.reduceat(vectors, sizes.cumsum() - sizes).ravel()
            )
        documents = np.concatenate(posting_lists)
        return BlockedTile(
            self.queries,
            self.query_terms,
            self.query_offsets,
            self.weights,
            documents,
            impacts=self.matrix[parent_indices(self.list_offsets), documents],
            list_offsets=self.list_offsets,
            companions=companions,
            companion_offsets=companion_offsets,
            block_sizes=np.concatenate(block_sizes),
            block_offsets=lengths_to_offsets(list(map(len, block_sizes))),
            summaries=np.concatenate(summaries),
            summary_offsets=lengths_to_offsets(list(map(len, summaries))),
        )


@dataclass
class BlockedTile(Tile):
    """A tile with posting lists stored in blocks. A block's summary holds its maximum impact per co-occurring term."""

    companions: np.ndarray
    companion_offsets: np.ndarray
    block_sizes: np.ndarray
    block_offsets: np.ndarray
    summaries: np.ndarray
    summary_offsets: np.ndarray

    @classmethod
    def columns(cls) -> dict[str, type]:
        """Return the name and element dtype of each binary column in a serialized tile."""
        return {
            field.name: _COMPACT_DTYPES.get(field.name, np.int64)
            for field in fields(cls)
        }

    def to_bytes(self) -> list[bytes]:
        return [
            getattr(self, name).astype(dtype).tobytes()
            for name, dtype in self.columns().items()
        ]

    @classmethod
    def from_bytes(cls, row: dict) -> "BlockedTile":
        return cls(
            *(np.frombuffer(row[name], dtype) for name, dtype in cls.columns().items())
        )

    @cached_property
    def ceilings(self) -> np.ndarray:
        """The maximum impact of each term across the whole tile."""
        return np.maximum.reduceat(self.impacts, self.list_offsets[:-1])

    def _promising(
        self, term: int, query_vector: np.ndarray, upper_bound: int, floor: int
    ) -> np.ndarray:
        """Return a posting list's candidate documents: those in blocks whose score bound is at least ``floor``.

        ``query_vector`` holds the query weights by term. ``upper_bound`` bounds the list using ``ceilings`` alone.
        """
        dims = self.companions[
            self.companion_offsets[term] : self.companion_offsets[term + 1]
        ]
        summaries = self.summaries[
            self.summary_offsets[term] : self.summary_offsets[term + 1]
        ]
        bounds = (
            upper_bound
            - (self.ceilings[dims] - summaries.reshape(-1, len(dims)))
            @ query_vector[dims]
        )
        sizes = self.block_sizes[
            self.block_offsets[term] : self.block_offsets[term + 1]
        ]
        return self.documents[self.list_offsets[term] : self.list_offsets[term + 1]][
            np.repeat(bounds >= floor, sizes)
        ]

    def search(
        self, query: int, k: int, floor: int, stop_at_k: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the documents scored for a query and their scores.

        The result includes the tile's top ``k`` documents that score at least ``floor``, plus ties. With ``stop_at_k``
        the search exits early once ``k`` documents are scored, which is enough to establish a score threshold.
        """
        terms = self.query_terms[
            self.query_offsets[query] : self.query_offsets[query + 1]
        ]
        query_vector = np.zeros_like(self.weights)
        weights = self.weights[terms]
        query_vector[terms] = weights
        upper_bounds = np.cumsum((weights * self.ceilings[terms])[::-1])[::-1]
        is_unscored = np.ones(self.matrix.shape[1], bool)
        scored_docs = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        for term, upper_bound in zip(
            terms.tolist(), upper_bounds.tolist(), strict=True
        ):
            if upper_bound < floor or (stop_at_k and len(scores) >= k):
                break
            candidates = self._promising(term, query_vector, upper_bound, floor)
            if len(candidates := candidates[is_unscored[candidates]]):
                is_unscored[candidates] = False
                scored_docs = np.concatenate([scored_docs, candidates])
                scores = np.concatenate(
                    [scores, weights @ self.matrix[terms[:, None], candidates]]
                )
                if len(scores) >= k:
                    floor = max(floor, np.partition(scores, -k)[-k])
        return scored_docs, scores
