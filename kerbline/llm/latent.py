"""Latent semantic analysis of overlapping passages, using TF-IDF rows and a corpus-wide randomised SVD.

See Deerwester et al., "Indexing by Latent Semantic Analysis" (1990), and Halko, Martinsson and Tropp, "Finding
Structure with Randomness" (2011). The passage matrix A is never materialised. Each task multiplies its own rows by a
thin matrix, and only the sums of those products are shuffled.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbline.llm.batches import sum_arrays
from kerbline.llm.ragged import (
    from_binary,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    to_binary,
)
from kerbline.llm.shards import SLICE_BYTES
from kerbline.llm.words import hash_terms

PASSAGE_STRIDE = 16
PASSAGE_TERMS = 2 * PASSAGE_STRIDE
# In larger vocabularies, terms with similar IDF share a column. This caps the latent space at 8 MB.
MAX_COLUMNS = 1 << 14
_IDF_BUCKETS = 1 << 18
_PADDING_TERM = 0
_GATHER_CHUNK_ROWS = 64


def hashed_terms(texts: pa.Array) -> pa.BinaryArray:
    """Encode each text as the non-zero 32-bit hashes of its terms."""
    hashes, offsets = hash_terms(texts)
    return to_binary(np.maximum(hashes.astype(np.uint32), 1), offsets)


class Passages:
    """Sliding windows of ``PASSAGE_TERMS`` terms, with stride ``PASSAGE_STRIDE``, over each text from ``hashed_terms``.

    Passage ``i`` starts at term ``start[i]`` of ``text[i]``. It consists of rows ``first[i]`` and ``first[i] + 1`` of
    ``halves``, so per-term work is shared by the two passages that contain the term.
    """

    def __init__(self, texts: pa.BinaryArray):
        terms, offsets = from_binary(texts, np.uint32)
        lengths = np.diff(offsets)
        passage_counts = np.maximum((lengths - 1) // PASSAGE_STRIDE, 1) * (lengths > 0)
        half_offsets = lengths_to_offsets(passage_counts + (lengths > 0))
        self.halves = np.full(
            (half_offsets[-1], PASSAGE_STRIDE), _PADDING_TERM, np.uint32
        )
        self.halves.ravel()[
            concat_ranges(half_offsets[:-1] * PASSAGE_STRIDE, lengths)
        ] = terms
        self.first = concat_ranges(half_offsets[:-1], passage_counts)
        self.text = parent_indices(lengths_to_offsets(passage_counts))
        self.start = (self.first - half_offsets[self.text]) * PASSAGE_STRIDE

    def __len__(self) -> int:
        return len(self.first)

    def occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a row of sorted terms per passage, and each term's number of earlier occurrences in that row."""
        terms = np.sort(
            np.hstack([self.halves[self.first], self.halves[self.first + 1]]), axis=1
        )
        positions = np.arange(PASSAGE_TERMS, dtype=np.int8)
        run_starts = np.zeros(terms.shape, np.int8)
        run_starts[:, 1:] = (terms[:, 1:] != terms[:, :-1]) * positions[1:]
        return terms, positions - np.maximum.accumulate(run_starts, axis=1)


def compute_idf(corpus: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of each term bucket over all passages in the ``terms`` column."""

    def count_document_frequencies(batch: pa.RecordBatch) -> np.ndarray:
        terms, occurrence_index = Passages(batch["terms"]).occurrences()
        buckets = (
            terms[(occurrence_index == 0) & (terms != _PADDING_TERM)] % _IDF_BUCKETS
        )
        return np.append(np.bincount(buckets, minlength=_IDF_BUCKETS), len(terms))

    counts = sum_arrays(
        corpus.select("terms"), "terms", count_document_frequencies, _IDF_BUCKETS + 1
    )
    return (
        1 + np.log((1 + counts[-1]) / (1 + np.minimum(counts[:-1], counts[-1])))
    ).astype(np.float32)


def _gather_sum(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Compute ``table[indices].sum(axis=1)`` in small chunks so the gathered rows stay in the CPU cache.

    Index -1 is padding and must select a row of zeros. Rows are sorted by padding count so most padding is skipped.
    """
    n_padding = (indices < 0).sum(axis=1, dtype=np.uint8)
    order = np.argsort(n_padding, kind="stable")
    sorted_indices = np.sort(indices.astype(np.int32)[order], axis=1)
    sums = np.empty((len(indices), table.shape[1]), table.dtype)
    for start in range(0, len(indices), _GATHER_CHUNK_ROWS):
        chunk = slice(start, start + _GATHER_CHUNK_ROWS)
        sums[order[chunk]] = np.add.reduce(
            table.take(sorted_indices[chunk, n_padding[order[start]] :].T, axis=0),
            axis=0,
        )
    return sums


def _append_zero_row(matrix: np.ndarray) -> np.ndarray:
    """Append a row of zeros for the padding index -1 to select."""
    return np.vstack([matrix, np.zeros((1, matrix.shape[1]))], dtype=np.float32)


@dataclass(frozen=True)
class TermColumns:
    """Mapping from term buckets to columns of A, with the IDF table. Unmapped terms only affect a row's norm."""

    of_bucket: np.ndarray
    column_idf: np.ndarray
    idf: np.ndarray

    @classmethod
    def of(cls, texts: DataFrame, idf: np.ndarray) -> "TermColumns":
        """Build the mapping for all terms in the ``terms`` column."""

        def count_buckets(batch: pa.RecordBatch) -> np.ndarray:
            return np.bincount(
                from_binary(batch["terms"], np.uint32)[0] % _IDF_BUCKETS,
                minlength=_IDF_BUCKETS,
            )

        buckets = np.flatnonzero(
            sum_arrays(texts.select("terms"), "terms", count_buckets, _IDF_BUCKETS)
        )
        buckets = buckets[np.argsort(idf[buckets], kind="stable")]
        bucket_to_column = np.full(_IDF_BUCKETS, -1)
        bucket_to_column[buckets] = (
            np.arange(len(buckets)) * MAX_COLUMNS // max(len(buckets), MAX_COLUMNS)
        )
        return cls(
            bucket_to_column,
            idf[buckets[run_offsets(bucket_to_column[buckets])[:-1]]],
            idf,
        )

    def of_terms(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's column index, or -1 for padding and unmapped terms."""
        return np.where(
            terms == _PADDING_TERM, -1, self.of_bucket[terms % _IDF_BUCKETS]
        )

    def weights(self, terms: np.ndarray) -> np.ndarray:
        return self.idf[terms % _IDF_BUCKETS] * (terms != _PADDING_TERM)


class TfIdfRows:
    """A block of rows of A: the passages' TF-IDF vectors, divided by their L2 norms (``lengths``)."""

    def __init__(self, passages: Passages, columns: TermColumns):
        self._first = passages.first
        self._columns = columns.of_terms(passages.halves)
        self._idf = columns.column_idf[:, None]
        terms, occurrence_index = passages.occurrences()
        # Summing the odd numbers 1, 3, 5, ... over a term's occurrences gives its squared count.
        self.lengths = np.sqrt(
            (columns.weights(terms) ** 2 * (2 * occurrence_index + 1)).sum(axis=1)
        )

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Compute ``A @ matrix``."""
        half_sums = _gather_sum(_append_zero_row(self._idf * matrix), self._columns)
        return (half_sums[:-1] + half_sums[1:])[self._first] / self.lengths[:, None]

    def transposed_times(self, matrix: np.ndarray) -> np.ndarray:
        """Compute ``A.T @ matrix``."""
        half_sums = np.zeros((len(self._columns) + 2, matrix.shape[1]), np.float32)
        half_sums[self._first + 1] = matrix / self.lengths[:, None]
        half_sums = half_sums[:-1] + half_sums[1:]

        entries = np.flatnonzero(self._columns >= 0)
        sorted_keys = np.sort(
            (self._columns.ravel()[entries] << 32) | (entries // PASSAGE_STRIDE)
        )
        counts = np.bincount(sorted_keys >> 32, minlength=len(self._idf))
        column_offsets = lengths_to_offsets(-(-counts // PASSAGE_STRIDE))
        indices = np.full((column_offsets[-1], PASSAGE_STRIDE), -1)
        indices.ravel()[concat_ranges(column_offsets[:-1] * PASSAGE_STRIDE, counts)] = (
            sorted_keys & 0xFFFFFFFF
        )
        product = np.zeros((len(counts), matrix.shape[1]), np.float32)
        used_columns = np.flatnonzero(counts)
        product[used_columns] = np.add.reduceat(
            _gather_sum(half_sums, indices), column_offsets[used_columns]
        )
        return self._idf * product

    def gram_times(self, matrix: np.ndarray) -> np.ndarray:
        """Compute ``A.T @ A @ matrix``."""
        return self.transposed_times(self.times(matrix))


def _mean_gram_product(
    texts: DataFrame, columns: TermColumns, matrix: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return ``A.T @ A @ matrix`` averaged over the passages in the ``terms`` column, and the passage count."""

    def multiply_batch(batch: pa.RecordBatch) -> np.ndarray:
        passages = Passages(batch["terms"])
        return np.append(TfIdfRows(passages, columns).gram_times(matrix), len(passages))

    total = sum_arrays(
        texts.select("terms"), "terms", multiply_batch, matrix.size + 1, SLICE_BYTES
    )
    return total[:-1].reshape(matrix.shape) / max(total[-1], 1), int(total[-1])


def _nystrom_svd(
    test_matrix: np.ndarray, sketch: np.ndarray, rank: int
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate A's leading singular values and right singular vectors from ``sketch = A.T @ A @ test_matrix``."""
    eigenvalues, eigenvectors = np.linalg.eigh(
        (test_matrix.T @ sketch + sketch.T @ test_matrix) / 2
    )
    is_significant = eigenvalues > 1e-6 * eigenvalues[-1]
    directions, singular_values, _ = np.linalg.svd(
        sketch @ eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant]),
        full_matrices=False,
    )
    return singular_values[:rank], directions[:, :rank]


@dataclass(frozen=True)
class LatentSpace:
    """The leading singular values and right singular vectors of A. ``unit`` is the weighted norm of one item passage."""

    columns: TermColumns
    singular_values: np.ndarray
    directions: np.ndarray
    unit: float

    def embed(self, passages: Passages) -> np.ndarray:
        """Embed passages, damping components stronger than ``unit`` so frequent words don't dominate cosine similarity."""
        basis = self.directions / np.maximum(
            self.singular_values, self.unit, dtype=np.float32
        )
        return TfIdfRows(passages, self.columns).times(basis).astype(np.float32)


def randomised_svd(
    items: DataFrame,
    corpus: DataFrame,
    weight: float,
    rank: int,
    passes: int,
    seed: int,
) -> LatentSpace:
    """Fit a shared latent space on the hashed ``terms`` of ``items`` (which must be non-empty) and ``corpus``.

    The columns of A are the items' terms. The rows are the corpus passages, with a total weight of 1, and the item
    passages, with a total weight of ``weight``. Passages are only processed on the executors.

    Each of the ``passes`` multiplies by the Gram matrix. The last gives a Nyström approximation, so one pass is enough
    (Tropp et al., "Fixed-Rank Approximation of a Positive-Semidefinite Matrix from Streaming Data", 2017). Additional
    passes are power iterations that refine the leading components.
    """
    columns = TermColumns.of(items, compute_idf(corpus))
    n_columns = len(columns.column_idf)
    sketch = np.random.default_rng(seed).standard_normal(
        (n_columns, min(rank + 8, n_columns))
    )
    for _ in range(passes):
        test_matrix = np.linalg.qr(sketch).Q.astype(np.float32)
        item_sketch, n_item_passages = _mean_gram_product(items, columns, test_matrix)
        sketch = (
            _mean_gram_product(corpus, columns, test_matrix)[0] + weight * item_sketch
        )
    singular_values, directions = _nystrom_svd(test_matrix, sketch, rank)
    return LatentSpace(
        columns,
        singular_values,
        directions.astype(np.float32),
        (weight / n_item_passages) ** 0.5,
    )
