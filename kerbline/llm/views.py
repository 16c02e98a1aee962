"""Feature extraction for two separate views of a document, each a set of hashed binary features.

The content view encodes which terms and punctuation occur in the text. The metadata view encodes the page's source
and text statistics, such as length and character class ratios, but none of its words.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbline.llm.ragged import (
    from_binary,
    lengths_to_offsets,
    parent_indices,
    sorted_distinct,
    to_lists,
)
from kerbline.llm.words import Words, hash_strings, split_terms, split_words

VIEWS = ("content", "metadata")
FEATURE_BITS = 22
N_FEATURES = 1 << FEATURE_BITS
# Each statistic is encoded as one binary feature per threshold, set when the value is at or above that threshold.
_SIZE_BINS = 4.0 ** np.arange(10)
_WORD_LENGTH_BINS = np.array([3, 4, 5, 6, 7, 8, 10, 14])
_RATIO_BINS = np.array([0.03, 0.06, 0.1, 0.15, 0.2, 0.3, 0.5, 0.7])


def _build_feature_sets(
    text_indices: np.ndarray, features: np.ndarray, n_texts: int
) -> pa.ListArray:
    """Group (text index, feature) pairs into a list of distinct features per text."""
    pairs = sorted_distinct((text_indices << FEATURE_BITS) | features)
    offsets = np.searchsorted(pairs, np.arange(n_texts + 1) << FEATURE_BITS)
    return to_lists((pairs & (N_FEATURES - 1)).astype(np.int32), offsets)


def _hash_features(strings: pa.Array, salt: int = 0) -> np.ndarray:
    return ((hash_strings(strings) + salt) & (N_FEATURES - 1)).astype(np.int64)


def _extract_content_features(words: Words) -> pa.ListArray:
    terms = split_terms(words)
    punct = split_words(
        pc.replace_substring_regex(words.distinct, r"[\pL\pM\pN]+", " ")
    )
    punct_features, punct_offsets = words.expand(
        to_lists(_hash_features(punct.distinct)[punct.codes], punct.offsets)
    )
    return _build_feature_sets(
        np.concatenate([parent_indices(terms.offsets), parent_indices(punct_offsets)]),
        np.concatenate([_hash_features(terms.distinct)[terms.codes], punct_features]),
        len(words.counts),
    )


def _compute_text_stats(
    texts: pa.Array, words: Words
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Compute per-text statistics, each returned as a ``(values, bin thresholds)`` pair."""
    data, offsets = from_binary(words.distinct)
    n_words = np.maximum(words.counts, 1)
    word_bytes = np.maximum(words.sum_by_text(np.diff(offsets)), 1)
    n_lines = pc.count_substring(texts, "\n").to_numpy() + 1
    text_indices = parent_indices(words.offsets)

    def compute_byte_ratio(characters: str) -> np.ndarray:
        is_match = np.isin(np.arange(256), list(characters.encode()))[data]
        return (
            words.sum_by_text(np.diff(lengths_to_offsets(is_match)[offsets]))
            / word_bytes
        )

    word_keys = (text_indices << 32) | words.codes
    n_distinct = np.bincount(sorted_distinct(word_keys) >> 32, minlength=len(texts))
    n_consecutive_repeats = np.bincount(
        text_indices[1:][word_keys[1:] == word_keys[:-1]], minlength=len(texts)
    )
    is_punct_only = ~pc.match_substring_regex(words.distinct, r"[\pL\pN]").to_numpy(
        zero_copy_only=False
    )
    symbols = "".join(set(string.punctuation) - set(".,"))
    ratios = (
        *map(compute_byte_ratio, (string.ascii_uppercase, string.digits, symbols)),
        (words.counts - n_distinct) / n_words,
        n_consecutive_repeats / n_words,
        words.sum_by_text(is_punct_only) / n_words,
    )
    return [
        (words.counts, _SIZE_BINS),
        (words.counts / n_lines, _SIZE_BINS),
        (word_bytes / n_words, _WORD_LENGTH_BINS),
        *((ratio, _RATIO_BINS) for ratio in ratios),
    ]


def _extract_metadata_features(
    texts: pa.Array, words: Words, categories: list[pa.Array]
) -> pa.ListArray:
    meets_threshold = np.hstack(
        [values[:, None] >= bins for values, bins in _compute_text_stats(texts, words)]
    )
    stat_rows, stat_features = np.nonzero(meets_threshold)
    category_features = [
        _hash_features(values.fill_null(""), salt)
        for salt, values in enumerate(categories)
    ]
    category_rows = [np.arange(len(texts))] * len(category_features)
    return _build_feature_sets(
        np.concatenate([stat_rows, *category_rows]),
        np.concatenate([stat_features, *category_features]),
        len(texts),
    )


def extract_view_features(
    texts: pa.Array, categories: list[pa.Array]
) -> dict[str, pa.ListArray]:
    """Extract each view's features from a batch of texts and categorical columns. Nulls are treated as empty."""
    texts = texts.fill_null("")
    words = split_words(texts)
    return {
        "content": _extract_content_features(words),
        "metadata": _extract_metadata_features(texts, words, categories),
    }
