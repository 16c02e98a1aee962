"""Tokenise a batch of texts into dictionary-encoded words, so that expensive work runs once per distinct word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from kerbline.llm.ragged import (
    from_binary,
    from_lists,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_lists,
)

# Lookup table of the bytes that can be part of a term, once non-ASCII punctuation and symbols have been removed.
_IS_TERM_BYTE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_POSITION_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. The words of text ``i`` are ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def encode(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def sum_by_text(self, per_distinct_word: np.ndarray) -> np.ndarray:
        return np.bincount(
            parent_indices(self.offsets),
            per_distinct_word[self.codes],
            len(self.counts),
        ).astype(float)

    def expand(self, per_distinct_word: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Replace each word with its list of values, and return the flattened values and per-text offsets."""
        values, word_offsets = from_lists(per_distinct_word.take(self.codes))
        return values, word_offsets[self.offsets]


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace. A null text has no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    is_word = pc.binary_length(words).to_numpy() > 0
    blanks = np.flatnonzero(~is_word)
    return Words.encode(
        words.filter(is_word) if len(blanks) else words,
        offsets - np.searchsorted(blanks, offsets),
    )


def split_terms(words: Words) -> Words:
    """Split words into terms: lower-cased runs of letters and digits."""
    terms = split_words(
        pc.utf8_lower(pc.replace_substring_regex(words.distinct, r"[^\pL\pM\pN]+", " "))
    )
    return Words(terms.distinct, *words.expand(to_lists(terms.codes, terms.offsets)))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string. The input must not contain nulls."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so that every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of the terms that ``split_terms`` would produce, and the per-text offsets into them.

    Terms are read in place in 8-byte chunks, which is faster than dictionary-encoding them.
    """
    cleaned = pc.replace_substring_regex(
        texts.fill_null(""), r"[^\x00-\x7F\pL\pM\pN]+", " "
    )
    data, offsets = from_binary(
        pc.binary_replace_slice(pc.utf8_lower(cleaned), 0, 0, " ")
    )
    padded = data.tobytes() + bytes(8)
    in_term = np.frombuffer(padded.translate(_IS_TERM_BYTE), bool)
    starts, stops = (np.flatnonzero(in_term[1:] != in_term[:-1]) + 1).reshape(-1, 2).T
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def read_chunks(chunk_starts: np.ndarray, term_stops: np.ndarray) -> np.ndarray:
        return uint64_view[chunk_starts] << (
            8 * np.maximum(chunk_starts + 8 - term_stops, 0)
        ).view(np.uint64)

    hashes = mix64(read_chunks(starts, stops))
    long_terms = np.flatnonzero(stops - starts > 8)
    tail_counts = (stops[long_terms] - starts[long_terms] - 1) // 8
    terms = np.repeat(long_terms, tail_counts)
    positions = concat_ranges(np.ones_like(tail_counts), tail_counts)
    tails = (
        read_chunks(starts[terms] + 8 * positions, stops[terms])
        + positions.view(np.uint64) * _POSITION_MULTIPLIER
    )
    np.add.at(hashes, terms, mix64(tails))
    return hashes, np.searchsorted(starts, offsets)
