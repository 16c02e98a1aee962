"""Tokenization with the ``tokenizers`` library, using a word-level cache to avoid re-encoding repeated words."""

from array import array
from functools import cached_property
from itertools import batched, chain, compress, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from kerbline.llm.ragged import from_binary, to_binary, to_lists
from kerbline.llm.words import split_words

_WORD_CACHE_SIZE = 1 << 19
_MAX_CACHED_WORD_LENGTH = 32
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_WORDS_PER_CALL = 256
_TRAILING_PUNCTUATION = b".,;:!?#$%&*"
# Synthetic text that covers every kind of split made by word-level encoding.
_PROBE_TEXT = (
    " The  bus's late,\n\tisn't it?!\r\n\x0bÉté 12.5%\x0c a.b;c:d#e$f%g&h*i.'s ́x "
)


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between an ASCII letter and trailing punctuation, greatly reducing the distinct word count."""
    data, offsets = from_binary(texts)
    punctuation_table = bytes(byte in _TRAILING_PUNCTUATION for byte in range(256))
    preceding_indices = np.flatnonzero(
        np.frombuffer(data[1:].tobytes().translate(punctuation_table), bool)
    )
    lowercased = data[preceding_indices] | 0x20
    splits = preceding_indices[(lowercased >= ord("a")) & (lowercased <= ord("z"))] + 1
    return to_binary(
        np.insert(data, splits, ord(" ")), offsets + np.searchsorted(splits, offsets)
    ).view(pa.string())


class _LatinWordEncoder:
    """Encodes words of Latin letters directly with a tokenizer's model, which must have an end-of-word suffix.

    Normalisation and pre-tokenization cost more than the BPE merges. These words need no splitting and can be
    normalised one character at a time.
    """

    def __init__(self, tokenizer: Tokenizer):
        def normalize_letter(letter: str) -> str:
            normalized = (
                tokenizer.normalizer.normalize_str(letter)
                if tokenizer.normalizer
                else letter
            )
            return "".join(
                part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            )

        self._spelling = [
            normalize_letter(char) if char in _LATIN_LETTERS else char
            for char in map(chr, range(256))
        ]
        self._model = Tokenizer(tokenizer.model)
        self._model.pre_tokenizer = CharDelimiterSplit(" ")
        vocabulary = self._model.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True

    def __call__(self, words: list[str]) -> np.ndarray:
        """Return the token ids of each word as bytes."""
        lines = [
            " ".join(batch).translate(self._spelling)
            for batch in batched(words, _WORDS_PER_CALL)
        ]
        encodings = (
            self._model.encode_batch_fast([line], add_special_tokens=False)[0]
            for line in lines
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return to_binary(
            ids, np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        ).to_numpy(zero_copy_only=False)


class TextEncoder:
    """Encodes texts like ``Tokenizer.encode`` without adding special tokens. The tokenizer is broadcast to executors.

    A tokenizer that drops whitespace and splits on punctuation gives the same ids when run word by word, so each
    Python worker keeps a bounded cache of encoded words. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str):
        self._definition = spark.sparkContext.broadcast(
            Path(tokenizer_path).read_text(encoding="utf-8")
        )
        # A broadcast value persists across tasks in a Python worker, so this dict acts as a per-worker cache.
        self._remembered = spark.sparkContext.broadcast({})

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _works_by_word(self) -> bool:
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = _PROBE_TEXT.join(["", *added_tokens, ""])
        words = split_words(_separate_punctuation(pa.array([probe])))
        return b"".join(
            map(self._encode, words.distinct.take(words.codes).to_pylist())
        ) == self._encode(probe)

    @cached_property
    def _letter_words(self) -> _LatinWordEncoder | None:
        """The fast-path encoder for words of Latin letters, or None if it doesn't reproduce this tokenizer's ids."""
        if not getattr(self._tokenizer.model, "end_of_word_suffix", None):
            return None
        added = filter(
            str.isalpha,
            (
                token.content
                for token in self._tokenizer.get_added_tokens_decoder().values()
            ),
        )
        encoder = _LatinWordEncoder(self._tokenizer)
        probe = [*_LATIN_LETTERS, _LATIN_LETTERS, *added]
        return (
            encoder if list(encoder(probe)) == list(map(self._encode, probe)) else None
        )

    def _encode(self, text: str) -> bytes:
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def _encode_new(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.to_numpy(zero_copy_only=False)
        encoded = np.empty(len(distinct_words), object)
        is_latin = np.zeros(len(words), bool)
        if self._letter_words:
            is_latin = np.asarray(
                pc.match_substring_regex(distinct_words, f"^[{_LATIN_LETTERS}]+$")
            )
            encoded[is_latin] = self._letter_words(words[is_latin].tolist())
        for i in np.flatnonzero(~is_latin):
            encoded[i] = self._encode(words[i])
        cache = self._remembered.value
        is_short = pc.utf8_length(distinct_words).to_numpy() <= _MAX_CACHED_WORD_LENGTH
        cacheable = compress(zip(words, encoded, strict=True), is_short)
        cache.update(islice(cacheable, _WORD_CACHE_SIZE - len(cache)))
        return pa.array(encoded, pa.binary())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        cached = pa.array(
            list(map(self._remembered.value.get, words.to_numpy(zero_copy_only=False))),
            pa.binary(),
        )
        is_cache_miss = cached.is_null()
        return pc.replace_with_mask(
            cached, is_cache_miss, self._encode_new(words.filter(is_cache_miss))
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ``uint32`` token ids and the per-text offsets. Null texts are treated as empty."""
        texts = texts.fill_null("")
        if not self._works_by_word:
            return from_binary(
                pa.array(map(self._encode, texts.to_pylist()), pa.binary()), np.uint32
            )
        words = split_words(_separate_punctuation(texts))
        return words.expand(
            to_lists(*from_binary(self._encode_words(words.distinct), np.uint32))
        )
