"""Term frequency counting over corpus shards."""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from kerbline.llm.batches import slice_batches
from kerbline.llm.ragged import from_binary, parent_indices, run_offsets, to_binary
from kerbline.llm.words import split_words

SHARD_BYTES = 1 << 23
SHARD_ROWS = 1 << 13


@dataclass(frozen=True)
class TermCounts:
    """Sparse term frequencies, sorted by term index and then text index.

    Term ``distinct[terms[i]]`` occurs ``counts[i]`` times in the text at index ``texts[i]``.
    """

    distinct: pa.StringArray
    terms: np.ndarray
    texts: np.ndarray
    counts: np.ndarray


def count_terms(texts: pa.Array, with_digits: bool) -> TermCounts:
    """Count the occurrences of each term in each text.

    A term is a run of ASCII letters, non-ASCII characters and, if ``with_digits`` is set, digits. Only ASCII letters
    are lowercased.
    """
    term_chars = string.ascii_letters + string.digits * with_digits
    table = bytes(
        byte if byte > 127 or chr(byte) in term_chars else ord(" ")
        for byte in range(256)
    ).lower()
    data, offsets = from_binary(texts.fill_null(""))
    words = split_words(
        to_binary(
            np.frombuffer(data.tobytes().translate(table), np.uint8), offsets
        ).view(pa.string())
    )
    pairs = np.sort(words.codes.astype(np.int64) << 32 | parent_indices(words.offsets))
    pair_offsets = run_offsets(pairs)
    distinct_pairs = pairs[pair_offsets[:-1]]
    return TermCounts(
        words.distinct,
        distinct_pairs >> 32,
        distinct_pairs & 0xFFFFFFFF,
        np.diff(pair_offsets),
    )


def iter_text_shards(
    batches: Iterable[pa.RecordBatch], max_rows: int = SHARD_ROWS
) -> Iterator[pa.RecordBatch]:
    """Regroup batches into shards of at most ``max_rows`` rows and ``SHARD_BYTES`` of ``text``.

    A single text that exceeds the byte limit gets its own shard.
    """
    buffer, n_rows, n_bytes = [], 0, 0
    for batch in slice_batches(batches, "text", SHARD_BYTES // 8):
        for chunk in (
            batch.slice(start, max_rows) for start in range(0, len(batch), max_rows)
        ):
            if buffer and (
                n_rows + len(chunk) > max_rows
                or n_bytes + chunk["text"].nbytes > SHARD_BYTES
            ):
                yield pa.concat_batches(buffer)
                buffer, n_rows, n_bytes = [], 0, 0
            buffer.append(chunk)
            n_rows = n_rows + len(chunk)
            n_bytes = n_bytes + chunk["text"].nbytes
    if buffer:
        yield pa.concat_batches(buffer)
