"""Read and write token ids as Simple-8b compressed files, in document order.

A file is a sequence of little-endian 64-bit words:

1. the packed token ids, in blocks that can be unpacked independently;
2. the packed index: the word count and token count of each block, then each document's token count, delta from the
   previous ``doc_id`` modulo 2**64, and null flag (1 if ``doc_id`` is null);
3. the trailer: the number of packed token words, the block count, the document count and ``MAGIC``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm.batches import Columns
from kerbline.llm.file_sets import read_file_set, write_file_set
from kerbline.llm.ragged import cuts, lengths_to_offsets, to_binary, to_lists
from kerbline.llm.simple8b import BLOCK_VALUES, pack, unpack
from kerbline.llm.tokenizing import TextEncoder

MAGIC = int.from_bytes(b"S8BTOK01", "little")
_WORD = np.dtype("<u8")
_TRAILER_WORDS = 4
_IDS_PER_READ = 1 << 19


class TokenFileWriter:
    """Appends documents to an open token file. Only the index is kept in memory."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        self._index = []

    def append(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        words, block_offsets = pack(token_ids)
        self._stream.write(words.astype(_WORD).tobytes())
        block_tokens = np.minimum(
            BLOCK_VALUES, np.arange(len(token_ids), 0, -BLOCK_VALUES)
        )
        filled_doc_ids = doc_ids.fill_null(0).to_numpy()
        is_null = doc_ids.is_null().to_numpy(zero_copy_only=False)
        index_columns = (
            np.diff(block_offsets),
            block_tokens,
            np.diff(offsets),
            filled_doc_ids,
            is_null,
        )
        self._index.append([column.astype(np.uint64) for column in index_columns])

    def finish(self) -> int:
        """Write the index and trailer, and return the total token count. Requires at least one appended document."""
        block_words, block_tokens, lengths, doc_ids, is_null = map(
            np.concatenate, zip(*self._index, strict=True)
        )
        deltas = np.diff(doc_ids, prepend=np.uint64(0))
        index, _ = pack(
            np.concatenate([block_words, block_tokens, lengths, deltas, is_null])
        )
        trailer = np.array(
            [block_words.sum(), len(block_words), len(lengths), MAGIC], np.uint64
        )
        self._stream.write(np.concatenate([index, trailer]).astype(_WORD).tobytes())
        return int(lengths.sum())


class TokenFileReader:
    """Random-access reader for an open token file. Document ``doc_ids[i]`` spans ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        trailer_start = stream.size() // _WORD.itemsize - _TRAILER_WORDS
        if (
            trailer_start < 0
            or self._words(trailer_start, trailer_start + _TRAILER_WORDS)[-1] != MAGIC
        ):
            raise ValueError("not a token file, or one that was cut short")
        index_start, n_blocks, n_docs, _ = self._words(
            trailer_start, trailer_start + _TRAILER_WORDS
        ).tolist()
        index = unpack(self._words(index_start, trailer_start)).view(np.int64)
        section_offsets = np.cumsum([n_blocks, n_blocks, n_docs, n_docs])
        block_words, block_tokens, lengths, deltas, is_null = np.split(
            index, section_offsets
        )
        self._block_words = lengths_to_offsets(block_words)
        self._block_ids = lengths_to_offsets(block_tokens)
        self.doc_ids = pa.array(np.cumsum(deltas), mask=is_null == 1)
        self.offsets = lengths_to_offsets(lengths)

    def _words(self, start: int, stop: int) -> np.ndarray:
        return np.frombuffer(
            self._stream.read_at(
                (stop - start) * _WORD.itemsize, start * _WORD.itemsize
            ),
            _WORD,
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the blocks that overlap the range."""
        start_block = np.searchsorted(self._block_ids, start, side="right") - 1
        stop_block = np.searchsorted(self._block_ids, stop)
        values = unpack(
            self._words(self._block_words[start_block], self._block_words[stop_block])
        )
        return values[
            start - self._block_ids[start_block] : stop - self._block_ids[start_block]
        ].astype("<u4")


def write_token_files(
    documents_df: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    max_file_bytes: int = 1 << 28,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the token ids to a new directory, sorted by ``doc_id``.

    The texts are shuffled once, to range partition them by ``doc_id``. Each file covers at most about
    ``max_file_bytes`` of text.

    A null or empty text produces only ``end_id``, and texts are not truncated. Every row is written, including
    duplicates. Null ``doc_id`` values sort last, and rows with the same ``doc_id`` are ordered by text hash. Empty
    input produces a directory with no token files. Other columns are ignored.
    """
    encoder = TextEncoder(documents_df.sparkSession, tokenizer_path)

    def write_file(batches: Iterator[pa.RecordBatch], stream: pa.NativeFile) -> int:
        writer = TokenFileWriter(stream)
        for batch in batches:
            ids, offsets = encoder(batch["text"])
            writer.append(
                batch["doc_id"],
                np.insert(ids, offsets[1:], end_id),
                offsets + np.arange(len(offsets)),
            )
        return writer.finish()

    sort_keys = (F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    # The order of duplicate rows doesn't matter, so salt with the source partition id to avoid skew.
    salted_df = documents_df.select(
        "doc_id", "text", F.spark_partition_id().alias("origin")
    )
    sorted_df = (
        salted_df.repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .drop("origin")
    )
    write_file_set(sorted_df, "text", output_dir, ".s8b", write_file, max_file_bytes)


def read_token_files(
    spark: SparkSession, input_dir: str, as_bytes: bool = False
) -> DataFrame:
    """Read one ``(doc_id, start, ids)`` row per document, where ``start`` is its global token offset.

    With ``as_bytes``, ``ids`` is a binary value of little-endian ``uint32``, the layout that a trainer memory-maps.
    """

    def read_file(stream: pa.NativeFile, base_offset: int) -> Iterator[Columns]:
        reader = TokenFileReader(stream)
        for start, stop in cuts(reader.offsets, _IDS_PER_READ):
            offsets = reader.offsets[start : stop + 1]
            ids = (to_binary if as_bytes else to_lists)(
                reader.ids(offsets[0], offsets[-1]), offsets - offsets[0]
            )
            yield reader.doc_ids[start:stop], base_offset + offsets[:-1], ids

    schema = (
        f"doc_id bigint, start bigint, ids {'binary' if as_bytes else 'array<int>'}"
    )
    return read_file_set(spark, input_dir, read_file, schema)
