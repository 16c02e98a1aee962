"""Cross join a few large rows (blocks) with every shard of a corpus, without a shuffle or a broadcast."""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from kerbline.llm.batches import Columns, map_partitions, slice_batches
from kerbline.llm.ragged import lengths_to_offsets, to_lists

SLICE_BYTES = 1 << 20
_SHARD_BYTES = 1 << 22

Kernel = Callable[[pa.StructScalar, Iterator[pa.RecordBatch]], Iterable[Columns]]


def map_shards(
    blocks_df: DataFrame, corpus_df: DataFrame, kernel: Kernel, schema: str
) -> DataFrame:
    """Apply ``kernel`` to each row of ``blocks_df`` paired with the slices of each partition of ``corpus_df``.

    Blocks are identified by the ``block`` column, and slices are sized by the ``terms`` column. Each task reads its
    partition once for all blocks.
    """

    def pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "terms", _SHARD_BYTES):
            yield [to_lists(batch.to_struct_array(), lengths_to_offsets([len(batch)]))]

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (row for batch in batches for row in batch.to_struct_array())
        for _, group in groupby(rows, lambda row: row["block"].as_py()):
            first_row = next(group)
            shards = (
                pa.RecordBatch.from_struct_array(row["shard"].values)
                for row in chain([first_row], group)
            )
            yield from kernel(first_row, slice_batches(shards, "terms", SLICE_BYTES))

    shards_df = map_partitions(
        corpus_df, pack_shards, f"shard array<{corpus_df.schema.simpleString()}>"
    )
    return map_partitions(
        blocks_df.coalesce(1).crossJoin(shards_df.hint("shuffle_replicate_nl")),
        apply_kernel,
        schema,
    )
