"""Read and write directories of custom-format files, with a manifest that marks the directory as complete.

Only files listed in the manifest are read, so partial files left by a lost executor are ignored.
"""

import json
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from kerbline.llm.batches import Columns, map_partitions, slice_batches
from kerbline.sources.filesystem import FileSystem
from kerbline.sources.task_files import (
    create_file,
    open_file,
    require_supported_filesystem,
)

MANIFEST_FILE = "manifest.json"


def _with_file_numbers(
    batches: Iterable[pa.RecordBatch], file_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    bytes_seen = 0
    for batch in batches:
        yield bytes_seen // file_bytes, batch
        bytes_seen += batch.nbytes


def write_file_set(
    df: DataFrame,
    column: str,
    directory: str,
    suffix: str,
    write_file: Callable[[Iterator[pa.RecordBatch], pa.NativeFile], int],
    file_bytes: int,
) -> None:
    """Write ``df`` to a new directory, rolling over to a new file after about ``file_bytes`` of input.

    ``write_file`` receives one file's rows as batches sliced by ``column``, and returns the number of items written.
    File names sort in row order.
    """
    fs = FileSystem(df.sparkSession)
    fs.require_absent(directory)
    directory = fs.qualified(directory)
    require_supported_filesystem(directory)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for file_number, group in groupby(
            _with_file_numbers(slice_batches(batches, column), file_bytes),
            lambda pair: pair[0],
        ):
            name = (
                f"shard-{TaskContext.get().partitionId():07d}-{file_number:07d}{suffix}"
            )
            with create_file(f"{directory}/{name}") as stream:
                item_count = write_file((batch for _, batch in group), stream)
            yield [name], [item_count]

    written_files = map_partitions(
        df, write_partition, "name string, items bigint"
    ).collect()
    fs.publish_text(
        f"{directory}/{MANIFEST_FILE}",
        json.dumps(dict(sorted(written_files)), indent=0),
    )


def read_file_set(
    spark: SparkSession,
    directory: str,
    read_file: Callable[[pa.NativeFile, int], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Read a file set with one task per file. ``read_file`` receives the open file and its global item offset."""
    fs = FileSystem(spark)
    directory = fs.qualified(directory)
    names, offsets = [], [0]
    for name, item_count in json.loads(
        fs.read_text(f"{directory}/{MANIFEST_FILE}")
    ).items():
        names.append(name)
        offsets.append(offsets[-1] + item_count)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for file in batch.to_pylist():
                with open_file(f"{directory}/{file['name']}") as stream:
                    yield from read_file(stream, file["before"])

    file_table = pa.table(
        {
            "name": pa.array(names, pa.string()),
            "before": pa.array(offsets[:-1], pa.int64()),
        }
    )
    return map_partitions(
        spark.createDataFrame(file_table).repartition(max(len(names), 1)),
        read_partition,
        schema,
    )
