"""Write results as single files of any size, on any file system the session is configured for.

Rows are computed, sorted and written as part files in parallel. The merge strategy depends on the file system:

* On a mounted file system, tasks copy the parts concurrently, each to its own offset in the target file.
* Where Hadoop supports ``concat``, as on HDFS, the file system concatenates the parts without copying data.
* Elsewhere, as on S3, a file can have only one writer, so its rows are shuffled to one task, which spills as needed.
"""

from collections.abc import Callable
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from kerbline.session import get_parallelism
from kerbline.sources.filesystem import FileEntry, FileSystem
from kerbline.sources.task_files import copy_to_offset

SaveFn = Callable[[DataFrameWriter, str], None]


def compute_part_offsets(
    parts_by_target: dict[str, list[FileEntry]],
) -> list[tuple[str, str, int]]:
    """Return ``(part path, target path, byte offset in the target)`` for each part file."""
    return [
        (part.path, target, offset)
        for target, parts in parts_by_target.items()
        for part, offset in zip(
            parts, accumulate((part.size for part in parts), initial=0), strict=False
        )
    ]


def _copy_parts_to_offsets(
    spark: SparkSession, parts_by_target: dict[str, list[FileEntry]]
) -> None:
    if offsets := compute_part_offsets(parts_by_target):
        tasks = spark.createDataFrame(
            offsets, "part string, target string, offset bigint"
        ).repartition(len(offsets))
        tasks.foreach(lambda row: copy_to_offset(*row))


def _concat_parts(
    spark: SparkSession, fs: FileSystem, parts_by_target: dict[str, list[FileEntry]]
) -> None:
    """Merge the parts of each target file, and verify that its size equals their total size."""
    parts_to_copy = {}
    for target, parts in parts_by_target.items():
        parts_to_merge = [part for part in parts if part.size] or parts[:1]
        if len(parts_to_merge) == 1:
            fs.publish(parts_to_merge[0].path, target)
        elif fs.can_concatenate(target):
            fs.concatenate([part.path for part in parts_to_merge], target)
        else:
            parts_to_copy[target] = parts_to_merge
    _copy_parts_to_offsets(spark, parts_to_copy)
    for target, parts in parts_by_target.items():
        if fs.size(target) != sum(part.size for part in parts):
            raise OSError(f"{target} does not have the size of its parts")


def _repartition_for_write(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    indexed_df = df.withColumn("_row", F.monotonically_increasing_id())
    repartitioned_df = indexed_df.repartition(
        get_parallelism(df.sparkSession) if partition_cols else 1, *partition_cols
    )
    return repartitioned_df.sortWithinPartitions(*partition_cols, "_row").drop("_row")


def write_single_files(
    df: DataFrame, output_dir: str, save_fn: SaveFn, name: str | None = None
) -> None:
    """Write a new directory containing the single file ``name``, or one file per ``file_name`` if no name is given.

    Row order is preserved. Without ``name``, the rows must be sorted by ``file_name``. ``save_fn`` must write a format
    whose part files can be concatenated, such as text or CSV. The directory is published only once complete. If it
    already exists or cannot be created, an error is raised before any rows are computed.
    """
    fs = FileSystem(df.sparkSession)
    partition_cols = [] if name else ["file_name"]
    fs.require_absent(output_dir)
    with fs.draft_folder(beside=output_dir) as staging_dir:
        parts_dir = f"{staging_dir}/parts"
        merged_dir = fs.make_folder(f"{staging_dir}/joined")
        if not (fs.is_mounted(merged_dir) or fs.can_concatenate(merged_dir)):
            df = _repartition_for_write(df, partition_cols)
        writer = df.write.option("maxRecordsPerFile", 0).option("compression", "none")
        save_fn(
            writer.partitionBy(*partition_cols) if partition_cols else writer, parts_dir
        )
        if name:
            parts_by_file = {name: fs.entries(parts_dir)}
        else:
            parts_by_file = {
                unquote(entry.name.partition("=")[2]): fs.entries(entry.path)
                for entry in fs.entries(parts_dir)
            }
        _concat_parts(
            df.sparkSession,
            fs,
            {
                f"{merged_dir}/{file}": sort_parts_by_task(parts)
                for file, parts in parts_by_file.items()
            },
        )
        fs.publish(merged_dir, output_dir)


def sort_parts_by_task(parts: list[FileEntry]) -> list[FileEntry]:
    """Sort part files by the task number in ``part-00012-...``, since lexicographic order breaks beyond five digits."""
    return sorted(parts, key=lambda part: int(part.name.split("-")[1]))
