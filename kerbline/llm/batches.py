"""Spark execution helpers for corpus operators: Arrow kernels over size-bounded slices, and intermediate tables."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbline.llm.ragged import cuts, lengths_to_offsets
from kerbline.session import create_scratch_dir, get_parallelism
from kerbline.sources.filesystem import FileSystem

SLICE_BYTES = 1 << 21
_SUM_PARTITIONS = 1024
_RANKING_SALT_BUCKETS = 64
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_WORKING_FOLDERS: ContextVar[list[str]] = ContextVar("working_folders")

Columns = Sequence[pa.Array | np.ndarray | Sequence]


def fingerprint(text_col: str = "text") -> Column:
    """Return the 160-bit SHA-1 hash of a text column, as a join or grouping key. Null and empty texts hash the same."""
    return F.unhex(F.sha1(F.coalesce(text_col, F.lit("")))).alias("fingerprint")


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[list[str]]:
    """Track the tables materialised in this context and delete them on exit.

    Yields their directories, oldest first. Remove a directory from the list to keep it.
    """
    scratch_dirs = []
    token = _WORKING_FOLDERS.set(scratch_dirs)
    try:
        yield scratch_dirs
    finally:
        _WORKING_FOLDERS.reset(token)
        for scratch_dir in scratch_dirs:
            FileSystem(spark).remove(scratch_dir)


def materialise(df: DataFrame, table_name: str) -> DataFrame:
    """Write a DataFrame as Parquet to the shared scratch directory, which survives executor loss, and read it back.

    Unlike a checkpoint, the table is compressed and columnar. Upstream shuffle files are released immediately.
    """
    spark = df.sparkSession
    scratch_dir = create_scratch_dir(spark, table_name)
    _WORKING_FOLDERS.get([]).append(scratch_dir)
    path = f"{scratch_dir}/{table_name}"
    original_conf = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_conf)
    return spark.read.schema(df.schema).parquet(path)


def run_stages(
    df: DataFrame, stages: Iterable[tuple[str, Callable[[DataFrame], DataFrame]]]
) -> DataFrame:
    """Materialise each stage's output in order, then delete its intermediate tables and the previous stage's output."""
    previous_output_dirs = []
    for name, stage in stages:
        with working_tables(df.sparkSession) as scratch_dirs:
            df = materialise(stage(df), name)
            scratch_dirs[-1:], previous_output_dirs = (
                previous_output_dirs,
                scratch_dirs[-1:],
            )
    return df


def with_unique_id(df: DataFrame, id_col: str, table_name: str) -> DataFrame:
    """Add a unique ID column. The result is materialised so that task retries cannot change the IDs."""
    return materialise(
        df.withColumn(id_col, F.monotonically_increasing_id()), table_name
    )


def bounded_sample(df: DataFrame, limit: int, seed: int) -> DataFrame:
    """Return the ``limit`` rows with the lowest hash. A count-based prefilter keeps the final task's input small."""
    unit_hash = (F.xxhash64(F.lit(seed), *df.columns) / 2.0**64) + 0.5
    return (
        df.where(unit_hash <= (1.2 * limit + 100) / max(df.count(), 1))
        .orderBy(unit_hash)
        .limit(limit)
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return each group's top ``limit`` rows with their ``rank``. Groups are pruned per task, then per salt bucket."""

    def take_top_n(input_df: DataFrame, *salt_cols: str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*keys, *salt_cols).orderBy(*order_by)
        )
        return input_df.withColumn("rank", rank).where(F.col("rank") <= limit)

    salted_df = df.withColumn("salt", F.spark_partition_id() % _RANKING_SALT_BUCKETS)
    return take_top_n(take_top_n(salted_df, "salt").drop("salt"))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that a string or binary column holds at most ``max_bytes``, or a single value, per slice."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, stop in cuts(lengths_to_offsets(lengths), max_bytes):
            yield batch.slice(start, stop - start)


def _to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def map_partitions(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a kernel that yields plain columns in ``schema`` order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            _to_batch(columns, arrow_schema) for columns in kernel(batches)
        ),
        schema,
    )


def map_slices(
    df: DataFrame, column: str, kernel: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply the kernel to each slice of rows, with slices bounded by the byte size of ``column``."""
    return map_partitions(
        df, lambda batches: map(kernel, slice_batches(batches, column)), schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply the kernel to each group, distributing the groups across all cores. Groups must be bounded in size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_kernel(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [_to_batch(columns, arrow_schema) for columns in kernel(table)],
            arrow_schema,
        )

    return (
        df.repartition(get_parallelism(df.sparkSession), *keys)
        .groupBy(*keys)
        .applyInArrow(apply_kernel, schema)
    )


def with_computed_columns(
    df: DataFrame,
    inputs: dict[str, Column],
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema`` with the kernel's output.

    Only ``inputs`` are sent to Python, in slices bounded by the byte size of the first input.
    """
    output_schema = StructType.fromDDL(schema)
    input_names = list(inputs)
    arrow_schema = to_arrow_schema(output_schema)

    @F.arrow_udf(output_schema)
    def compute(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        record_batches = (
            pa.record_batch(
                list(arrays) if len(input_names) > 1 else [arrays], names=input_names
            )
            for arrays in batches
        )
        for batch in slice_batches(record_batches, input_names[0], slice_bytes):
            yield _to_batch(kernel(batch), arrow_schema).to_struct_array()

    passthrough_cols = df.drop(*output_schema.names).columns
    combined_df = df.select(
        F.struct("*").alias("given"), compute(*inputs.values()).alias("computed")
    )
    return combined_df.select(
        *(F.col("given")[name].alias(name) for name in passthrough_cols), "computed.*"
    )


def sum_arrays(
    df: DataFrame,
    column: str,
    kernel: Callable[[pa.RecordBatch], np.ndarray],
    size: int,
    slice_bytes=SLICE_BYTES,
) -> np.ndarray:
    """Return the element-wise sum of the 1-D arrays of length ``size`` that the kernel produces for each slice.

    Each task computes a partial sum. These are reduced in parallel chunks, so only the total reaches the driver.
    """

    def sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partial_sum = sum(
            map(kernel, slice_batches(batches, column, slice_bytes)), np.zeros(size)
        )
        if partial_sum.any():
            yield range(_SUM_PARTITIONS), [
                chunk.tobytes()
                for chunk in np.array_split(partial_sum, _SUM_PARTITIONS)
            ]

    def merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = {}
        for batch in batches:
            for row in batch.to_pylist():
                totals[row["part"]] = totals.get(row["part"], 0) + np.frombuffer(
                    row["values"]
                )
        yield list(totals), [total.tobytes() for total in totals.values()]

    schema = "part int, values binary"
    chunks_df = map_partitions(
        map_partitions(df, sum_slices, schema).repartition("part"),
        merge_partial_sums,
        schema,
    )
    buffer = b"".join(values for _, values in sorted(chunks_df.collect()))
    return np.frombuffer(buffer) if buffer else np.zeros(size)
