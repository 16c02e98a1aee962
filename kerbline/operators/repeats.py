"""Deduplication of wide rows, with a bounded number of rows per task.

``distinct`` first partially aggregates each file split in a hash table. When most rows are unique this does not shrink
the shuffle, and a compressed split has so many rows that the table spills. Rows are therefore shuffled as they are read
and deduplicated afterwards. Only heavily duplicated rows are still pre-aggregated, since they would all go to one task.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbline.session import get_parallelism

# Target number of rows per sort task, or about 100 MB of raw pings.
WIDE_ROWS_PER_TASK = 1 << 18
# Rows are counted per hash bucket. A bucket that exceeds the mean by this fraction of a task's rows counts as skewed.
_NUM_BUCKETS = 1 << 10
_SKEW_THRESHOLD = 1 / 8
# Spark streams shuffle writes for up to this many partitions. Above that, it buffers the rows of a whole split.
_MAX_STREAMED_TASKS = 200
# Tasks may take up to this multiple of their target row count if that keeps the shuffle streamed.
_MAX_OVERLOAD_FACTOR = 6


def estimate_sort_tasks(spark: SparkSession, rows: int) -> int | None:
    """Return the task count for sorting ``rows`` wide rows, or ``None`` to defer to Spark if one per core is enough."""
    num_tasks = math.ceil(rows / WIDE_ROWS_PER_TASK)
    if (
        get_parallelism(spark)
        <= _MAX_STREAMED_TASKS
        < num_tasks
        <= _MAX_OVERLOAD_FACTOR * _MAX_STREAMED_TASKS
    ):
        return _MAX_STREAMED_TASKS
    return num_tasks if num_tasks > spark.sparkContext.defaultParallelism else None


def _deduplicate_by_sort(rows: DataFrame, num_tasks: int | None) -> DataFrame:
    """Deduplicate rows by sorting. After a shuffle, ``distinct`` would hold the rows in two hash tables."""
    partitioned = (
        rows.repartition(num_tasks, *rows.columns)
        if num_tasks
        else rows.repartition(*rows.columns)
    )
    row_number = F.row_number().over(
        Window.partitionBy(*rows.columns).orderBy(rows.columns[0])
    )
    return partitioned.withColumn("_copy", row_number).filter("_copy = 1").drop("_copy")


def distinct_rows(
    rows: DataFrame, keys: Sequence[str], unfiltered: DataFrame
) -> DataFrame:
    """Return the same rows as ``rows.distinct()``.

    Runs an eager count to choose the number of tasks and detect skew. The count reads only ``keys``, a few columns that
    distinguish most rows, and reads them from the ``unfiltered`` input, since a filter may need every column.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_NUM_BUCKETS))
    bucket_sizes = dict(unfiltered.groupBy(bucket).count().collect())
    total = sum(bucket_sizes.values())
    skewed_buckets = [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size > total / _NUM_BUCKETS + _SKEW_THRESHOLD * WIDE_ROWS_PER_TASK
    ]
    num_tasks = estimate_sort_tasks(rows.sparkSession, total)
    if not skewed_buckets:
        return _deduplicate_by_sort(rows, num_tasks)
    is_skewed = bucket.isin(skewed_buckets)
    return _deduplicate_by_sort(rows.filter(~is_skewed), num_tasks).union(
        rows.filter(is_skewed).distinct()
    )
