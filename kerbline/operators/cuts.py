"""Sample-based range partitioning that splits skewed groups so that ordered operations can run in parallel.

A window partitioned by line, stop or vehicle processes each group in one task, and a hot key can hold a large fraction
of all pings, even at a single timestamp. To handle this skew, a bounded sample is sorted and every eighth row becomes a
range boundary (a *cut*). The rows of a group between two boundaries form a *slice*, and windows run within slices.

Boundaries are literals that do not affect the result, so they need not occur in the data. The sample can therefore come
from the unparsed feed, nothing has to be persisted, and a retried task partitions its rows deterministically.
Boundaries cannot separate identical rows. If the sample shows heavy duplication, identical rows are collapsed into one
row with a ``copies`` count for the shuffle, then expanded again across many tasks.

Rows with a fingerprint (see ``cleaning``) are deduplicated. Duplicates land in the same slice and are dropped there;
only heavy duplication triggers a separate deduplication shuffle.

The sample also provides a row count estimate, so larger inputs get more tasks rather than larger tasks.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise, takewhile

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from kerbline.functions.parsing import with_pushdown_barrier
from kerbline.functions.times import TIMESTAMP_OPTIONS
from kerbline.operators.cleaning import (
    FINGERPRINT,
    get_fingerprint_columns,
    deduplicate_by_fingerprint,
)
from kerbline.session import get_parallelism

MAX_SAMPLE_ROWS = 1 << 16
_SAMPLES_PER_SLICE = 8
_SLICES_PER_TASK = 8
# Target number of rows per sort task. With all ping columns this is about 130 MB, small enough to avoid spilling.
ROWS_PER_TASK = 1 << 19
# Random key from 0 to 1 for each sampled row. A sample keeps the lowest keys, so its maximum is the sampling fraction.
SAMPLE_KEY = "_lot"
# Sampling fraction to use when the row count is unknown. Yields about 500 sampled rows per full task.
DEFAULT_SAMPLE_FRACTION = 1 / 1024


def _get_sample_size(num_tasks: int) -> int:
    return min(_SAMPLES_PER_SLICE * _SLICES_PER_TASK * num_tasks, MAX_SAMPLE_ROWS)


def estimate_scan_tasks(rows: int) -> int:
    """Estimate the tasks needed to scan ``rows`` rows for a shuffle. With no sort keys, each fits twice the usual rows."""
    return math.ceil(rows / (2 * ROWS_PER_TASK))


def _limit_by_sample_key(sample: DataFrame, max_rows: int) -> DataFrame:
    # Block later projections from being pushed below the limit, which would turn it into a full sort that scans twice.
    return sample.orderBy(SAMPLE_KEY).limit(max_rows).coalesce(1)


def draw_sample(
    rows: DataFrame, least_rows: int | None = None, share: float | None = None
) -> DataFrame:
    """Sample 64 rows per task, up to ``MAX_SAMPLE_ROWS``, for choosing range boundaries.

    To skip the count, pass a low row estimate (``least_rows``) or a fixed fraction (``share``). The same limit applies.
    """
    sample_size = MAX_SAMPLE_ROWS
    if share is None:
        row_count = rows.count() if least_rows is None else least_rows
        sample_size = _get_sample_size(
            max(get_parallelism(rows.sparkSession), row_count // ROWS_PER_TASK)
        )
        share = sample_size / max(row_count, sample_size)
    return _limit_by_sample_key(
        rows.sample(share, seed=1).withColumn(SAMPLE_KEY, F.rand(seed=2) * share),
        sample_size,
    )


def merge_samples(sample: DataFrame, other: DataFrame) -> DataFrame:
    """Merge two samples drawn with the same ``share`` into one sample of their combined inputs."""
    return _limit_by_sample_key(sample.unionByName(other), MAX_SAMPLE_ROWS)


def get_sample_key_columns(rows: DataFrame) -> list[str]:
    """Return the column a sample must retain for row count estimation, or an empty list if ``rows`` is not a sample."""
    return [SAMPLE_KEY] if SAMPLE_KEY in rows.columns else []


def _collect_candidate_boundaries(
    sample: DataFrame, sort_key: Column
) -> tuple[list[tuple[str, str]], float]:
    """Return the sorted candidate boundaries as JSON ``(group, value)`` pairs, and the estimated input row count."""
    estimated_rows = (
        F.try_divide(F.count("*") - 1, F.max(SAMPLE_KEY))
        if get_sample_key_columns(sample)
        else F.count("*")
    )
    quantiles = F.filter(
        F.sort_array(F.collect_list(sort_key)),
        lambda _, index: (index + 1) % _SAMPLES_PER_SLICE == 0,
    )
    candidates = sample.agg(
        quantiles.alias("cuts"), estimated_rows.alias("size")
    ).select(F.explode("cuts").alias("cut"), "size")
    collected = candidates.select(
        *(F.to_json(name, TIMESTAMP_OPTIONS) for name in ("cut.group", "cut")), "size"
    ).collect()
    return [(group, boundary) for group, boundary, _ in collected], (
        collected[0].size if collected else 0
    )


@dataclass(frozen=True)
class Cuts:
    """Range boundaries: ``count`` ascending ``values`` of the sort key ``place``, each starting a slice. Nulls sort first.

    Spark sizes tasks by compressed bytes and caps their number at the shuffle partition count, so rows per task would
    grow with the input. Inputs that need more than one task per core therefore get an explicit number of ``tasks``.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    place: Column
    values: Column
    count: int
    is_flooded: bool
    is_sorting: bool
    tasks: int | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sample: DataFrame | None = None,
        is_sorting: bool = False,
        least_range_rows: int | None = None,
    ) -> "Cuts":
        """Compute boundaries for the ``keys`` groups that fill at least one slice. Other columns break ties in ``order``.

        ``sample`` is the :func:`draw_sample` output for any data distributed like ``rows`` on the keys and leading sort
        columns. If it is omitted, ``rows`` is counted and sampled directly, so it should be cheap to read.
        With ``is_sorting``, all rows are split into one range per task, which gives a global sort order. To avoid small
        output files, pass ``least_range_rows``: there is then at most one range per core until the ranges are full.
        """
        order = tuple(
            name
            for name in dict.fromkeys([*order, *rows.columns])
            if name not in (*keys, *FINGERPRINT)
        )
        sample = draw_sample(rows) if sample is None else sample
        sort_key = F.struct(
            F.struct(*keys).alias("group"),
            *takewhile(set(sample.columns).__contains__, order),
        )
        candidates, estimated_rows = _collect_candidate_boundaries(sample, sort_key)
        spark = rows.sparkSession
        required_tasks = math.ceil(estimated_rows / ROWS_PER_TASK)
        num_cores = spark.sparkContext.defaultParallelism
        if is_sorting:
            if least_range_rows is None:
                default_ranges = min(
                    get_parallelism(spark),
                    math.ceil(len(candidates) / _SLICES_PER_TASK),
                )
            else:
                default_ranges = min(num_cores, int(estimated_rows // least_range_rows))
            num_ranges = min(max(default_ranges, required_tasks), len(candidates))
            boundaries = [
                candidates[index * len(candidates) // num_ranges - 1][1]
                for index in range(1, num_ranges)
            ]
        else:
            boundaries = [
                boundary
                for (group, boundary), (next_group, _) in pairwise(candidates)
                if group == next_group
            ]
        schema = ArrayType(rows.select(sort_key).schema[0].dataType)
        values = F.sort_array(
            F.from_json(F.lit(f"[{','.join(boundaries)}]"), schema, TIMESTAMP_OPTIONS)
        )
        tasks = required_tasks if required_tasks > num_cores else None
        return cls(
            tuple(keys),
            order,
            sort_key,
            values,
            len(boundaries),
            len(set(candidates)) < len(candidates),
            is_sorting,
            tasks,
        )

    @property
    def window(self) -> WindowSpec:
        """The ordered window over each slice of the rows returned by :meth:`deal`."""
        return Window.partitionBy("_slice", *self.keys, "_is_cut").orderBy(*self.order)

    def _with_slice(self, rows: DataFrame) -> DataFrame:
        rows = rows.withColumns({"_place": self.place, "_slice": F.lit(0)})
        slice_id = F.col("_slice")
        for step in (2**power for power in reversed(range(self.count.bit_length()))):
            reaches_boundary = F.get(self.values, slice_id + step - 1) <= F.col(
                "_place"
            )
            rows = rows.withColumn(
                "_slice", slice_id + F.when(reaches_boundary, step).otherwise(0)
            )
        return rows.withColumn("_slice", with_pushdown_barrier(slice_id)).drop("_place")

    def _by_hash(self, rows: DataFrame, *names: str) -> DataFrame:
        return (
            rows.repartition(self.tasks, *names)
            if self.tasks
            else rows.repartition(*names)
        )

    def _shuffled(self, rows: DataFrame) -> DataFrame:
        if self.is_sorting:
            return rows.repartitionById(self.count + 1, "_slice")
        return self._by_hash(rows, "_slice", *self.keys)

    def spread(self, rows: DataFrame) -> DataFrame:
        """Add ``_slice`` and repartition by slice, without deduplicating or collapsing rows."""
        return self._shuffled(self._with_slice(rows))

    def deal(self, rows: DataFrame) -> DataFrame:
        """Partition rows by slice. Adds ``copies``, ``_slice`` and ``_is_cut`` (whether the group is split)."""
        if self.is_flooded:
            rows = deduplicate_by_fingerprint(rows)
            rows = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
        else:
            rows = rows.withColumn("copies", F.lit(1).cast("bigint"))
        if not self.count and not self.is_sorting:
            unsplit_rows = (
                deduplicate_by_fingerprint(self._by_hash(rows, *self.keys))
                if self.tasks or get_fingerprint_columns(rows)
                else rows
            )
            return unsplit_rows.withColumns(
                {"_slice": F.lit(0), "_is_cut": F.lit(False)}
            )
        lower_group, upper_group = (
            F.get(self.values, F.col("_slice") - offset)["group"] for offset in (1, 0)
        )
        is_split = lower_group.eqNullSafe(
            F.struct(*self.keys)
        ) | upper_group.eqNullSafe(F.struct(*self.keys))
        # Slice summaries reuse the rows' shuffle only if neither branch pushes filters or column pruning below it.
        pruning_barrier = F.bit_count(F.hash(*rows.columns)) >= 0
        return deduplicate_by_fingerprint(
            self.spread(rows).withColumn(
                "_is_cut", with_pushdown_barrier(is_split & pruning_barrier)
            )
        )

    def expand(self, sliced_rows: DataFrame) -> DataFrame:
        """Repeat each row from :meth:`deal` ``copies`` times. Adds ``_later_copies``, the number of copies that follow."""
        if not self.is_flooded:
            return sliced_rows.withColumn("_later_copies", F.lit(0))
        # A heavily duplicated row yields several equal boundaries; spread its copies over the empty slices between them.
        first_boundary = F.when(
            F.col("copies") > _SAMPLES_PER_SLICE,
            F.array_position(self.values, self.place),
        )
        chunks = (
            sliced_rows.withColumns(
                {
                    "_chunk": F.ceil(F.sqrt("copies")),
                    "_lowest": F.nullifzero(first_boundary),
                }
            )
            .withColumn("_copy", F.expr("explode(sequence(0, copies - 1, _chunk))"))
            .withColumn(
                "_slice",
                F.expr(
                    "coalesce(int(_lowest + _copy * (_slice - _lowest + 1) DIV copies), _slice)"
                ),
            )
        )
        later_copies = F.expr(
            "explode(sequence(copies - 1 - _copy, greatest(copies - _copy - _chunk, 0), -1))"
        )
        sorted_chunks = self._shuffled(chunks).sortWithinPartitions(
            *self.keys, *self.order, "_copy"
        )
        return sorted_chunks.withColumn("_later_copies", later_copies)
