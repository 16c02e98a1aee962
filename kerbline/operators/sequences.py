"""Window functions for groups that may be too large for one task.

Each is equivalent to a single window over the whole group. Nulls sort first, null keys form their own group, and ties
in ``order_by`` are broken by the remaining columns. The input is read once, shuffled once and never persisted, unless
it is heavily skewed by duplicates, which takes two more shuffles of the distinct rows. For ``sample``, see
:meth:`Cuts.of`. Fingerprinted input is deduplicated and its fingerprint columns are dropped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.operators.cleaning import FINGERPRINT
from kerbline.operators.cuts import Cuts
from kerbline.operators.slices import (
    Measure,
    ShuffledSlices,
    join_by_slice,
    least,
    total,
)

ColumnNames = Sequence[str]
Sample = DataFrame | None

# Minimum rows per output file, to avoid writing small files.
_MIN_FILE_ROWS = 1 << 13


def _get_value_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name not in FINGERPRINT]


def _with_cumulative_measure(
    partitioned: DataFrame, cuts: Cuts, measure: Measure
) -> DataFrame:
    """Add the measure's running value as ``_so_far`` and its value for the whole group as ``_overall``.

    The running value includes all duplicates of the current row.
    """
    with_term = partitioned.withColumn("_term", measure.term)
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    group_window = Window.partitionBy(*cuts.keys).orderBy("_slice")
    aggregate = measure.aggregate("_term")
    slice_offsets = (
        with_term.filter("_is_cut")
        .groupBy("_slice", *cuts.keys)
        .agg(aggregate.alias("_term"))
        .withColumn(
            "_carried",
            aggregate.over(group_window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .withColumn("_overall", aggregate.over(group_window.rowsBetween(*full_frame)))
        .drop("_term")
    )
    running = aggregate.over(
        cuts.window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    overall = F.coalesce(
        "_overall", aggregate.over(cuts.window.rowsBetween(*full_frame))
    )
    joined = join_by_slice(with_term, slice_offsets, cuts.keys)
    return cuts.expand(
        joined.withColumns(
            {
                "_so_far": measure.combine(running, F.col("_carried")),
                "_overall": overall,
            }
        )
    )


def with_next(
    df: DataFrame,
    keys: ColumnNames,
    order_by: ColumnNames,
    columns: ColumnNames,
    sample: Sample = None,
) -> DataFrame:
    """Add ``next``, a struct of ``columns`` from the next row in the group, or null for the last row."""
    next_row = F.when(
        F.isnotnull("next"), F.struct(*(f"next.{name}" for name in columns))
    ).alias("next")
    return (
        ShuffledSlices(df, keys, [*order_by, *columns], sample)
        .each_copy()
        .select(*_get_value_columns(df), next_row)
    )


def with_position(
    df: DataFrame,
    keys: ColumnNames,
    order_by: ColumnNames,
    look_ahead: ColumnNames = (),
    sample: Sample = None,
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group, and the next row's ``look_ahead`` columns as ``next_*``."""
    numbered = ShuffledSlices(df, keys, [*order_by, *look_ahead], sample).each_copy()
    return numbered.selectExpr(
        *_get_value_columns(df),
        "position",
        *(f"next.{name} AS next_{name}" for name in look_ahead),
    )


def sorted_with_position(
    df: DataFrame, keys: ColumnNames, order_by: ColumnNames, sample: Sample = None
) -> DataFrame:
    """Add ``position`` and ``group_size``, and return the rows sorted by keys and position, ready to write to files.

    A single shuffle range-partitions the rows, and each range's positions are offset by the counts of earlier ranges.
    """
    cuts = Cuts.of(df, keys, order_by, sample, is_sorting=True)
    counted = _with_cumulative_measure(cuts.deal(df), cuts, total(F.col("copies")))
    return counted.selectExpr(
        *_get_value_columns(df),
        "_so_far - _later_copies AS position",
        "_overall AS group_size",
    )


def deduplicate_and_range_partition(
    df: DataFrame,
    order_by: ColumnNames,
    sample: Sample = None,
    min_columns: ColumnNames = (),
) -> DataFrame:
    """Deduplicate rows and range-partition them by ``order_by``, keeping all columns including the fingerprint.

    Rows that differ only in ``min_columns`` also count as duplicates, and the minimum of each such column is kept.
    Duplicates fall into the same range, so one shuffle does both steps. Only input that is heavily skewed by tied sort
    keys is deduplicated in a separate shuffle.
    """

    def deduplicate(input_df: DataFrame) -> DataFrame:
        # Put the sort columns first in the grouping key, so that the aggregation and a writer can share one sort.
        group_keys = [
            name
            for name in dict.fromkeys([*order_by, *input_df.columns])
            if name not in min_columns
        ]
        min_exprs = (F.min(name).alias(name) for name in min_columns)
        return (
            input_df.groupBy(*group_keys).agg(*min_exprs)
            if min_columns
            else input_df.distinct()
        ).select(*df.columns)

    sort_keys_df = df.select(*order_by)
    cuts = Cuts.of(
        sort_keys_df,
        order_by[:1],
        order_by[1:],
        sample,
        is_sorting=True,
        least_range_rows=_MIN_FILE_ROWS,
    )
    return (
        deduplicate(df).repartitionByRange(cuts.count + 1, *order_by)
        if cuts.is_flooded
        else deduplicate(cuts.spread(df))
    )


def with_running_sum(
    df: DataFrame,
    keys: ColumnNames,
    order_by: ColumnNames,
    value: str,
    sample: Sample = None,
) -> DataFrame:
    """Add ``running_sum``, the inclusive cumulative sum of ``value`` per group. Values must be non-null integers."""
    cuts = Cuts.of(df, keys, [*order_by, value], sample)
    summed = _with_cumulative_measure(
        cuts.deal(df), cuts, total(F.col(value) * F.col("copies"))
    )
    return summed.selectExpr(
        *_get_value_columns(df), f"_so_far - _later_copies * {value} AS running_sum"
    )


def with_running_min(
    df: DataFrame,
    keys: ColumnNames,
    order_by: ColumnNames,
    value: Column,
    sample: Sample = None,
) -> DataFrame:
    """Add ``running_min``, the inclusive cumulative minimum of ``value`` per group; null until the first non-null value."""
    cuts = Cuts.of(df, keys, order_by, sample)
    return _with_cumulative_measure(cuts.deal(df), cuts, least(value)).selectExpr(
        *_get_value_columns(df), "_so_far AS running_min"
    )


def with_run_number(
    df: DataFrame,
    keys: ColumnNames,
    order_by: ColumnNames,
    state: Column,
    sample: Sample = None,
) -> DataFrame:
    """Keep the rows with a non-null ``state``, and add ``run``, the 1-based run number within each group.

    A run is a maximal sequence of consecutive rows with the same state; a null state ends it.
    """
    slices = ShuffledSlices(df.withColumn("_state", state), keys, order_by, sample)
    run_end_count = total(F.expr("_state IS NOT NULL AND NOT _state <=> next._state"))
    counted = _with_cumulative_measure(slices.linked(), slices.cuts, run_end_count)
    return counted.filter("_state IS NOT NULL").selectExpr(
        *_get_value_columns(df), "_so_far - _term + 1 AS run"
    )
