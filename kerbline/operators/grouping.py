"""Skew-tolerant group operations that aggregate before the shuffle, so a hot key costs no more than any other."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.operators.sequences import with_running_sum
from kerbline.session import checkpoint


def min_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the key and ``order`` columns of each group's first row when sorted by ``order``, nulls first."""
    return (
        rows.groupBy(*keys)
        .agg(F.min(F.struct(*order)).alias("_row"))
        .select(*keys, "_row.*")
    )


def max_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the key and ``order`` columns of each group's last row when sorted by ``order``, nulls first."""
    return (
        rows.groupBy(*keys)
        .agg(F.max(F.struct(*order)).alias("_row"))
        .select(*keys, "_row.*")
    )


def with_global_aggregates(rows: DataFrame, **aggregates: Column) -> DataFrame:
    """Add global aggregates to every row using a single scalar subquery."""
    summary = rows.agg(
        F.struct(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    return rows.withColumn("_totals", summary.scalar()).select(
        *rows.columns, "_totals.*"
    )


def join_per_group(
    rows: DataFrame, per_group: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a table with one row per group, using null-safe key equality.

    The keys are packed into a single struct join key. With plain keys, an aggregated side would keep its own
    partitioning, which prevents adaptive query execution from splitting a hot key across tasks.
    """
    join_key = F.struct(*keys).alias("_group")
    return (
        rows.select("*", join_key)
        .join(per_group.select("*", join_key).drop(*keys), "_group", how)
        .drop("_group")
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to every row, without moving each group into one partition as a window would."""
    return join_per_group(
        rows,
        rows.groupBy(*keys).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        ),
        keys,
    )


def summarise_histogram(
    histogram: DataFrame, keys: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Compute each group's ``count``, exact ``median`` and extra aggregates from a ``count`` per distinct ``value_col``.

    The median of an even number of values is the mean of the middle two. A group's distinct values are sorted across
    as many tasks as needed, whereas the built-in ``median`` holds them all in one task's memory.
    """
    histogram = checkpoint(histogram)
    group_sizes = histogram.groupBy(*keys).agg(F.sum("count").alias("_all"))
    cumulative = join_per_group(
        with_running_sum(histogram, keys, [value_col], "count"), group_sizes, keys
    )
    midpoint_offset = 2 * F.col("running_sum") - F.col("_all")
    lower, upper = (
        F.min(F.when(condition, F.col(value_col))).cast("double")
        for condition in (midpoint_offset >= 0, midpoint_offset > 0)
    )
    return cumulative.groupBy(*keys).agg(
        F.sum("count").alias("count"),
        ((lower + upper) / 2).alias("median"),
        *aggregates
    )
