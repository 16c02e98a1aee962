"""Time-ordered histories of each line's clean pings, as numbered rows or as lists.

Valid pings with fingerprints are also accepted as input.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.operators.cleaning import (
    get_fingerprint_columns,
    deduplicate_by_fingerprint,
    drop_nulls,
)
from kerbline.operators.sequences import Sample, sorted_with_position, with_position

READINGS_PER_PAGE = 1_000


def _select_timestamped(
    pings: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    return drop_nulls(
        pings.select(*keys, "ts", *value_cols, *get_fingerprint_columns(pings)),
        ["ts", *keys],
    )


def build_line_histories(pings: DataFrame, sample: Sample = None) -> DataFrame:
    """Return every ping with its ``position`` in its line's full history, sorted by line and position."""
    value_cols = ("vehicle_id", "stop_id", "delay")
    numbered_pings = sorted_with_position(
        _select_timestamped(pings, ["line_id"], value_cols),
        ["line_id"],
        ("ts", *value_cols),
        sample,
    )
    return numbered_pings.select("line_id", "position", "ts", *value_cols)


def build_reading_entries(
    pings: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    sample: Sample = None,
) -> DataFrame:
    """Return the entries of :func:`collect_reading_lists` as sorted rows, for writing lists of any length to a file."""
    return sorted_with_position(
        _select_timestamped(pings, keys, value_cols), keys, ("ts", *value_cols), sample
    )


def _reading_aggregates(value_cols: Sequence[str]) -> list[Column]:
    return [
        F.count("*").alias("pings"),
        F.sort_array(F.collect_list(F.struct("ts", *value_cols))).alias("readings"),
    ]


def paginate_readings(
    pings: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    page_size: int = READINGS_PER_PAGE,
    sample: Sample = None,
) -> DataFrame:
    """Split each group's sorted ``(ts, *value_cols)`` into numbered pages of ``page_size``. The last may be shorter."""
    return (
        with_position(
            _select_timestamped(pings, keys, value_cols),
            keys,
            ("ts", *value_cols),
            sample=sample,
        )
        .groupBy(*keys, F.expr(f"(position - 1) DIV {page_size} + 1").alias("page"))
        .agg(F.min("ts").alias("page_start"), *_reading_aggregates(value_cols))
    )


def collect_reading_lists(
    pings: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Collect one sorted list of ``(ts, *value_cols)`` per group. The keys should include the day.

    Each list must fit in one row; for larger groups, use :func:`paginate_readings` or :func:`build_reading_entries`.
    """
    return (
        deduplicate_by_fingerprint(_select_timestamped(pings, keys, value_cols))
        .groupBy(*keys)
        .agg(*_reading_aggregates(value_cols))
    )
