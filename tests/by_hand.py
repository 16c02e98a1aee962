"""Helpers for running a job on a few rows and checking the result against hand-computed values."""

from collections.abc import Sequence

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.samples import NEW_YEAR_EPOCH_SECONDS, format_first_seen


def assert_rows(actual_df: DataFrame, expected: Sequence[tuple]) -> None:
    """Assert that rows match in any order. Give timestamps as seconds since the start of 2025, dates as day of month."""
    timestamp_cols = {
        name: F.unix_micros(name) / 1e6 - NEW_YEAR_EPOCH_SECONDS
        for name, dtype in actual_df.dtypes
        if dtype == "timestamp"
    }
    date_cols = {
        name: F.dayofmonth(name) for name, dtype in actual_df.dtypes if dtype == "date"
    }

    def sort_rows(rows: Sequence[tuple]) -> list[tuple]:
        return sorted(
            map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
        )

    assert sort_rows(actual_df.withColumns(timestamp_cols | date_cols).collect()) == [
        pytest.approx(row, abs=1e-4) for row in sort_rows(expected)
    ]


def make_series_rows(lines: dict[int, Sequence[float | None]]) -> list[tuple]:
    """Build series archive rows starting on 1 December. ``None`` marks a missing day."""
    return [
        (line, delay, format_first_seen(day))
        for line, delays in lines.items()
        for day, delay in enumerate(delays)
    ]
