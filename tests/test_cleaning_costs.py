"""Tests that full-text ping deduplication bounds per-task memory and returns the same rows as ``distinct``."""

import pytest
from pyspark.sql import functions as F

from kerbline.inputs import load_pings
from kerbline.operators import repeats
from kerbline.operators.cleaning import (
    clean_text,
    drop_null_markers,
    select_text_fields,
)
from kerbline.plans.pings import clean_pings
from kerbline.plans.profiles import describe_pings
from kerbline.schema import FIELDS
from tests.comparison import assert_same_rows
from tests.query_plans import sum_metric, get_executed_plan, get_shuffle_map_task_counts
from tests.samples import make_ping, make_raw_pings_df, write_tables

SIZE, TASK_ROWS = 20_000, 200
# Synthetic pings with no duplicates.
PINGS = [make_ping(second) for second in range(SIZE)]


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(repeats, "WIDE_ROWS_PER_TASK", TASK_ROWS)


def test_scan_stage_does_not_aggregate_or_sort(spark, awkward_tables):
    _, before_shuffle = get_executed_plan(clean_pings, spark, awkward_tables).split(
        "- Exchange "
    )
    assert "Aggregate" not in before_shuffle and "Sort" not in before_shuffle


def test_partition_count_scales_with_input_size(spark, small_tasks, tmp_path):
    cleaned_df = clean_pings(
        spark, write_tables(tmp_path, pings=[*PINGS, *PINGS[::10]])
    )
    sizes = [
        size for _, size in cleaned_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == SIZE and max(sizes) < 1.5 * TASK_ROWS


def test_heavily_duplicated_ping_does_not_skew_shuffle(spark, small_tasks, tmp_path):
    cleaned_df = clean_pings(
        spark, write_tables(tmp_path, pings=[*PINGS, *[make_ping(0)] * SIZE])
    )
    assert cleaned_df.toArrow().num_rows == SIZE
    assert sum_metric(cleaned_df, "Exchange", "shuffleRecordsWritten") < 1.01 * SIZE


@pytest.mark.parametrize(
    ("partitions", "needed", "tasks"),
    [(8, 300, 200), (8, 5_000, 5_000), (250, 300, 300)],
)
def test_task_count_is_capped_only_to_keep_shuffle_writes_streaming(
    spark, spark_settings, partitions, needed, tasks
):
    spark_settings({"spark.sql.shuffle.partitions": str(partitions)})
    assert (
        repeats.estimate_sort_tasks(spark, needed * repeats.WIDE_ROWS_PER_TASK) == tasks
    )


@pytest.mark.parametrize("copies", [2, TASK_ROWS], ids=["repeats", "floods"])
def test_deduplication_matches_distinct_for_blanks_nulls_and_null_markers(
    spark, small_tasks, awkward_tables, copies
):
    # Synthetic pings with a null-like value in one field or in every field.
    null_like_values = ["", None, "null", "NULL", " "]
    edge_cases = [
        make_ping(**{name: value})
        for name in ("ts", "vehicle_id", "operator")
        for value in null_like_values
    ]
    edge_cases += [
        make_ping(**dict.fromkeys(FIELDS, value)) for value in null_like_values
    ]
    raw_df = load_pings(spark, awkward_tables).union(
        make_raw_pings_df(spark, edge_cases * copies)
    )
    assert_same_rows(
        clean_text(raw_df), select_text_fields(drop_null_markers(raw_df)).distinct()
    )


def test_empty_input_returns_no_rows(run):
    cleaned_df = run(clean_pings, pings=[])
    assert cleaned_df.columns == list(FIELDS) and cleaned_df.isEmpty()


def test_describe_pings_bounds_task_size_and_counts_duplicates_once(
    spark, small_tasks, tmp_path
):
    # Synthetic pings: two that differ only in null vs. empty string, and one with the null marker.
    edge_cases = [
        make_ping(ts=None, delay=""),
        make_ping(ts="", delay=None),
        make_ping(delay="null"),
    ]
    summary = describe_pings(
        spark, write_tables(tmp_path, pings=[*PINGS, *PINGS[::10], *edge_cases])
    )
    assert (
        "Aggregate"
        not in get_executed_plan(lambda: summary).rpartition("- Exchange ")[2]
    )
    assert max(get_shuffle_map_task_counts(summary)) >= SIZE / TASK_ROWS
    counts = {row.field: row.n for row in summary.collect()}
    assert (counts["delay"], counts["operator"]) == (SIZE, SIZE + 1)
