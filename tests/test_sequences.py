"""Check that the range-partitioned sequence operators match a single window over each full group."""

import random
import statistics
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kerbline.operators.cuts import Cuts
from kerbline.operators.grouping import summarise_histogram
from kerbline.operators.sequences import (
    sorted_with_position,
    with_next,
    with_position,
    with_run_number,
    with_running_min,
    with_running_sum,
)
from kerbline.operators.slices import ShuffledSlices, least, total
from tests.comparison import assert_same_rows
from tests.query_plans import get_max_partition_fraction

SORT_COLUMNS = ("ts", "flag")


def full_group_window():
    return Window.partitionBy("key").orderBy(*SORT_COLUMNS)


@pytest.fixture(scope="module")
def events() -> list[tuple]:
    """Return five groups: dense with ties, sparse, a run spanning many slices, one row, and one heavily duplicated row."""
    rng = random.Random(3)
    dense = [
        (1, 100 * rng.randint(0, 60), rng.choice((None, 0, 1, 1, 1)))
        for _ in range(200)
    ]
    sparse = [
        (2, rng.randint(0, 60_000), rng.choice((None, 1, 1, 2))) for _ in range(60)
    ]
    long_run = [(3, step * 300, 1) for step in range(40)]
    return [*dense, *sparse, *long_run, (4, 0, 1), *[(5, 7, 1)] * 60]


@pytest.fixture(scope="module")
def rows(spark, events):
    events_df = spark.createDataFrame(events, "key int, second int, flag int")
    return events_df.withColumn("ts", F.timestamp_seconds("second"))


@pytest.mark.parametrize("keep", ["true", "flag = 1 AND next.flag = 0", "next IS NULL"])
def test_with_next_matches_lead(rows, keep):
    expected_df = rows.withColumn(
        "next", F.lead(F.struct(*SORT_COLUMNS)).over(full_group_window())
    ).filter(keep)
    flat_columns = ("key", "ts", "flag", "next.ts AS next_ts", "next.flag AS next_flag")
    assert_same_rows(
        with_next(rows, ["key"], SORT_COLUMNS, SORT_COLUMNS)
        .filter(keep)
        .selectExpr(*flat_columns),
        expected_df.selectExpr(*flat_columns),
    )


def test_with_position_matches_row_number(rows):
    expected_df = rows.withColumn(
        "position", F.row_number().over(full_group_window()).cast("bigint")
    )
    assert_same_rows(with_position(rows, ["key"], SORT_COLUMNS), expected_df)
    expected_lead_df = expected_df.withColumn(
        "next_flag", F.lead("flag").over(full_group_window())
    )
    assert_same_rows(
        with_position(rows, ["key"], SORT_COLUMNS, look_ahead=["flag"]),
        expected_lead_df,
    )


def test_running_sum_handles_null_key(rows):
    cumulative_window = (
        Window.partitionBy("flag")
        .orderBy("ts", "key")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    expected_df = rows.withColumn("running_sum", F.sum("key").over(cumulative_window))
    assert_same_rows(with_running_sum(rows, ["flag"], ["ts"], "key"), expected_df)


def test_run_numbers_match_reference(rows, events):
    sorted_events = sorted(
        events, key=lambda event: (*event[:2], -1 if event[2] is None else event[2])
    )
    expected = []
    for _, group in groupby(sorted_events, key=lambda event: event[0]):
        runs = [
            list(run)
            for flag, run in groupby(group, key=lambda event: event[2])
            if flag is not None
        ]
        expected += [
            (*event, run_number)
            for run_number, run in enumerate(runs, start=1)
            for event in run
        ]
    numbered_df = with_run_number(rows, ["key"], SORT_COLUMNS, F.col("flag")).drop("ts")
    assert sorted(map(tuple, numbered_df.collect())) == expected


def test_histogram_medians_match_reference(rows, events):
    summaries = summarise_histogram(
        rows.groupBy("key", "second").count(), ["key"], "second"
    ).collect()
    for key, count, median in summaries:
        seconds = [event[1] for event in events if event[0] == key]
        assert (count, median) == (len(seconds), statistics.median(seconds))
    assert len(summaries) == 5


def test_running_min_matches_window_min(rows):
    value = F.when(F.col("flag") == 0, -F.col("second"))
    expected_df = rows.withColumn("running_min", F.min(value).over(full_group_window()))
    assert_same_rows(with_running_min(rows, ["key"], SORT_COLUMNS, value), expected_df)


# Samples unrelated to the input data, given as SQL expressions for the key, second and flag of the n-th sample row.
MISLEADING_SAMPLES = {
    "between and beyond the rows": ("n % 7", "n * 37 - 5000", "n % 3"),
    "a flood that is not there": ("1", "3050", "NULL"),
    "no group twice": ("n", "0", "0"),
}


@pytest.fixture(scope="module", params=MISLEADING_SAMPLES)
def misleading(request, spark):
    key, second, flag = MISLEADING_SAMPLES[request.param]
    columns = (
        f"int({key}) AS key",
        f"timestamp_seconds({second}) AS ts",
        f"int({flag}) AS flag",
    )
    return spark.range(500).toDF("n").selectExpr(*columns)


def test_positions_and_lead_values_are_independent_of_range_boundaries(
    rows, misleading
):
    window_columns = {
        "position": F.row_number().over(full_group_window()).cast("bigint")
    }
    expected_df = rows.withColumns(
        window_columns | {"next_flag": F.lead("flag").over(full_group_window())}
    )
    assert_same_rows(
        with_position(rows, ["key"], SORT_COLUMNS, ["flag"], misleading), expected_df
    )


def test_merged_aggregates_are_independent_of_range_boundaries(rows, misleading):
    flag_decreases = F.expr("flag > next.flag")
    gap = F.expr("nullif(next.second - second, 0)")
    lead_df = rows.withColumn(
        "next", F.lead(F.struct("flag", "second")).over(full_group_window())
    )
    expected_aggs = (
        F.count_if(flag_decreases).alias("falls"),
        F.min(gap).alias("gap"),
        F.count("*").alias("rows"),
    )
    merged_df = ShuffledSlices(rows, ["key"], SORT_COLUMNS, misleading).measure(
        ["key"],
        falls=total(flag_decreases),
        gap=least(gap),
        rows=total(F.col("copies")),
    )
    assert_same_rows(merged_df, lead_df.groupBy("key").agg(*expected_aggs))


def test_sorted_with_position_returns_sorted_rows(rows):
    expected_df = rows.withColumn("position", F.row_number().over(full_group_window()))
    expected_df = expected_df.withColumn(
        "group_size", F.count("*").over(Window.partitionBy("key"))
    )
    assert (
        sorted_with_position(rows, ["key"], SORT_COLUMNS).collect()
        == expected_df.orderBy("key", "position").collect()
    )


def test_duplicate_rows_stay_sorted_when_expanded_across_partitions(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "1 AS key", "if(id % 10 = 0, id, 15000) AS value"
    )
    numbered_df = sorted_with_position(skewed_df, ["key"], ["value"])
    values, positions = (
        numbered_df.select("value", "position").toArrow().to_pydict().values()
    )
    assert values == sorted(values) and positions == list(range(1, 30_001))
    assert get_max_partition_fraction(numbered_df) < 0.25


def test_only_large_groups_are_split(spark):
    uniform_df = spark.range(50_000).selectExpr("id % 1000 AS key", "id AS value")
    assert Cuts.of(uniform_df, ["key"], ["value"]).count == 0
    skewed_df = uniform_df.withColumn("key", F.expr("if(value % 3 = 0, 7, key)"))
    boundaries = Cuts.of(skewed_df, ["key"], ["value"])
    assert not boundaries.is_flooded and boundaries.deal(skewed_df).filter(
        "_is_cut"
    ).select("key").distinct().collect() == [(7,)]
