"""Scalability tests: query plan shape and partition balance under key skew."""

import re

import pytest

from kerbline.inputs import load_pings, load_sample
from kerbline.operators.cleaning import to_typed
from kerbline.operators.histories import build_line_histories
from kerbline.operators.sequences import with_position
from kerbline.plans import (
    fleet,
    forecasts,
    journeys,
    loads,
    pings,
    profiles,
    regressions,
    stops,
)
from kerbline.schema import LINE_STOP_DAY_KEYS
from kerbline.session import get_parallelism
from tests.query_plans import (
    get_max_partition_fraction,
    get_executed_plan,
    get_pre_broadcast_shuffle_rows,
    run_and_capture_checkpoints,
)
from tests.samples import make_ping, make_raw_pings_df, make_record, write_files


def get_scanned_columns(plan: str) -> set[str]:
    return set(re.findall(r"(\w+)#", re.search(r"FileScan parquet \[(.*?)\]", plan)[1]))


@pytest.mark.parametrize(
    ("job", "shuffles", "exchanges_of_ends"),
    [
        (pings.operator_pings, 0, 0),
        (stops.stop_locations, 1, 0),
        (fleet.operator_influence, 2, 0),
        (journeys.stop_visits, 3, 2),
        (regressions.daily_line_features, 2, 0),
        (journeys.vehicle_daily_distance, 3, 1),
    ],
)
def test_pings_are_scanned_once_without_python_udfs(
    spark, spark_settings, awkward_tables, job, shuffles, exchanges_of_ends
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    (result_df,) = run_and_capture_checkpoints(job, spark, awkward_tables)
    plan = get_executed_plan(lambda: result_df)
    boundary_row_counts = get_pre_broadcast_shuffle_rows(result_df)
    assert plan.count("FileScan") == 1
    assert (
        plan.count("- Exchange ") - len(boundary_row_counts),
        len(boundary_row_counts),
    ) == (shuffles, exchanges_of_ends)
    assert all(
        row_count <= 16 * get_parallelism(spark) for row_count in boundary_row_counts
    )
    assert not re.search(
        "SinglePartition|Python|Pandas|Arrow|Cartesian|NestedLoop", plan
    )


@pytest.mark.parametrize(
    "job",
    [
        regressions.daily_line_features,
        pings.sort_by_time,
        pings.collect_line_pages,
        journeys.stop_visits,
        journeys.vehicle_daily_distance,
        journeys.delay_attribution,
        fleet.operator_peak_fleet,
    ],
)
def test_ordered_jobs_do_not_checkpoint_pings(spark, awkward_tables, job):
    assert len(run_and_capture_checkpoints(job, spark, awkward_tables)) == 1


def test_range_boundary_sample_is_bounded_and_drawn_before_parsing(spark, tmp_path):
    feed_dir = write_files(
        tmp_path, {"1.csv": [make_record(second) for second in range(100_000)]}
    )
    assert 32 <= load_sample(spark, feed_dir).count() / get_parallelism(spark) <= 64
    after_sample, before_sample = get_executed_plan(load_sample, spark, feed_dir).split(
        "- Sample "
    )
    assert (
        "TakeOrderedAndProject" in after_sample
        and "rangepartitioning" not in after_sample
    )
    assert "split(" in after_sample and not re.search(r"split\(|RLIKE", before_sample)


def test_histories_are_numbered_and_sorted_in_one_shuffle(spark, network_tables):
    def build_histories(spark, source):
        return build_line_histories(
            to_typed(load_pings(spark, source)), load_sample(spark, source)
        )

    plan = get_executed_plan(build_histories, spark, network_tables)
    pings_plan, range_counts_plan = plan.split("- BroadcastExchange")
    assert [
        pings_plan.count(node) for node in ("FileScan", "- Exchange ", "- Sort ")
    ] == [1, 1, 1]
    assert "ReusedExchange" in range_counts_plan and "FileScan" not in range_counts_plan


@pytest.mark.parametrize(
    "job",
    [
        fleet.operator_latency,
        fleet.operator_daily_scorecard,
        journeys.journey_summaries,
        profiles.delay_correlations,
    ],
)
def test_deduplication_uses_hash_aggregate_after_filters(spark, awkward_tables, job):
    plan = get_executed_plan(job, spark, awkward_tables)
    after_shuffle, before_shuffle = re.split("- Exchange .*fingerprint_high", plan)
    assert not re.search("SortAggregate.*fingerprint", plan)
    before_explode = after_shuffle.rpartition("- Generate")[2]
    assert "- Filter" in before_shuffle and "- Filter" not in before_explode


def test_line_pairs_do_not_fan_out_by_service_date(spark, awkward_tables):
    plan = get_executed_plan(
        journeys.shared_stop_delay_correlation, spark, awkward_tables
    )
    assert not re.search("line_[ab].*service_date", plan)


@pytest.mark.parametrize(
    "job", [regressions.line_random_forests, forecasts.arima_grid_search]
)
def test_model_fitting_uses_full_parallelism_on_small_input(spark, awkward_tables, job):
    assert f"{get_parallelism(spark)}), REPARTITION_BY_NUM" in get_executed_plan(
        job, spark, awkward_tables
    )


def test_heavily_duplicated_row_is_spread_across_partitions(spark, spark_settings):
    spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert (
        get_max_partition_fraction(
            with_position(
                to_typed(make_raw_pings_df(spark, [make_ping()] * 10_000)),
                LINE_STOP_DAY_KEYS,
                ["ts"],
            )
        )
        < 0.25
    )
