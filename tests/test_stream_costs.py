"""Test how many rows a departures stream batch reads, and that it shuffles stored pings only for affected stops."""

from pathlib import Path

import pytest

from kerbline.incremental import activity
from kerbline.inputs import load_pings
from kerbline.sources.store import TableStore
from tests.query_plans import (
    sum_metric,
    run_and_capture_writes,
    run_and_capture_checkpoints,
)
from tests.samples import SECONDS_PER_DAY, make_ping, make_raw_pings_df, write_tables

STOPS, PINGS_PER_STOP = 20, 200
# Synthetic pings: at each stop, a bus alternates between being at the stop and departing.
FIRST = [
    make_ping(10 * i, stop_id=stop, at_stop=1 - i % 2)
    for stop in range(STOPS)
    for i in range(PINGS_PER_STOP)
]
RETRACTING_PINGS = [make_ping(5, stop_id=3, at_stop="")]


def deliver(store: TableStore, pings: list[tuple]) -> int:
    with store.batch() as batch:
        activity.update_busy_lines(batch, make_raw_pings_df(store.spark, pings))
    return activity.read_busy_lines(store).first().departures


def test_new_pings_are_stored_with_one_shuffle(spark, tmp_path):
    stop_pings_write, _ = run_and_capture_writes(
        deliver, TableStore(spark, str(tmp_path)), FIRST
    )
    assert sum_metric(stop_pings_write, "Exchange", "shuffleRecordsWritten") == len(
        FIRST
    )


def test_stored_pings_of_unaffected_stops_are_not_shuffled(
    spark, spark_settings, tmp_path
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    store = TableStore(spark, str(tmp_path))
    assert deliver(store, FIRST) == len(FIRST) // 2
    departures, recounted_df = run_and_capture_checkpoints(
        deliver, store, RETRACTING_PINGS
    )
    assert departures == len(FIRST) // 2 - 1
    assert (
        sum_metric(recounted_df, "Exchange", "shuffleRecordsWritten")
        < 2 * PINGS_PER_STOP
    )


@pytest.mark.parametrize("buckets", [1, 3])
def test_unaffected_stops_in_updated_bucket_keep_their_counts(
    spark, tmp_path, monkeypatch, buckets
):
    monkeypatch.setattr(activity, "_STOP_BUCKETS", buckets)
    store = TableStore(spark, str(tmp_path))
    assert [deliver(store, pings) for pings in (FIRST, RETRACTING_PINGS)] == [
        len(FIRST) // 2,
        len(FIRST) // 2 - 1,
    ]


def count_rows_read(store: TableStore, pings: list[tuple], batch_dir: Path) -> int:
    """Write ``pings`` as a table, apply it as one batch and return the total rows that all tasks read from files."""
    raw_df = load_pings(store.spark, write_tables(batch_dir, pings))
    sc = store.spark.sparkContext
    sc.setJobGroup(batch_dir.name, "one batch")
    try:
        with store.batch() as batch:
            activity.update_busy_lines(batch, raw_df)
    finally:
        sc._jsc.clearJobGroup()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(batch_dir.name)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )


def test_batch_is_scanned_to_sample_store_and_count_and_stored_days_are_scanned_twice(
    spark, tmp_path_factory
):
    store = TableStore(spark, str(tmp_path_factory.mktemp("store")))
    # Two synthetic batches the same size as the initial one: one for the next day, one arriving late for the first day.
    next_day_pings, late_pings = (
        [make_ping(start + i, stop_id=i % STOPS) for i in range(len(FIRST))]
        for start in (SECONDS_PER_DAY, 0.5)
    )
    rows_read = [
        count_rows_read(store, pings, tmp_path_factory.mktemp("batch"))
        for pings in (FIRST, next_day_pings, late_pings)
    ]
    assert [round(row_count / len(FIRST)) for row_count in rows_read] == [3, 3, 4 + 2]


def test_empty_null_key_and_duplicate_batches_keep_counts_and_leave_nothing_cached(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    initial_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    # Synthetic pings with a key column that is missing or holds the null marker.
    null_key_pings = [
        make_ping(5, **{column: value})
        for column in ("ts", "line_id", "stop_id")
        for value in ("", None, "null", "n/a")
    ]
    assert [
        deliver(store, pings)
        for pings in ([*FIRST, *null_key_pings], [], null_key_pings, FIRST * 2)
    ] == [len(FIRST) // 2] * 4
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= initial_rdd_ids
