"""Test that streaming tables match batch results after out-of-order arrivals and pre- or post-commit restarts."""

import os
import shutil
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kerbline.functions.flags import is_congested
from kerbline.incremental.activity import read_busy_lines, update_busy_lines
from kerbline.inputs import load_pings
from kerbline.operators.cleaning import to_clean_pings
from kerbline.operators.journeys import get_latest_pings
from kerbline.schema import LINE_DAY_KEYS
from kerbline.sources.store import TableStore
from kerbline.streaming import jobs
from kerbline.streaming.sinks import start_updates
from kerbline.streaming.sources import stream_pings
from tests.comparison import assert_same_rows
from tests.samples import make_record, write_files


def compute_daily_delays(clean_df):
    by_line_day = clean_df.dropna(subset=list(LINE_DAY_KEYS)).groupBy(*LINE_DAY_KEYS)
    return by_line_day.agg(
        F.count("*").alias("pings"), F.avg("delay").alias("avg_delay")
    )


def compute_congested_windows(clean_df):
    latest_window_start = F.floor(F.unix_seconds("ts") / 300) * 300
    window_starts = F.explode(
        F.sequence(latest_window_start - 600, latest_window_start, F.lit(300))
    )
    exploded_df = clean_df.dropna(subset=list(LINE_DAY_KEYS)).select("*", window_starts)
    by_line_window = exploded_df.groupBy(
        "line_id", F.timestamp_seconds("col").alias("window_start")
    )
    counts_df = by_line_window.agg(
        F.count("*").alias("pings"), F.count_if(is_congested()).alias("congested_pings")
    )
    return counts_df.filter("congested_pings > 0")


@pytest.fixture(scope="module")
def landing(awkward_tables, tmp_path_factory) -> str:
    lines = pq.read_table(f"{awkward_tables}/ping_files.parquet")[
        "raw_text"
    ].to_pylist()
    return write_files(
        tmp_path_factory.mktemp("landing"),
        {f"{index}.csv": lines[index::3] for index in range(3)},
    )


def test_late_pings_add_and_retract_departures_in_running_stream(spark, tmp_path):
    landing_dir = write_files(tmp_path / "landing", {})
    store_root = str(tmp_path / "store")
    arrivals = [
        (make_record(0, at_stop=1), 0),
        (make_record(2_000, at_stop=0), 1),
        (make_record(1_000, at_stop=""), 0),
    ]
    query = start_updates(
        stream_pings(spark, landing_dir),
        update_busy_lines,
        store_root,
        interval="100 milliseconds",
    )
    try:
        for index, (record, expected_departures) in enumerate(arrivals):
            write_files(tmp_path, {"arriving": [record]})
            backdated_mtime = time.time() - index * 60 * 86_400
            os.utime(tmp_path / "arriving", (backdated_mtime, backdated_mtime))
            (tmp_path / "arriving").rename(f"{landing_dir}/{index}.csv")
            query.processAllAvailable()
            assert (
                read_busy_lines(TableStore(spark, store_root)).first().departures
                == expected_departures
            )
    finally:
        query.stop()


def test_stream_supports_parquet_input(spark, awkward_tables, tmp_path):
    raw_df = load_pings(spark, awkward_tables)
    raw_df.repartition(2).write.parquet(str(tmp_path / "landing"))
    status_df = jobs.stream_vehicle_status(
        spark, str(tmp_path / "landing"), str(tmp_path / "store"), "parquet", 1
    )
    assert_same_rows(status_df, get_latest_pings(to_clean_pings(raw_df)))


def test_resume_fails_when_store_checkpoint_is_missing(spark, tmp_path):
    landing_dir = write_files(tmp_path / "landing", {"1.csv": [make_record(0)]})
    store_copy = tmp_path / "copy"
    jobs.stream_daily_line_delay(spark, landing_dir, str(tmp_path / "store"))
    shutil.copytree(
        tmp_path / "store", store_copy, ignore=shutil.ignore_patterns("checkpoint")
    )
    write_files(tmp_path / "landing", {"2.csv": [make_record(20), make_record(40)]})
    for _ in range(2):
        with pytest.raises(Exception, match="does not match the store's commits"):
            jobs.stream_daily_line_delay(spark, landing_dir, str(store_copy))
    assert (
        jobs.stream_daily_line_delay(spark, landing_dir, str(tmp_path / "store"))
        .first()
        .pings
        == 3
    )
