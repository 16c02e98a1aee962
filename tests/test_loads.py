"""Tests that loads give the same result regardless of batching, reruns or interruptions. Bad records are synthetic."""

import gzip

import pytest

from kerbline.incremental import delays, pings
from kerbline.operators.cleaning import FINGERPRINT
from kerbline.plans import loads
from kerbline.plans.sql import load_statement
from kerbline.sources import store as stores
from kerbline.sources.filesystem import FileSystem
from kerbline.sources.store import TableStore, TableSpec
from tests.comparison import assert_same_rows, run_sql
from tests.interruptions import get_file_mtimes, stop_at
from tests.samples import (
    SECONDS_PER_DAY,
    make_ping,
    make_raw_pings_df,
    make_record,
    write_files,
)

FILES = {
    "1.csv": [
        make_record(0),
        make_record(0),
        make_record(20),
        make_record(ts="?"),
        make_record(stop_id="null"),
        make_record(stop_id="null"),
        "",
    ],
    "2.csv": [
        make_record(SECONDS_PER_DAY),
        make_record(0),
        make_record(40, delay=None),
        make_record(ts="?"),
        make_record(0) + ",",
        "",
    ],
    "3.csv": [
        make_record(2 * SECONDS_PER_DAY, vehicle_id="T-1"),
        make_record(40, delay=None),
        make_record(0, line_id="0747"),
    ],
}
EXPECTED_FILE_COUNTS = {
    ("1.csv", 7, 1, 2, 1, 1, 2),
    ("2.csv", 6, 2, 0, 2, 0, 2),
    ("3.csv", 3, 0, 0, 1, 0, 2),
}


def test_ingest_stores_or_quarantines_every_record_and_is_idempotent(spark, tmp_path):
    feed_dir = write_files(tmp_path / "feed", FILES)
    store_path = tmp_path / "store"
    assert (
        set(loads.ingest_daily_files(spark, feed_dir, str(store_path)).collect())
        == EXPECTED_FILE_COUNTS
    )
    assert len(list(store_path.glob("pings/*/service_date=2025-01-0[123]"))) == 3
    quarantined_df = (
        TableStore(spark, str(store_path))
        .read(pings.QUARANTINE, ["null_text"])
        .drop(*FINGERPRINT)
    )
    assert quarantined_df.collect() == [
        ("1.csv", make_record(stop_id="null"), 2, "null_text")
    ]
    mtimes_before = get_file_mtimes(store_path)
    assert (
        set(loads.ingest_daily_files(spark, feed_dir, str(store_path)).collect())
        == EXPECTED_FILE_COUNTS
    )
    assert get_file_mtimes(store_path) == mtimes_before


@pytest.mark.parametrize("after_commit", [False, True])
def test_interrupted_load_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, after_commit
):
    feed_dir = write_files(tmp_path / "feed", FILES)
    store_path = str(tmp_path / "store")
    with stop_at("00000002.json", after_commit):
        loads.resume_file_ingest(spark, feed_dir, store_path, files_per_batch=1)
    assert pings.read_stored_pings(TableStore(spark, store_path)).count() == (
        4 if after_commit else 2
    )
    daily_df = loads.resume_file_ingest(
        spark, feed_dir, store_path, files_per_batch=1
    ).orderBy("service_date")
    assert daily_df.select("pings", "vehicles", "delay_sum").collect() == [
        (4, 1, 30),
        (1, 1, 10),
        (1, 0, 10),
    ]
    assert (
        set(pings.summarise_files(TableStore(spark, store_path)).collect())
        == EXPECTED_FILE_COUNTS
    )


def test_only_one_concurrent_writer_commits(spark, tmp_path):
    writer_a = TableStore(spark, str(tmp_path))
    writer_b = TableStore(spark, str(tmp_path))
    with pytest.raises(FileExistsError), writer_a.batch(["a"]), writer_b.batch(["b"]):
        pass
    assert TableStore(spark, str(tmp_path)).finished_inputs == {"b"}


def test_late_arriving_ping_rewrites_only_its_date_partition(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    stale_store = TableStore(spark, str(tmp_path))
    initial_pings = [
        make_ping(0, "1.csv", delay=10),
        make_ping(SECONDS_PER_DAY, "1.csv", delay=None),
    ]
    late_pings = [
        make_ping(20, "2.csv", delay=20),
        make_ping(SECONDS_PER_DAY, "2.csv", delay=None),
    ]
    for batch_pings in (initial_pings, late_pings, late_pings):
        with store.batch() as batch:
            delays.update_daily_delays(batch, make_raw_pings_df(spark, batch_pings))
    daily_df = (
        delays.read_daily_delays(store)
        .orderBy("service_date")
        .drop("line_id", "service_date")
    )
    assert daily_df.collect() == [(2, 15.0, "2.csv"), (1, None, "1.csv")]
    assert [
        len(list(tmp_path.glob(f"daily_delays/*/service_date=2025-01-0{day}")))
        for day in (1, 2)
    ] == [2, 1]
    (replaced_dir,) = stale_store.unused_folders(delays.DAILY_DELAYS)
    assert "batch=b00000001" in replaced_dir and replaced_dir.endswith("2025-01-01")


def test_interrupted_upsert_resumes_with_different_batch_count(
    spark, awkward_tables, tmp_path
):
    with stop_at("00000002.json"):
        loads.upsert_daily_delays(spark, awkward_tables, str(tmp_path), batches=4)
    resumed_df = loads.upsert_daily_delays(
        spark, awkward_tables, str(tmp_path), batches=1
    )
    assert_same_rows(
        resumed_df, run_sql(load_statement("upsert_daily_delays"), awkward_tables)
    )


@pytest.mark.parametrize("job", [loads.upsert_daily_delays, loads.resume_file_ingest])
def test_skips_already_processed_files(spark, tmp_path, job):
    feed_dir = write_files(tmp_path / "feed", {})
    store_path = str(tmp_path / "store")
    (tmp_path / "feed" / "1.csv.gz").write_bytes(gzip.compress(make_record(0).encode()))
    job(spark, feed_dir, store_path)
    write_files(
        tmp_path / "feed",
        {
            "1.csv.gz": ["not gzip, so reading it would fail"],
            "2.csv": [make_record(20)],
        },
    )
    assert job(spark, feed_dir, store_path).first().pings == 2


def test_merge_delay_series_is_idempotent(spark, awkward_tables, tmp_path):
    first_run_df = loads.merge_delay_series(spark, awkward_tables, str(tmp_path))
    assert_same_rows(
        loads.merge_delay_series(spark, awkward_tables, str(tmp_path)), first_run_df
    )


def test_store_removes_old_versions_and_reopens_from_snapshot(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stores, "SNAPSHOT_EVERY", 5)
    monkeypatch.setattr(stores, "GRACE_COMMITS", 1)
    table = TableSpec("latest", "value int, bucket int", partition="bucket")

    def upsert_value(store: TableStore, value: int) -> None:
        with store.batch([f"input {value}"]) as batch:
            batch.upsert(
                table, spark.sql(f"SELECT {value} AS value, 0 AS bucket"), ["bucket"]
            )

    upsert_value(TableStore(spark, str(tmp_path)), 1)
    long_lived_store = TableStore(spark, str(tmp_path))
    for value in range(2, 7):
        upsert_value(long_lived_store, value)
    # Version 1 was written by an earlier run, so this run must not delete it.
    assert sorted(int(path.name[7:15]) for path in tmp_path.glob("latest/batch=*")) == [
        1,
        5,
        6,
    ]

    read_paths = []
    original_read_text = FileSystem.read_text
    monkeypatch.setattr(
        FileSystem,
        "read_text",
        lambda fs, path: read_paths.append(path) or original_read_text(fs, path),
    )
    reopened_store = TableStore(spark, str(tmp_path))
    assert [path.split("/")[-2:] for path in read_paths] == [
        ["snapshots", "00000005.json"],
        ["commits", "00000006.json"],
    ]
    assert (
        reopened_store.read(table).collect() == [(6, 0)]
        and len(reopened_store.finished_inputs) == 6
    )


def test_ingest_reads_batch_once_and_skips_bad_time_partition_for_valid_timestamps(
    spark, tmp_path
):
    read_count = spark.sparkContext.accumulator(0)
    store = TableStore(spark, str(tmp_path))

    def ingest(raw_text: str) -> None:
        counting_rdd = spark.sparkContext.parallelize([("1.csv", raw_text)], 1).map(
            lambda row: read_count.add(1) or row
        )
        with store.batch() as batch:
            pings.ingest_records(
                batch,
                spark.createDataFrame(
                    counting_rdd, "file_name string, raw_text string"
                ),
            )

    ingest(make_record(0))
    ingest(make_record(ts="?"))
    (bad_time_file,) = tmp_path.glob("quarantine/*/verdict=bad_time/*.parquet")
    bad_time_file.write_text("not Parquet, so reading it would fail")
    ingest(make_record(20))
    assert read_count.value == 3 and pings.read_stored_pings(store).count() == 2
