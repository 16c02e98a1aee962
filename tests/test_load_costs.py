"""Tests for the cost of loading pings: shuffle volume, number of writes and rows per task."""

from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from kerbline.incremental.pings import PINGS
from kerbline.operators import cuts
from kerbline.plans import loads
from kerbline.sources.store import TableStore
from tests.query_plans import (
    sum_metric,
    run_and_capture_writes,
    get_shuffle_map_task_counts,
)
from tests.samples import (
    SECONDS_PER_DAY,
    ping_to_record,
    make_ping,
    make_record,
    write_files,
    write_tables,
)

NUM_PINGS = 6_000


@pytest.fixture(scope="module")
def feed(tmp_path_factory) -> str:
    """Write synthetic pings for ten lines, with 10% of them duplicated in a second file."""
    records = [
        make_record(second, line_id=740 + second % 10) for second in range(NUM_PINGS)
    ]
    return write_files(
        tmp_path_factory.mktemp("feed"),
        {"1.csv": records, "2.csv": records[: NUM_PINGS // 10]},
    )


def test_load_deduplicates_and_sorts_in_one_shuffle(spark, feed, tmp_path):
    (written,) = run_and_capture_writes(
        loads.line_history_lookup, spark, feed, str(tmp_path)
    )
    assert (
        sum_metric(written, "Exchange", "shuffleRecordsWritten")
        == NUM_PINGS + NUM_PINGS // 10
    )
    assert TableStore(spark, str(tmp_path)).read(PINGS).groupBy(
        "file_name"
    ).count().collect() == [("1.csv", NUM_PINGS)]
    assert loads.look_up_lines(spark, str(tmp_path)).count() == NUM_PINGS // 10


def test_output_files_have_bounded_size_and_disjoint_key_ranges(
    spark, feed, tmp_path, monkeypatch
):
    monkeypatch.setattr(cuts, "ROWS_PER_TASK", 150)
    loads.line_history_lookup(spark, feed, str(tmp_path))
    tables = (
        pq.read_table(path, columns=["line_id", "ts"])
        for path in tmp_path.glob("pings/*/*/*.parquet")
    )
    keys_per_file = sorted(
        [tuple(row.values()) for row in table.to_pylist()] for table in tables
    )
    assert (
        sum(map(len, keys_per_file)) == NUM_PINGS
        and max(map(len, keys_per_file)) < 3 * 150
    )
    assert all(
        previous < current
        for previous, current in pairwise(key for keys in keys_per_file for key in keys)
    )


def test_heavily_duplicated_input_is_deduplicated_before_shuffle(spark, tmp_path):
    duplicated_feed = write_files(
        tmp_path / "feed",
        {"1.csv": [make_record(0), make_record(0, line_id="0747")] * NUM_PINGS},
    )
    (written,) = run_and_capture_writes(
        loads.line_history_lookup, spark, duplicated_feed, str(tmp_path / "store")
    )
    assert sum_metric(written, "Exchange", "shuffleRecordsWritten") < NUM_PINGS // 100
    assert loads.look_up_lines(spark, str(tmp_path / "store")).count() == 2


def test_table_load_shuffles_once_and_second_load_adds_only_new_pings(
    spark, tmp_path_factory
):
    pings = [
        make_ping(30 * i, line_id=i % 7 or None)
        for i in range(2 * SECONDS_PER_DAY // 30)
    ]
    first_source = write_tables(
        tmp_path_factory.mktemp("first"), pings=[*pings, *pings[:100], make_ping(ts="")]
    )
    second_source = write_tables(
        tmp_path_factory.mktemp("second"), pings=[*pings, make_ping(1), make_ping(1)]
    )
    store_path = str(tmp_path_factory.mktemp("store"))
    (written,) = run_and_capture_writes(
        loads.store_pings, spark, first_source, store_path
    )
    assert sum_metric(written, "Exchange", "shuffleRecordsWritten") == len(pings) + 100
    daily_df = loads.store_pings(spark, second_source, store_path).orderBy(
        "service_date"
    )
    assert daily_df.select("pings").collect() == [
        (SECONDS_PER_DAY // 30 + 1,),
        (SECONDS_PER_DAY // 30,),
    ]


@pytest.fixture(scope="module", params=["pings", "ping_files"])
def dense_table(request, tmp_path_factory) -> str:
    """Write synthetic pings as a 60-file Parquet table that uses far fewer bytes per row than text."""
    pings = [
        make_ping(second, line_id=740 + second % 10) for second in range(10 * NUM_PINGS)
    ]
    records = [
        ("1.csv", row_no, ping_to_record(ping)) for row_no, ping in enumerate(pings)
    ]
    tables = write_tables(tmp_path_factory.mktemp("tables"), pings, records)
    output_dir = tmp_path_factory.mktemp("dense")
    name = f"{request.param}.parquet"
    write_options = {"max_rows_per_file": 1_000, "row_group_size": 1_000}
    pq.write_to_dataset(
        pq.read_table(f"{tables}/{name}"),
        output_dir / name,
        compression="zstd",
        **write_options,
    )
    return str(output_dir)


@pytest.fixture
def few_tasks(spark):
    session = spark.newSession()
    for key in ("spark.sql.shuffle.partitions", "spark.sql.files.minPartitionNum"):
        session.conf.set(key, "2")
    return session


@pytest.mark.parametrize("job", [loads.store_pings, loads.line_history_lookup])
def test_read_parallelism_scales_with_row_count(
    few_tasks, dense_table, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(cuts, "ROWS_PER_TASK", 1_500)
    (written,) = run_and_capture_writes(job, few_tasks, dense_table, str(tmp_path))
    (num_tasks,) = get_shuffle_map_task_counts(written)
    assert 10 * NUM_PINGS / num_tasks <= 2 * 1_500
    assert TableStore(few_tasks, str(tmp_path)).read(PINGS).count() == 10 * NUM_PINGS


def test_range_partitions_are_balanced_for_highly_compressed_table(
    few_tasks, dense_table, tmp_path, monkeypatch
):
    monkeypatch.setattr(cuts, "ROWS_PER_TASK", 700)
    loads.store_pings(few_tasks, dense_table, str(tmp_path))
    row_counts = [
        pq.read_metadata(path).num_rows for path in tmp_path.glob("pings/*/*/*.parquet")
    ]
    assert sum(row_counts) == 10 * NUM_PINGS and max(row_counts) < 1.6 * 700


def test_large_load_respects_session_config_without_modifying_it(
    few_tasks, feed, dense_table, tmp_path, monkeypatch
):
    monkeypatch.setattr(cuts, "ROWS_PER_TASK", 10_000)
    few_tasks.conf.set("spark.sql.parquet.compression.codec", "gzip")
    original_conf = few_tasks.conf.getAll
    loads.store_pings(few_tasks, feed, str(tmp_path))
    daily_df = loads.store_pings(few_tasks, dense_table, str(tmp_path))
    assert daily_df.select("pings").collect() == [(10 * NUM_PINGS,)]
    assert daily_df.sparkSession is few_tasks and few_tasks.conf.getAll == original_conf
    assert {path.suffixes[-2] for path in tmp_path.glob("pings/*/*/*.parquet")} == {
        ".gz"
    }
