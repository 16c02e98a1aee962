"""Test single-file outputs on three kinds of file system. The malformed records are synthetic."""

import csv
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from kerbline.catalog import JOBS
from kerbline.operators.cleaning import to_typed
from kerbline.operators.histories import build_reading_entries
from kerbline.plans import feed
from kerbline.schema import LINE_STOP_DAY_KEYS
from kerbline.sources.csv_files import (
    SINGLE_FILE_NAME,
    read_result_csv,
    write_csv,
    write_grouped_lists,
    write_single_csv,
)
from kerbline.sources.filesystem import FileSystem
from kerbline.sources.task_files import copy_to_offset
from tests.samples import (
    SECONDS_PER_DAY,
    NEW_YEAR_EPOCH_SECONDS,
    read_csv_lines,
    make_ping,
    make_raw_pings_df,
    make_record,
    write_files,
)


@pytest.fixture
def session(spark):
    """Return a session with partition coalescing disabled, so even small results are written as several part files."""
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return new_session


@pytest.fixture(params=["mounted", "with concat", "known only to Hadoop"])
def location(request, session, tmp_path, monkeypatch) -> str:
    """Configure the file system under test and return the path or URI that resolves to ``tmp_path``."""
    if request.param == "with concat":
        # Hadoop's RawLocalFileSystem (no checksums) supports the same ``concat`` call as HDFS.
        session.conf.set("fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
        session.conf.set("fs.file.impl.disable.cache", "true")
        monkeypatch.setattr(FileSystem, "is_mounted", lambda fs, path: False)
        assert FileSystem(session).can_concatenate(str(tmp_path))
    if request.param == "known only to Hadoop":
        session.conf.set("fs.viewfs.mounttable.results.link./mount", tmp_path.as_uri())
        session.conf.set("fs.viewfs.impl.disable.cache", "true")
        return "viewfs://results/mount"
    return str(tmp_path)


def read_visible_files(directory: Path) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes()
        for path in directory.iterdir()
        if not path.name.startswith(".")
    }


@pytest.mark.parametrize("rows", [50_000, 0])
def test_writes_single_sorted_csv_on_any_file_system(session, location, tmp_path, rows):
    write_single_csv(session.range(rows).orderBy(F.desc("id")), f"{location}/out")
    expected = "".join(f"{number}\n" for number in reversed(range(rows)))
    assert read_visible_files(tmp_path / "out") == {SINGLE_FILE_NAME: expected.encode()}
    assert read_result_csv(session, f"{location}/out", "id bigint").count() == rows
    assert [path.name for path in tmp_path.iterdir()] == ["out"]


def test_copy_to_offset_is_order_independent_and_idempotent(tmp_path):
    write_files(tmp_path, {"a": ["one"], "b": ["two", "three"]})
    for part, offset in (("b", 4), ("a", 0), ("b", 4)):
        copy_to_offset(f"file:{tmp_path}/{part}", f"file:{tmp_path}/joined", offset)
    assert (tmp_path / "joined").read_text() == "one\ntwo\nthree\n"


def test_republishes_feed_by_event_date_on_any_file_system(session, location, tmp_path):
    float_ts_record = make_record(ts=f"{(NEW_YEAR_EPOCH_SECONDS + 10) * 10**6:.9E}")
    quoted_record = make_record(20, operator='"Ｒ\\')
    first_day = [
        make_record(0),
        float_ts_record,
        quoted_record,
        make_record(20, operator="RD"),
        make_record(20, operator="rd"),
    ]
    first_day += [make_record(second) for second in range(30, 400)]
    dropped_records = [
        make_record(0),
        make_record(5, stop_id="null"),
        make_record(ts="soon"),
        make_record(6) + ",",
        "",
        "\ufeff" + make_record(7),
    ]
    write_files(
        tmp_path / "feed",
        {
            "1.csv": [*first_day[:0:-1], *dropped_records],
            "2.csv": [make_record(2 * SECONDS_PER_DAY), make_record(0)],
        },
    )
    expected_files = {
        "pings.20250101.csv": first_day,
        "pings.20250103.csv": [make_record(2 * SECONDS_PER_DAY)],
    }

    result_df = feed.republish_daily_files(
        session, f"{location}/feed", f"{location}/once"
    )
    expected_rows = [
        (name, line_number, line)
        for name, lines in expected_files.items()
        for line_number, line in enumerate(lines, 1)
    ]
    assert sorted(result_df.collect()) == expected_rows
    feed.republish_daily_files(session, f"{location}/once", f"{location}/twice")
    expected_bytes = read_visible_files(
        Path(write_files(tmp_path / "expected", expected_files))
    )
    assert (
        read_visible_files(tmp_path / "once")
        == read_visible_files(tmp_path / "twice")
        == expected_bytes
    )


def test_records_are_numbered_across_file_splits(session, tmp_path):
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    lines = [make_record(second) for second in range(500)]
    result_df = feed.republish_daily_files(
        session, write_files(tmp_path, {"1.csv": lines[::-1]})
    )
    assert sorted(result_df.drop("file_name").collect()) == list(enumerate(lines, 1))


def test_existing_or_unwritable_output_fails_before_reading_input(spark, tmp_path):
    source = write_files(
        tmp_path / "feed", {"1.csv.gz": ["not gzip, so reading it would fail"]}
    )
    with pytest.raises(FileExistsError):
        feed.republish_daily_files(spark, source, source)
    with pytest.raises(OSError, match="cannot write"):
        feed.republish_daily_files(spark, source, f"{source}/1.csv.gz/beneath a file")


def read_grouped_lists(directory: Path) -> list[tuple]:
    csv.field_size_limit(1 << 30)
    lines = (f"{line}\n" for line in read_csv_lines(directory))
    return [
        (*fields, json.loads(readings))
        for *fields, readings in csv.reader(lines, strict=True)
    ]


@pytest.mark.parametrize("name", ["collect_by_line", "collect_by_line_stop"])
def test_streamed_export_matches_job_result(session, awkward_tables, tmp_path, name):
    result_df = JOBS[name].run(session, awkward_tables)
    write_csv(result_df.orderBy(*result_df.columns[:-2]), str(tmp_path / "built"))
    JOBS[name].export(session, awkward_tables, str(tmp_path / "streamed"))
    assert (
        read_grouped_lists(tmp_path / "streamed")
        == read_grouped_lists(tmp_path / "built")
        != []
    )
    schema = result_df.withColumn("readings", F.lit("")).schema
    assert (
        read_result_csv(session, str(tmp_path / "streamed"), schema).count()
        == result_df.count()
    )


def test_skewed_stop_is_exported_as_one_record_across_part_files(session, tmp_path):
    replicated_df = make_raw_pings_df(session, [make_ping()]).selectExpr(
        "*", "explode(sequence(1, 60000)) AS n"
    )
    pings_df = to_typed(
        replicated_df.withColumn("delay", F.expr("string(least(n, 40000))"))
    )
    entries_df = build_reading_entries(
        pings_df, LINE_STOP_DAY_KEYS, ["at_stop", "delay"]
    )
    write_grouped_lists(
        entries_df, LINE_STOP_DAY_KEYS, str(tmp_path / "out"), in_parts=True
    )
    ((*fields, readings),) = read_grouped_lists(tmp_path / "out")
    assert fields == ["747", "7", "2025-01-01", "60000"]
    assert [reading["delay"] for reading in readings] == [
        min(n, 40_000) for n in range(1, 60_001)
    ]
    part_sizes = [part.stat().st_size for part in (tmp_path / "out").glob("*.csv")]
    assert max(part_sizes) < sum(part_sizes) / 4
