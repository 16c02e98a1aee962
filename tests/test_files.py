"""Tests for reading and writing daily files and CSV output. Malformed files are synthetic."""

import gzip

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from kerbline.inputs import load_records
from kerbline.plans import feed, pings, regressions
from kerbline.sources.csv_files import (
    SINGLE_FILE_NAME,
    save_and_reload,
    write_csv,
    write_single_csv,
)
from kerbline.sources.feed import list_daily_files, read_csv_records, write_daily_files
from tests.comparison import assert_same_rows
from tests.samples import (
    SECONDS_PER_DAY,
    NEW_YEAR_EPOCH_SECONDS,
    read_csv_lines,
    make_record,
    write_files,
)


def collect_in_file_order(records_df) -> list[tuple]:
    return [
        tuple(row)
        for row in records_df.orderBy("file_name", "row_no").drop("row_no").collect()
    ]


def test_archived_records_round_trip_through_daily_files(
    spark, spark_settings, awkward_tables, tmp_path
):
    spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    archived_df = load_records(spark, awkward_tables)
    bom_prefixed_df = archived_df.withColumn(
        "raw_text", F.concat(F.lit("\ufeff"), "raw_text")
    )
    for name, records_df in (("plain", archived_df), ("marked", bom_prefixed_df)):
        write_daily_files(records_df, str(tmp_path / name))
        assert collect_in_file_order(
            load_records(spark, str(tmp_path / name))
        ) == collect_in_file_order(records_df)


@pytest.mark.parametrize("job", [feed.count_operators, feed.operator_match_counts])
def test_daily_files_and_archive_give_same_result(spark, awkward_tables, tmp_path, job):
    write_daily_files(load_records(spark, awkward_tables), str(tmp_path))
    assert_same_rows(job(spark, str(tmp_path)), job(spark, awkward_tables))


def test_record_order_is_preserved_across_file_splits(spark, spark_settings, tmp_path):
    spark_settings({"spark.sql.files.maxPartitionBytes": "4096"})
    lines = [make_record(-second) for second in range(400)]
    records_df = load_records(
        spark,
        write_files(tmp_path, {"day 1+2 [50%].csv": lines, "_SUCCESS": ["hidden"]}),
    )
    assert records_df.select(F.spark_partition_id()).distinct().count() > 5
    assert collect_in_file_order(records_df) == [
        ("day 1+2 [50%].csv", line) for line in lines
    ]


def test_load_records_accepts_multiple_paths_and_gzip_files(spark, tmp_path):
    write_files(tmp_path, {"a.csv": ["one"], "b.csv": ["left out"]})
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b"two\r\nthree"))
    records_df = load_records(
        spark, [str(tmp_path / name) for name in ("c.csv.gz", "a.csv", "a.csv")]
    )
    assert collect_in_file_order(records_df) == [
        ("a.csv", "one"),
        ("c.csv.gz", "two"),
        ("c.csv.gz", "three"),
    ]


def test_list_daily_files_rejects_missing_path_and_nested_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        list_daily_files(spark, str(tmp_path / "missing"))
    (tmp_path / "nested").mkdir()
    with pytest.raises(ValueError, match="nested"):
        list_daily_files(spark, str(tmp_path))


def test_counts_text_and_csv_records_per_file(spark, tmp_path):
    lines = [
        make_record(operator='"RD'),
        "",
        " \t",
        make_record(),
        "#short",
        "," * 30_000,
    ]
    feed_dir = write_files(tmp_path, {"mixed.csv": lines, "blank.csv": [""]})
    assert set(feed.file_record_counts(spark, feed_dir).collect()) == {
        ("mixed.csv", 6, 4, 2),
        ("blank.csv", 1, 0, 0),
    }


def test_csv_columns_are_read_by_position_with_quoting_disabled(spark, tmp_path):
    files = list_daily_files(
        spark,
        write_files(
            tmp_path, {"a.csv": [make_record(operator='"RD') + ",extra", "1,2"]}
        ),
    )
    rows = (
        read_csv_records(spark, files)
        .select("line_id", "operator", "at_stop", "file_name")
        .collect()
    )
    assert rows == [("747", '"RD', "0", "a.csv"), ("2", None, None, "a.csv")]


def test_scan_first_days_does_not_read_later_files(spark, tmp_path):
    feed_dir = write_files(
        tmp_path,
        {
            "B.csv": [make_record(SECONDS_PER_DAY), make_record(5), make_record(ts="")],
            "a.csv": ["cut short"],
        },
    )
    (tmp_path / "c.csv.gz").write_text("not gzip, so reading it would fail")
    coverage_df = feed.scan_first_days(spark, feed_dir, days=2)
    offsets_df = coverage_df.withColumns(
        {
            name: F.unix_seconds(name) - NEW_YEAR_EPOCH_SECONDS
            for name in ("first_ts", "last_ts")
        }
    )
    assert set(offsets_df.collect()) == {
        ("B.csv", 1, 3, 5, SECONDS_PER_DAY),
        ("a.csv", 2, 0, None, None),
    }


def test_csv_round_trip_preserves_values(spark, awkward_tables, tmp_path):
    typed_df = pings.typed_pings(spark, awkward_tables)
    assert_same_rows(save_and_reload(typed_df, str(tmp_path / "pings")), typed_df)


@pytest.mark.parametrize(
    ("write", "is_joined"), [(write_single_csv, True), (write_csv, False)]
)
def test_csv_writers_preserve_order_and_only_single_csv_merges_part_files(
    spark, spark_settings, tmp_path, write, is_joined
):
    spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    output_dir = tmp_path / "out 100%"
    write(spark.range(400_000).orderBy(F.desc("id")), str(output_dir))
    assert (
        [part.name for part in output_dir.glob("*.csv")] == [SINGLE_FILE_NAME]
    ) == is_joined
    assert read_csv_lines(output_dir) == [
        str(number) for number in reversed(range(400_000))
    ]
    assert list(tmp_path.iterdir()) == [output_dir]


def test_csv_write_does_not_overwrite_and_cleans_up_on_failure(spark, tmp_path):
    existing_dir = write_files(tmp_path / "taken", {"keep.csv": ["mine"]})
    with pytest.raises(FileExistsError):
        write_single_csv(spark.range(1), existing_dir)
    with pytest.raises(AnalysisException):
        write_csv(spark.range(1), existing_dir)
    with pytest.raises(Exception, match="broken"):
        write_single_csv(
            spark.range(1).selectExpr("string(raise_error('broken')) AS text"),
            str(tmp_path / "failed"),
        )
    assert [entry.name for entry in tmp_path.iterdir()] == ["taken"]
    assert read_csv_lines(tmp_path / "taken") == ["mine"]


def test_reload_feature_file_handles_crlf_and_missing_trailing_newline(spark, tmp_path):
    (tmp_path / "features.csv").write_bytes(
        b"747,3,14,-9.5,Sun Dec  1 05:36:40 2024\r\n,,,,\r\n15,0,1,NaN,Dec-01"
    )
    features_df = regressions.reload_feature_file(spark, str(tmp_path / "features.csv"))
    actual = (
        features_df.withColumn("service_date", F.col("service_date").cast("string"))
        .drop("first_ts")
        .collect()
    )
    assert actual == [
        (747, 3, 14, -9.5, "2024-12-01"),
        (None,) * 5,
        (15, 0, 1, None, None),
    ]


def test_exported_histories_are_sorted_across_part_files(
    spark, spark_settings, awkward_tables, tmp_path
):
    spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    pings.sort_by_time(spark, awkward_tables, str(tmp_path / "out"))
    part_files = sorted((tmp_path / "out").glob("*.parquet"))
    sort_keys = [
        row[:2]
        for part in part_files
        for row in spark.read.parquet(str(part)).collect()
    ]
    assert len(part_files) > 1 and sort_keys == sorted(sort_keys)
