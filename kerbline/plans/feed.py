"""Jobs that check the raw daily files, before any cleaning."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from kerbline.inputs import Paths, load_pings, load_records
from kerbline.operators import deliveries, profiling
from kerbline.operators.cleaning import assign_files_by_event_date
from kerbline.operators.records import select_complete_pings, split_records
from kerbline.session import resolve_output_path
from kerbline.sources.feed import (
    list_daily_files,
    read_csv_records,
    read_numbered_records,
    read_records,
    write_daily_files,
)
from kerbline.sources.filesystem import FileSystem
from kerbline.sources.single_files import write_single_files

# Default operator code to match.
DEFAULT_OPERATOR = "RD"


def scan_pings(spark: SparkSession, source: Paths) -> DataFrame:
    """Split every record into the 15 named string fields; ``field_count`` shows which records are malformed."""
    return split_records(load_records(spark, source)).drop("raw_text")


def count_operators(spark: SparkSession, source: Paths) -> DataFrame:
    """Count the files, complete records and distinct operator codes in a directory."""
    return deliveries.operator_census(load_records(spark, source))


def operator_match_counts(
    spark: SparkSession, source: Paths, operator: str = DEFAULT_OPERATOR
) -> DataFrame:
    """Count each file's records and those whose operator field contains the code, including joint codes like ``BQ/RD``."""
    return deliveries.count_operator_matches(load_records(spark, source), operator)


def file_record_counts(spark: SparkSession, source: Paths) -> DataFrame:
    """Count the text lines and CSV records in each daily file; a difference indicates blank lines."""
    files = list_daily_files(spark, source)
    return deliveries.count_records_per_file(
        read_records(spark, files), read_csv_records(spark, files)
    )


def scan_first_days(spark: SparkSession, source: Paths, days: int = 8) -> DataFrame:
    """Report the record count and time range of the first ``days`` files in name order. Other files are not read."""
    files = list_daily_files(spark, source)[:days]
    return deliveries.compute_file_coverage(
        read_records(spark, files), [file.name for file in files]
    )


def restore_daily_files(
    spark: SparkSession, source: Paths, output: str | None = None
) -> DataFrame:
    """Write archived records to a new directory as daily files for re-ingestion, and return the lines read back."""
    output_dir = resolve_output_path(spark, output, "feed")
    FileSystem(spark).require_absent(output_dir)
    write_daily_files(load_records(spark, source), output_dir)
    return load_records(spark, output_dir).drop("row_no")


def republish_daily_files(
    spark: SparkSession, source: Paths, output: str | None = None
) -> DataFrame:
    """Republish the feed as one clean, time-ordered file per event date, and return the lines read back.

    Late-arriving records move to the file for their event date, and malformed and duplicate records are dropped. The
    output is itself a valid feed, and republishing is idempotent.
    """
    output_dir = resolve_output_path(spark, output, "feed")
    write_single_files(
        assign_files_by_event_date(load_records(spark, source)),
        output_dir,
        DataFrameWriter.text,
    )
    return read_numbered_records(spark, list_daily_files(spark, output_dir))


def union_days(
    spark: SparkSession, source: Paths, delivered: str | None = None
) -> DataFrame:
    """Union stored pings with newly ``delivered`` records, and count rows and duplicates per day.

    Without ``delivered``, records are read from the source, such as the ``ping_files`` table alongside ``pings``.
    """
    new_pings = select_complete_pings(load_records(spark, delivered or source))
    return profiling.compute_daily_overlap(load_pings(spark, source), new_pings)
