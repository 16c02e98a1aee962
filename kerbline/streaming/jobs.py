"""Streaming jobs. Each reads from the landing directory ``source`` and writes to its own store at ``output``.

Without a trigger ``interval`` such as ``"1 minute"``, a job processes all available files and returns its table.
Rerunning with the same ``output`` resumes from the checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from kerbline.incremental import activity, delays, pings
from kerbline.streaming.sinks import run_updates
from kerbline.streaming.sources import stream_pings, stream_records


def stream_clean_pings(
    spark: SparkSession,
    source: str,
    output: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Parse, validate, deduplicate and store pings as daily files land, and quarantine rejected records."""
    records_df = stream_records(spark, source, files_per_batch)
    return pings.read_stored_pings(
        run_updates(records_df, pings.ingest_records, output, interval)
    )


def stream_daily_line_delay(
    spark: SparkSession,
    source: str,
    output: str,
    file_format: str = "text",
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update each line's daily ping count and mean delay."""
    raw_df = stream_pings(spark, source, file_format, files_per_batch)
    return delays.read_daily_delays(
        run_updates(raw_df, delays.update_daily_delays, output, interval)
    ).drop("last_file")


def stream_busy_lines(
    spark: SparkSession,
    source: str,
    output: str,
    file_format: str = "text",
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update each line's daily stop departures, correcting them when pings arrive out of order."""
    raw_df = stream_pings(spark, source, file_format, files_per_batch)
    return activity.read_busy_lines(
        run_updates(raw_df, activity.update_busy_lines, output, interval)
    )


def stream_congestion_windows(
    spark: SparkSession,
    source: str,
    output: str,
    file_format: str = "text",
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update each line's congestion over 15-minute windows that slide every 5 minutes."""
    raw_df = stream_pings(spark, source, file_format, files_per_batch)
    return activity.read_congested_windows(
        run_updates(raw_df, activity.update_congestion_windows, output, interval)
    )


def stream_vehicle_status(
    spark: SparkSession,
    source: str,
    output: str,
    file_format: str = "text",
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track each vehicle's latest line, stop, position and delay. An older ping never overwrites a newer one."""
    raw_df = stream_pings(spark, source, file_format, files_per_batch)
    return activity.read_vehicle_status(
        run_updates(raw_df, activity.update_vehicle_status, output, interval)
    )
