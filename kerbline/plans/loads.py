"""Incremental load jobs for a store. Each can be interrupted at any point and rerun with the same ``output``."""

import math
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.incremental import delays, pings
from kerbline.inputs import (
    LineIds,
    Paths,
    is_store,
    load_clean,
    load_delay_series,
    load_for_sorting,
    load_pings,
    filter_by_lines,
    list_ping_file_names,
)
from kerbline.operators.delays import daily_delays
from kerbline.operators.series import to_series
from kerbline.schema import DELAY_FIELDS
from kerbline.session import resolve_output_path
from kerbline.sources.feed import list_daily_files, read_records
from kerbline.sources.filesystem import FileSystem
from kerbline.sources.store import TableStore

# Default line IDs to look up.
DEFAULT_LINES = (747,)


def _load_new_files(
    store: TableStore, source: Paths, files_per_batch: int | None
) -> None:
    pending_files = [
        file
        for file in list_daily_files(store.spark, source)
        if file.name not in store.finished_inputs
    ]
    for files in batched(pending_files, files_per_batch or len(pending_files) or 1):
        with store.batch([file.name for file in files]) as batch:
            pings.ingest_records(batch, read_records(store.spark, files))


def ingest_daily_files(
    spark: SparkSession, source: Paths, output: str | None = None
) -> DataFrame:
    """Load daily files into a clean, typed ping table, quarantine rejected records, and reconcile record counts."""
    store = TableStore(spark, resolve_output_path(spark, output, "pings"))
    _load_new_files(store, source, files_per_batch=None)
    return pings.summarise_files(store)


def resume_file_ingest(
    spark: SparkSession,
    source: Paths,
    output: str | None = None,
    files_per_batch: int = 7,
) -> DataFrame:
    """Load unprocessed daily files, ``files_per_batch`` per commit, and summarise the stored days."""
    store = TableStore(spark, resolve_output_path(spark, output, "pings"))
    _load_new_files(store, source, files_per_batch)
    return pings.summarise_days(store)


def store_pings(
    spark: SparkSession, source: Paths, output: str | None = None
) -> DataFrame:
    """Append clean pings from a table or daily files to a store, sorted by line, and summarise the stored days.

    Unlike ``ingest_daily_files``, this has no quarantine, so pings without a timestamp are dropped.
    """
    store = TableStore(spark, resolve_output_path(spark, output, "pings"))
    raw_pings, sample = load_for_sorting(spark, source)
    with store.batch() as batch:
        pings.append_new_pings(batch, pings.PINGS, raw_pings, ["ts"], sample)
    return pings.summarise_days(store)


def compact_store(spark: SparkSession, source: str) -> DataFrame:
    """Compact and sort the daily partitions that span several batches or are unsorted, and summarise all days.

    Afterwards each partition has few files, and the departure jobs read it in order without shuffling its pings.
    """
    store = TableStore(spark, source)
    fragmented_partitions, _ = store.scattered_partitions(pings.PINGS)
    if fragmented_partitions:
        with store.batch() as batch:
            batch.compact(pings.PINGS, fragmented_partitions)
    return pings.summarise_days(store)


def look_up_lines(
    spark: SparkSession, source: str, lines: LineIds = DEFAULT_LINES
) -> DataFrame:
    """Read the full history of the given lines from a store, skipping row groups that contain only other lines."""
    if FileSystem(spark).entries(source) and not is_store(spark, source):
        raise ValueError(f"{source} is not a store of clean pings")
    return filter_by_lines(pings.read_stored_pings(TableStore(spark, source)), lines)


def line_history_lookup(
    spark: SparkSession,
    source: Paths,
    output: str | None = None,
    lines: LineIds = DEFAULT_LINES,
) -> DataFrame:
    """Store the clean pings of all lines, unless the source is already a store, then look up the given lines."""
    if is_store(spark, source):
        return look_up_lines(spark, source, lines)
    store_path = resolve_output_path(spark, output, "pings")
    store_pings(spark, source, store_path)
    return look_up_lines(spark, store_path, lines)


def upsert_daily_delays(
    spark: SparkSession, source: Paths, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert new files, in name order, into the daily line delay table; late-arriving pings update their event date.

    The backlog is processed in up to ``batches`` commits, so an interruption loses at most one batch.
    """
    store = TableStore(spark, resolve_output_path(spark, output, "delays"))
    raw_pings = load_pings(spark, source)
    pending_files = sorted(list_ping_file_names(spark, source) - store.finished_inputs)
    for file_names in batched(
        pending_files, math.ceil(len(pending_files) / batches) or 1
    ):
        with store.batch(file_names) as batch:
            delays.update_daily_delays(
                batch, raw_pings.filter(F.col("file_name").isin(*file_names))
            )
    return delays.read_daily_delays(store)


def merge_delay_series(
    spark: SparkSession,
    source: Paths,
    output: str | None = None,
    archive: str | None = None,
) -> DataFrame:
    """Merge the delay series ``archive`` with the daily means of new pings, which take precedence on overlapping days."""
    store = TableStore(spark, resolve_output_path(spark, output, "series"))
    new_delays = daily_delays(load_clean(spark, source, fields=DELAY_FIELDS)).dropna(
        subset=["avg_delay"]
    )
    delays.upsert_delay_series(
        store, to_series(load_delay_series(spark, archive or source)), new_delays
    )
    return delays.read_stored_series(store)
