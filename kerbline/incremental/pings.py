"""Incremental ingestion into the table of clean, typed pings, with a quarantine table for rejected records.

Each record is assigned the first matching status in the ``verdict`` column:

* ``malformed``: it does not have exactly 15 fields.
* ``null_text``: a field equals the null marker.
* ``duplicate``: an earlier record has the same raw text.
* ``bad_time``: its timestamp is blank or unparseable.
* ``stored``: none of the above.

Duplicates share a timestamp and therefore a date partition. Each batch is only deduplicated against the partitions it
affects, and duplicates are still detected no matter how late they arrive.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.operators.cleaning import (
    FINGERPRINT,
    has_null_marker,
    to_typed,
    to_valid,
    with_fingerprint,
)
from kerbline.operators.records import is_complete, split_records
from kerbline.operators.sequences import Sample, deduplicate_and_range_partition
from kerbline.schema import (
    LINE_DAY_KEYS,
    STOP_SORT_COLUMNS,
    TYPED_PINGS_SCHEMA,
    column_names,
)
from kerbline.session import checkpoint
from kerbline.sources.store import Batch, TableStore, TableSpec

FINGERPRINT_SCHEMA = ", ".join(f"{name} bigint" for name in FINGERPRINT)
# Cluster pings by line and keep them in sequence within each stop. The fingerprint is a tiebreaker that spreads
# heavily skewed sort keys across tasks.
PINGS = TableSpec(
    "pings",
    f"{TYPED_PINGS_SCHEMA}, file_name string, {FINGERPRINT_SCHEMA}",
    partition="service_date",
    order=("line_id", "stop_id", *STOP_SORT_COLUMNS, *FINGERPRINT),
)
# Identical records with the same file and verdict are stored as one row, with their count in ``copies``.
QUARANTINE = TableSpec(
    "quarantine",
    f"file_name string, raw_text string, copies bigint, {FINGERPRINT_SCHEMA}, verdict string",
    partition="verdict",
)
RECORD_STATUSES = ("malformed", "null_text", "duplicate", "bad_time", "stored")


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each file's distinct records, adding their ``count`` and their status before deduplication (``own``)."""
    split_df = with_fingerprint(
        split_records(records.groupBy("file_name", "raw_text").count())
    )
    format_error = F.when(~is_complete(), "malformed").when(
        has_null_marker(), "null_text"
    )
    validation_status = F.coalesce(
        "own", F.when(F.col("ts").isNull(), "bad_time").otherwise("stored")
    )
    return to_typed(split_df.withColumn("own", format_error)).withColumn(
        "own", validation_status
    )


def classify_records(parsed: DataFrame, seen_fingerprints: DataFrame) -> DataFrame:
    """Add ``verdict`` and ``copies`` to parsed records, given the distinct fingerprints from earlier batches."""
    # Each raw text has at most one row per file.
    first_file = F.min("file_name").over(Window.partitionBy(*FINGERPRINT, "raw_text"))
    is_first_occurrence = (F.col("file_name") == first_file) & F.col("seen").isNull()
    has_format_error = F.col("own").isin("malformed", "null_text")
    non_duplicate_count = F.when(has_format_error, F.col("count")).otherwise(
        is_first_occurrence.cast("bigint")
    )
    status_counts = F.create_map(
        "own", "originals", F.lit("duplicate"), F.col("count") - F.col("originals")
    )
    return (
        parsed.join(
            seen_fingerprints.select(*FINGERPRINT, F.lit(True).alias("seen")),
            list(FINGERPRINT),
            "left",
        )
        .withColumn("originals", non_duplicate_count)
        .select(*parsed.columns, F.explode(status_counts).alias("verdict", "copies"))
        .filter(F.col("copies") > 0)
    )


def ingest_records(batch: Batch, records: DataFrame) -> None:
    """Store new, valid records as typed pings and quarantine the rest. The input is read and parsed only once."""
    parsed = checkpoint(parse_records(records))
    days = {
        row[0]
        for row in parsed.filter("own IN ('stored', 'bad_time')")
        .select("service_date")
        .distinct()
        .collect()
    }
    stored = batch.store.read(PINGS, {str(day) for day in days if day})
    bad_time = batch.store.read(QUARANTINE, ["bad_time"] if None in days else [])
    classified = checkpoint(
        classify_records(
            parsed, stored.select(*FINGERPRINT).union(bad_time.select(*FINGERPRINT))
        )
    )
    is_stored = F.col("verdict") == "stored"
    batch.append(PINGS, classified.filter(is_stored))
    batch.append(QUARANTINE, classified.filter(~is_stored))


def append_new_pings(
    batch: Batch,
    table: TableSpec,
    raw: DataFrame,
    required_cols: Sequence[str] = LINE_DAY_KEYS,
    sample: Sample = None,
) -> DataFrame:
    """Append and return the valid pings that are not yet in ``table``, each attributed to its first file.

    Pings with a null in any of ``required_cols`` are dropped. For a sorted table, deduplication happens in the
    range-partitioning shuffle, whose boundaries are derived from a ``sample`` of the pings.
    """
    value_cols = [name for name in table.columns if name != "file_name"]
    pings = (
        to_valid(with_fingerprint(raw))
        .select(*value_cols, "file_name")
        .dropna(subset=list(required_cols))
    )
    # Checkpoint if the table has rows, because the pings are then read twice (first to find their date partitions).
    pings = checkpoint(pings) if batch.store.has_rows(table) else pings
    stored = batch.store.read_beside(table, pings)
    if table.order:
        new_pings = pings.join(stored, list(FINGERPRINT), "left_anti")
        return batch.append(
            table,
            deduplicate_and_range_partition(
                new_pings, table.sort_key, sample, ["file_name"]
            ),
            is_in_ranges=True,
        )
    deduplicated = pings.groupBy(*value_cols).agg(F.min("file_name").alias("file_name"))
    return batch.append(
        table, deduplicated.join(stored, list(FINGERPRINT), "left_anti")
    )


def read_stored_pings(store: TableStore) -> DataFrame:
    """Return the clean pings that have a valid timestamp."""
    return store.read(PINGS).select(*column_names(TYPED_PINGS_SCHEMA))


def read_untimed_pings(store: TableStore) -> DataFrame:
    """Return pings quarantined only for lacking a valid timestamp. Reports that need no timestamp include them."""
    return to_typed(split_records(store.read(QUARANTINE, ["bad_time"]))).select(
        *column_names(TYPED_PINGS_SCHEMA)
    )


def summarise_files(store: TableStore) -> DataFrame:
    """Return total and per-status record counts for each file, computed from the pings and quarantine tables."""
    stored = store.read(PINGS).selectExpr(
        "file_name", "'stored' AS verdict", "1L AS copies"
    )
    counts = (
        F.sum(F.when(F.col("verdict") == status, F.col("copies")).otherwise(0)).alias(
            status
        )
        for status in RECORD_STATUSES
    )
    all_records = stored.unionByName(store.read(QUARANTINE).select(*stored.columns))
    return all_records.groupBy("file_name").agg(
        F.sum("copies").alias("records"), *counts
    )


def summarise_days(store: TableStore) -> DataFrame:
    """Return the ping count, distinct vehicle count, total delay, and first and last timestamp per service date."""
    return (
        store.read(PINGS)
        .groupBy("service_date")
        .agg(
            F.count("*").alias("pings"),
            F.count_distinct("vehicle_id").alias("vehicles"),
            F.sum("delay").alias("delay_sum"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
