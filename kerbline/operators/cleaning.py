"""Convert raw pings to typed pings, with three levels of cleaning.

* :func:`to_typed` only parses the fields to their types.
* :func:`to_valid` first drops rows containing the null marker. It needs no shuffle and feeds analyses that are
  unaffected by duplicate pings.
* :func:`to_clean_pings` also deduplicates rows, for analyses that count or average pings.

Jobs that sort pings already co-locate duplicates. They take valid pings with a fingerprint (see
:func:`with_fingerprint`) instead of clean pings, which avoids the shuffle in :func:`to_clean_pings`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.parsing import (
    blank_to_null,
    blank_to_zero,
    with_pushdown_barrier,
    parse_as,
    parse_epoch_micros,
    parse_integer,
)
from kerbline.functions.times import UTC, to_local_timestamp, utc_date
from kerbline.operators.records import is_complete, split_records
from kerbline.operators.repeats import distinct_rows
from kerbline.schema import FIELD_TYPES, FIELDS, NULL_MARKER

FINGERPRINT = ("fingerprint_high", "fingerprint_low")


def has_null_marker() -> Column:
    """Return whether any of the 15 text fields, including unused ones, is exactly the string ``null``."""
    return F.expr(" OR ".join(f"{name} <=> '{NULL_MARKER}'" for name in FIELDS))


def drop_null_markers(raw: DataFrame) -> DataFrame:
    """Drop raw pings that contain the null marker. Blanks and ``NULL`` do not count as markers."""
    return raw.filter(~has_null_marker())


def select_text_fields(raw: DataFrame) -> DataFrame:
    """Select the 15 unparsed text fields, converting empty strings to null."""
    return raw.select(*(blank_to_null(name).alias(name) for name in FIELDS))


def clean_text(raw: DataFrame) -> DataFrame:
    """Drop rows with a null marker and deduplicate the rest, leaving the fields as text."""
    return distinct_rows(
        select_text_fields(drop_null_markers(raw)),
        ["ts", "vehicle_id"],
        unfiltered=select_text_fields(raw),
    )


def assign_files_by_event_date(records: DataFrame) -> DataFrame:
    """Assign each distinct, valid, timestamped record a ``file_name`` based on its UTC event date.

    Records keep their raw text and are sorted by timestamp.
    """
    valid = drop_null_markers(split_records(records).filter(is_complete()))
    timestamped = (
        valid.select(
            with_pushdown_barrier(parse_epoch_micros("ts")).alias("ts"), "raw_text"
        )
        .dropna()
        .distinct()
    )
    date_str = F.replace(utc_date("ts").cast("string"), F.lit("-"))
    with_file_name = timestamped.withColumn(
        "file_name", F.concat(F.lit("pings."), date_str, F.lit(".csv"))
    )
    return with_file_name.orderBy("file_name", "ts", "raw_text").select(
        "file_name", "raw_text"
    )


def with_fingerprint(raw: DataFrame) -> DataFrame:
    """Add a 128-bit hash of the 15 text fields as the two ``FINGERPRINT`` columns. Null and empty hash the same.

    Deduplicating on this hash shuffles only 16 bytes plus the required columns instead of the full text.
    The probability of any collision among a trillion distinct pings is about 1e-15.
    """
    fields_sql = ", ".join(f"coalesce({name}, '')" for name in FIELDS)
    return raw.withColumns(
        {
            name: F.expr(f"xxhash64({salt}, {fields_sql})")
            for salt, name in enumerate(FINGERPRINT)
        }
    )


def get_fingerprint_columns(df: DataFrame) -> list[str]:
    """Return the names of the fingerprint columns present in ``df``, if any."""
    return [name for name in FINGERPRINT if name in df.columns]


def deduplicate_by_fingerprint(df: DataFrame) -> DataFrame:
    """Deduplicate rows and drop the fingerprint columns. Return ``df`` unchanged if it has no fingerprint."""
    return df.distinct().drop(*FINGERPRINT) if get_fingerprint_columns(df) else df


def drop_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``. A plain filter would be pushed down and parse the fields twice."""
    all_not_null = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))
    return (
        df.withColumn("_is_whole", with_pushdown_barrier(all_not_null))
        .filter("_is_whole")
        .drop("_is_whole")
    )


def to_typed(raw: DataFrame) -> DataFrame:
    """Parse each field to its type, with null for blank or malformed values, and add the UTC ``service_date``."""
    typed = raw.withColumns(
        {name: parse_as(name, data_type) for name, data_type in FIELD_TYPES.items()}
    )
    return typed.withColumn("service_date", utc_date("ts"))


def to_valid(raw: DataFrame) -> DataFrame:
    """Return typed pings without a null marker. Duplicates are kept."""
    return to_typed(drop_null_markers(raw))


def to_clean_pings(raw: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Return typed pings without a null marker, deduplicated on their raw text. Only ``fields`` are shuffled.

    The fingerprint already determines those fields, but grouping by them too keeps this a hash aggregation and allows
    predicate pushdown.
    """
    deduplicated = deduplicate_by_fingerprint(
        to_valid(with_fingerprint(raw)).select(*FINGERPRINT, *fields)
    )
    return (
        deduplicated.withColumn("service_date", utc_date("ts"))
        if "ts" in fields
        else deduplicated
    )


def to_clean_whole_rows(raw: DataFrame) -> DataFrame:
    """Like :func:`to_clean_pings`, but deduplicate on the full text, which is faster when a job uses every column."""
    return to_typed(clean_text(raw))


def to_typed_with_line_zero(raw: DataFrame) -> DataFrame:
    """Return typed pings with a blank ``line_id`` (e.g. an out-of-service bus) mapped to line 0."""
    return to_typed(raw.withColumn("line_id", blank_to_zero("line_id")))


def on_lines(raw: DataFrame, lines: Sequence[int] | None) -> DataFrame:
    """Filter raw pings to the given ``lines``, or return all pings if ``lines`` is ``None``."""
    return (
        raw if lines is None else raw.filter(parse_integer("line_id").isin(list(lines)))
    )


def localize_service_date(pings: DataFrame, time_zone: str) -> DataFrame:
    """Typed pings whose ``service_date`` is their date in a named zone, such as ``America/St_Johns``."""
    return (
        pings
        if time_zone == UTC
        else pings.withColumn(
            "service_date", to_local_timestamp("ts", time_zone).cast("date")
        )
    )
