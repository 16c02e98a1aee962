"""Reader for saved reports of daily mean delays, stored as headerless CSV in one of two formats:

* ``line_id, avg_delay, date_label, day_label``, e.g. ``747,-93.9,Jan  1,Wed``, which has no year;
* the same with ``service_date`` as the second column, as written by ``daily_line_avg_delay``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.parsing import parse_double, parse_integer
from kerbline.functions.times import day_label_columns
from kerbline.sources.csv_files import require_expected_format

_RECORD_PATTERN = r"\A([^,]*),(?:(\d{4}-\d\d-\d\d),)?([^,]*),([A-Z][a-z]{2} [ \d]\d),([A-Z][a-z]{2})\z"
_RECORD_FIELDS = ("line_id", "written_date", "avg_delay", "date_label", "day_label")
# A 41-year lookback covers every date and weekday combination, including those of 29 February.
_CALENDAR_DAYS = 41 * 366


def _read_nonblank_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    return spark.read.text(paths if isinstance(paths, str) else list(paths)).filter(
        "trim(value) != ''"
    )


def _is_record() -> Column:
    return F.col("value").rlike(_RECORD_PATTERN)


def is_delay_report(spark: SparkSession, paths: str | Sequence[str]) -> bool:
    """Return whether the first non-blank line of the files matches the delay report format."""
    return (
        not _read_nonblank_lines(spark, paths).limit(1).filter(_is_record()).isEmpty()
    )


def _build_date_lookup(spark: SparkSession, as_of: date | None) -> DataFrame:
    """Map each of the 366 * 7 label pairs to its latest date on or before ``as_of``, which defaults to today."""
    end_date = F.current_date() if as_of is None else F.lit(as_of)
    days = spark.range(_CALENDAR_DAYS, numPartitions=1).select(
        F.date_sub(end_date, F.col("id").cast("int")).alias("day")
    )
    return (
        days.withColumns(day_label_columns("day"))
        .groupBy("date_label", "day_label")
        .agg(F.max("day").alias("latest"))
    )


def read_delay_report(
    spark: SparkSession, paths: str | Sequence[str], as_of: date | None = None
) -> DataFrame:
    """Read ``(line_id, service_date, avg_delay)``, dropping incomplete records. Raises on input in another format.

    A record without a year is assigned the latest date on or before ``as_of`` that matches both of its labels.
    """
    lines = _read_nonblank_lines(spark, paths)
    require_expected_format(lines, _is_record(), paths, "a report of daily delays")
    columns = (
        F.regexp_extract("value", _RECORD_PATTERN, group).alias(name)
        for group, name in enumerate(_RECORD_FIELDS, 1)
    )
    return (
        lines.select(*columns)
        .join(
            F.broadcast(_build_date_lookup(spark, as_of)), ["date_label", "day_label"]
        )
        .select(
            parse_integer("line_id").alias("line_id"),
            F.coalesce(F.col("written_date").try_cast("date"), "latest").alias(
                "service_date"
            ),
            parse_double("avg_delay").alias("avg_delay"),
        )
        .dropna()
    )
