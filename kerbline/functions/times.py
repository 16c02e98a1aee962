"""Date expressions and English labels in UTC or a given zone, independent of session time zone and system locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = "UTC"
MICROS_PER_SECOND = 1_000_000
# CSV and JSON options that preserve microsecond precision in timestamps.
TIMESTAMP_OPTIONS = {
    "timeZone": UTC,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400

# Weekday and month abbreviations used in ctime strings, e.g. "Wed Jan  1 05:00:27 2025".
_WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
_CTIME_PATTERN = (
    rf"\A(?:{'|'.join(_WEEKDAYS)}) +({'|'.join(_MONTHS)}) +(0?[1-9]|[12][0-9]|3[01])"
    r" +((?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]) +((?!0000)[0-9]{4})\z"
)


def time_bucket(ts: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing a timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(ts) / bucket_seconds)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(ts, _SECONDS_PER_DAY).cast("int"))


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp at the start of a UTC date."""
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * _SECONDS_PER_DAY)


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(time_bucket(ts, _SECONDS_PER_HOUR), F.lit(24)).cast("int")


def to_local_timestamp(ts: Column | str, time_zone: str) -> Column:
    """Convert a timestamp to local time in ``time_zone``, as a ``TIMESTAMP_NTZ`` truncated to seconds."""
    utc_ntz = F.expr("TIMESTAMP_NTZ '1970-01-01'") + F.unix_seconds(ts) * F.expr(
        "INTERVAL 1 SECOND"
    )
    return F.convert_timezone(F.lit(UTC), F.lit(time_zone), utc_ntz)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def format_date_label(date: Column | str) -> Column:
    """Format a date as ``Jan  1`` or ``Jan 12``."""
    return F.concat(
        F.monthname(date), F.lpad(F.dayofmonth(date).cast("string"), 3, " ")
    )


def day_label_columns(date: Column | str = "service_date") -> dict[str, Column]:
    """Return the ``date_label`` and ``day_label`` columns used in the daily reports, for ``withColumns``."""
    return {"date_label": format_date_label(date), "day_label": F.dayname(date)}


def format_ctime(ts: Column | str) -> Column:
    """Format a timestamp, truncated to seconds, as a 24-character ctime string like ``Wed Jan  1 05:00:27 2025``."""
    date = utc_date(ts)
    second_of_day = F.pmod(F.unix_seconds(ts), F.lit(_SECONDS_PER_DAY))
    time_parts = [
        F.floor(second_of_day / unit) % 60 for unit in (_SECONDS_PER_HOUR, 60, 1)
    ]
    time = F.concat_ws(
        ":", *(F.lpad(part.cast("string"), 2, "0") for part in time_parts)
    )
    return F.when(
        date.isNotNull(),
        F.concat_ws(" ", F.dayname(date), format_date_label(date), time, F.year(date)),
    )


def parse_ctime(text: Column) -> Column:
    """Parse a ctime string as a UTC timestamp, or null if invalid. The weekday is not checked against the date."""
    normalized = F.regexp_replace(text, _CTIME_PATTERN, "$1 $2 $3 $4 Z")
    return F.when(
        text.rlike(_CTIME_PATTERN),
        F.try_to_timestamp(normalized, F.lit("MMM d HH:mm:ss yyyy X")),
    )
