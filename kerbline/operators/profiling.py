"""Data profiling for pings: file contents, field quality, and correlations with delay."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.parsing import blank_to_null, parse_as, parse_epoch_micros
from kerbline.functions.stats import pearson
from kerbline.functions.times import (
    MICROS_PER_SECOND,
    format_date_label,
    format_ctime,
    utc_date,
)
from kerbline.operators.cleaning import FINGERPRINT, with_fingerprint
from kerbline.operators.grouping import with_group_aggregates
from kerbline.schema import (
    FIELD_TYPES,
    FIELDS,
    NULL_MARKER,
    NUMERIC_FIELDS,
    TEXT_FIELDS,
)
from kerbline.session import checkpoint


def _resolve_field_names(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Replace ``pos``, the index into ``fields`` used as the grouping key, with the ``field`` name."""
    return df.withColumn("pos", F.lit(list(fields))[F.col("pos")]).withColumnRenamed(
        "pos", "field"
    )


def _pad_missing_fields(values: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add one placeholder row per field, so that fields with no values still appear in the result."""
    indexes = values.sparkSession.range(0, len(fields), numPartitions=1).selectExpr(
        "int(id) AS pos"
    )
    return values.unionByName(indexes, allowMissingColumns=True)


def get_active_lines(raw: DataFrame) -> DataFrame:
    """Return the distinct raw line ids, with blanks collapsed into a single null."""
    return raw.select(blank_to_null("line_id").alias("line_id")).distinct()


def count_records_per_line(raw: DataFrame) -> DataFrame:
    """Count ``records`` per file and raw line id, and add each file's number of ``active_lines``."""
    line_id = blank_to_null("line_id").alias("line_id")
    counts = raw.groupBy("file_name", line_id).agg(F.count("*").alias("records"))
    return with_group_aggregates(
        checkpoint(counts), ["file_name"], active_lines=F.count("*")
    )


def get_category_levels(
    raw: DataFrame, fields: Sequence[str] = ("operator", "direction")
) -> DataFrame:
    """Return each distinct value of the given fields as a ``level``, with the field's cardinality as ``levels``."""
    values = raw.unpivot([], list(fields), "field", "level").withColumn(
        "level", blank_to_null("level")
    )
    return with_group_aggregates(values.distinct(), ["field"], levels=F.count("*"))


def profile_field_quality(raw: DataFrame) -> DataFrame:
    """Count blank, null-marker, unparseable and parseable values per file and field, and find the maximum length."""
    checks = (
        F.struct(
            F.expr(f"coalesce({name}, '') AS text"),
            parse_as(name, data_type).isNotNull().alias("parsed"),
        )
        for name, data_type in FIELD_TYPES.items()
    )
    values = raw.select("file_name", F.posexplode(F.array(*checks))).select(
        "file_name", "pos", "col.*"
    )
    is_blank = F.col("text") == ""
    is_null_marker = F.col("text") == NULL_MARKER
    is_parsed = F.col("parsed")
    counts = values.groupBy("file_name", "pos").agg(
        F.count_if(is_blank).alias("blank"),
        F.count_if(is_null_marker).alias("null_text"),
        F.count_if(~is_blank & ~is_null_marker & ~is_parsed).alias("unreadable"),
        F.count_if(~is_null_marker & is_parsed).alias("readable"),
        F.max(F.length("text")).alias("max_length"),
    )
    return _resolve_field_names(counts, FIELDS)


def build_time_labels(raw: DataFrame) -> DataFrame:
    """Return each distinct non-blank ``ts`` string with its timestamp and labels, which are null if parsing fails."""
    ts_strings = (
        raw.select(F.col("ts").alias("ts_text"))
        .filter(F.col("ts_text") != "")
        .distinct()
    )
    return ts_strings.withColumn("ts", parse_epoch_micros("ts_text")).withColumns(
        {
            "full_label": format_ctime("ts"),
            "day_label": F.dayname(utc_date("ts")),
            "date_label": format_date_label(utc_date("ts")),
        }
    )


def compute_daily_overlap(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Count, per day, the raw pings in each of the two sources and the distinct rows in their union."""
    combined = stored.withColumn("is_stored", F.lit(True)).unionByName(
        delivered.withColumn("is_stored", F.lit(False))
    )
    return (
        with_fingerprint(combined)
        .groupBy(utc_date(parse_epoch_micros("ts")).alias("service_date"), *FINGERPRINT)
        .agg(
            F.count_if("is_stored").alias("stored"),
            F.count_if(~F.col("is_stored")).alias("delivered"),
        )
        .groupBy("service_date")
        .agg(
            F.sum("stored").alias("from_pings"),
            F.sum("delivered").alias("from_files"),
            F.count("*").alias("distinct_rows"),
        )
    )


def _field_value_sql(name: str) -> str:
    """Build SQL that represents a field as ``text``, or as the sum of a ``high`` and a ``low`` double.

    Two doubles are needed because one cannot represent every 64-bit id exactly.
    """
    if name in TEXT_FIELDS:
        return f"struct(double(NULL) AS high, double(NULL) AS low, coalesce({name}, '') AS text)"
    low = f"{name} % {1 << 32}" if FIELD_TYPES[name] == "bigint" else name
    return f"struct(double({name} - {low}) AS high, double({low}) AS low, '' AS text)"


def describe(pings: DataFrame) -> DataFrame:
    """Compute count, mean, sample standard deviation, min and max per field except ``ts``, in one pass over typed pings."""
    fields = FIELDS[1:]
    values = pings.select(
        F.posexplode(F.array(*(F.expr(_field_value_sql(name)) for name in fields)))
    )
    numeric_value = F.col("high") + F.col("low")
    is_present = F.isnotnull("low") | (F.col("text") != "")
    statistics = {
        "mean": F.avg("high") + F.avg("low"),
        "stddev": F.stddev_samp(numeric_value),
        "min_value": F.min(numeric_value),
        "max_value": F.max(numeric_value),
    }
    # Take the min and max of text fields over their distinct values, so that the large aggregation stays a hash
    # aggregation on non-null keys. A numeric field is a single group in both steps.
    summaries = (
        _pad_missing_fields(values.select("pos", "col.*"), fields)
        .groupBy("pos", "text")
        .agg(
            F.count_if(is_present).alias("n"),
            *(value.alias(name) for name, value in statistics.items()),
        )
        .withColumn("text", blank_to_null("text"))
        .groupBy("pos")
        .agg(
            F.sum("n").alias("n"),
            *(F.max(name).alias(name) for name in statistics),
            F.min("text").alias("min_text"),
            F.max("text").alias("max_text"),
        )
    )
    return _resolve_field_names(summaries, fields)


def compute_delay_correlations(pings: DataFrame) -> DataFrame:
    """Compute Pearson's r between delay and each numeric field, over the typed pings where both are non-null.

    Timestamps are converted to epoch seconds.
    """
    numeric_values = (
        pings.dropna(subset=["delay"])
        .withColumn("ts", F.unix_micros("ts") / MICROS_PER_SECOND)
        .select("delay", F.posexplode(F.array(*NUMERIC_FIELDS).cast("array<double>")))
    )
    correlations = (
        _pad_missing_fields(numeric_values.dropna(), NUMERIC_FIELDS)
        .groupBy("pos")
        .agg(
            F.count("col").alias("pairs"), pearson("col", "delay").alias("correlation")
        )
    )
    return _resolve_field_names(correlations, NUMERIC_FIELDS)
