"""Jobs that profile the pings: distinct values, data quality, and correlations with delay."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.inputs import Paths, Source, load_clean, load_cleaned, load_pings
from kerbline.operators import profiling
from kerbline.operators.cleaning import to_clean_whole_rows
from kerbline.schema import NUMERIC_FIELDS


def active_lines(spark: SparkSession, source: Paths) -> DataFrame:
    """List the distinct, unparsed line ids in the raw pings."""
    return profiling.get_active_lines(load_pings(spark, source))


def records_per_line(spark: SparkSession, source: Paths) -> DataFrame:
    """Count the raw records per active line in each daily file."""
    return profiling.count_records_per_line(load_pings(spark, source))


def category_levels(spark: SparkSession, source: Paths) -> DataFrame:
    """List and count the distinct raw values of the two categorical fields, operator and direction."""
    return profiling.get_category_levels(load_pings(spark, source))


def field_quality_report(spark: SparkSession, source: Paths) -> DataFrame:
    """Count the blank, null-marker, unparseable and valid values of every field in each daily file."""
    return profiling.profile_field_quality(load_pings(spark, source))


def ping_time_labels(spark: SparkSession, source: Paths) -> DataFrame:
    """Convert each distinct epoch time in the feed to a timestamp and to the labels used in reports."""
    return profiling.build_time_labels(load_pings(spark, source))


def describe_pings(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise every field of the clean pings: count, mean, standard deviation and range."""
    return profiling.describe(load_cleaned(spark, source, None, to_clean_whole_rows))


def delay_correlations(spark: SparkSession, source: Source) -> DataFrame:
    """Correlate delay with every numeric field of the clean pings to identify candidate predictors."""
    pings = load_clean(spark, source, fields=NUMERIC_FIELDS)
    return profiling.compute_delay_correlations(pings)
