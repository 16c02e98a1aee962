"""Data quality checks on the raw daily files. The input is unparsed records, and no cleaning is applied."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.parsing import parse_epoch_micros
from kerbline.operators.records import select_complete_pings, is_complete, split_records


def operator_census(records: DataFrame) -> DataFrame:
    """Return one row counting the files, the complete records, and the distinct operator codes in those records."""
    operator = F.when(is_complete(), F.col("operator")).alias("operator")
    per_file = (
        split_records(records)
        .select("file_name", operator)
        .groupBy("file_name", "operator")
    )
    return per_file.agg(F.count("operator").alias("complete")).agg(
        F.count_distinct("file_name").alias("files"),
        F.coalesce(F.sum("complete"), F.lit(0)).alias("records"),
        F.count_distinct("operator").alias("operators"),
    )


def count_records_per_file(records: DataFrame, csv_records: DataFrame) -> DataFrame:
    """Count the text lines, the records found by the CSV reader, and the complete records in each file."""
    text_counts = (
        split_records(records)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("text_lines"),
            F.count_if(is_complete()).alias("complete_records"),
        )
    )
    csv_counts = csv_records.groupBy("file_name").agg(F.count("*").alias("csv_records"))
    return (
        text_counts.join(csv_counts, "file_name", "left")
        .fillna(0, subset=["csv_records"])
        .select("file_name", "text_lines", "csv_records", "complete_records")
    )


def count_operator_matches(records: DataFrame, operator_code: str) -> DataFrame:
    """Count each file's total records and those whose operator field contains ``operator_code``."""
    return (
        split_records(records)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.col("operator").contains(operator_code)).alias("matches"),
        )
    )


def compute_file_coverage(records: DataFrame, file_names: Sequence[str]) -> DataFrame:
    """Return each listed file's ``position`` in the list, and the count and time range of its complete records."""
    exploded_names = records.sparkSession.tvf.posexplode(
        F.lit(list(file_names)).cast("array<string>")
    )
    expected_files = exploded_names.selectExpr(
        "col AS file_name", "pos + 1 AS position"
    )
    file_stats = (
        select_complete_pings(records)
        .select("file_name", parse_epoch_micros("ts").alias("ts"))
        .groupBy("file_name")
        .agg(
            F.count("*").alias("records"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    return expected_files.join(file_stats, "file_name", "left").fillna(
        0, subset=["records"]
    )
