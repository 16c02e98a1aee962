"""Streaming sources over a landing directory. A file must be fully written before it appears under a visible name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from kerbline.operators.records import select_complete_pings
from kerbline.schema import RAW_PINGS_SCHEMA
from kerbline.sources.feed import daily_file_name


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # With the default maxFileAge, Spark would skip files whose timestamp is over a week older than the newest file's.
    reader = spark.readStream.option("recursiveFileLookup", True).option(
        "maxFileAge", "36500d"
    )
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )


def stream_records(
    spark: SparkSession, source_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of daily text files as ``(file_name, raw_text)``."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema("raw_text string")
        .text(source_dir)
        .select(daily_file_name(), "raw_text")
    )


def stream_pings(
    spark: SparkSession,
    source_dir: str,
    file_format: str = "text",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream raw pings (15 string columns plus ``file_name``) from daily ``text`` files or ``parquet`` files."""
    if file_format == "text":
        return select_complete_pings(stream_records(spark, source_dir, files_per_batch))
    if file_format == "parquet":
        return (
            _create_stream_reader(spark, files_per_batch)
            .schema(RAW_PINGS_SCHEMA)
            .parquet(source_dir)
            .select("*", daily_file_name())
        )
    raise ValueError("file_format must be 'text' or 'parquet'")
