"""Headerless CSV I/O for results. Reads use an explicit schema, timestamps are UTC, and writes never overwrite."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from kerbline.functions.times import TIMESTAMP_OPTIONS
from kerbline.sources.single_files import write_single_files

SINGLE_FILE_NAME = "result.csv"

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    **TIMESTAMP_OPTIONS,
}


def read_csv(spark: SparkSession, path: str | Sequence[str], schema: str) -> DataFrame:
    """Read CSV with one row per line (LF or CRLF). Unparseable values become null; large files are split."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS)
        .csv(path if isinstance(path, str) else list(path))
    )


def require_expected_format(
    rows: DataFrame, is_valid: Column, source: str | Sequence[str], expected: str
) -> None:
    """Raise if non-empty input has no valid row, e.g. when given another job's files. Stops at the first valid row."""
    if rows.filter(is_valid).isEmpty() and not rows.isEmpty():
        raise ValueError(f"{source} does not hold {expected}")


def read_result_csv(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read CSV written by this module. Quoted values may span lines, so each part file is read by a single task."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, lineSep="\n")
        .csv(path)
    )


def _to_csv_value(field: StructField) -> Column:
    """Serialise an array column as JSON, since CSV has no array type. Other columns are unchanged."""
    return (
        F.to_json(field.name, TIMESTAMP_OPTIONS)
        if isinstance(field.dataType, ArrayType)
        else F.col(field.name)
    )


def _save_csv(writer: DataFrameWriter, path: str) -> None:
    writer.mode("errorifexists").options(**_CSV_OPTIONS).csv(path)


def _save_preformatted_lines(writer: DataFrameWriter, path: str) -> None:
    """Write a single column of preformatted CSV lines, which must not contain tabs."""
    writer.options(sep="\t", quote="").csv(path)


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a directory of CSV part files in parallel. Sort order is preserved if the parts are read in name order."""
    _save_csv(rows.select(*map(_to_csv_value, rows.schema)).write, path)


def write_single_csv(rows: DataFrame, path: str) -> None:
    """Write a directory containing a single CSV file of any size. The directory is published only once complete."""
    write_single_files(
        rows.select(*map(_to_csv_value, rows.schema)), path, _save_csv, SINGLE_FILE_NAME
    )


def write_grouped_lists(
    entries: DataFrame, keys: Sequence[str], path: str, in_parts: bool = False
) -> None:
    """Write one CSV record per group, containing its ``keys``, its size, and its entries as a JSON array.

    ``entries`` must be sorted by the keys and ``position``, and have a ``group_size`` column. Arrays are never
    materialised in memory: each entry is formatted independently as one line of the quoted field, so multiple tasks
    may write one record. With ``in_parts``, a record may therefore span part files.
    """
    value_cols = [
        name
        for name in entries.columns
        if name not in (*keys, "position", "group_size")
    ]
    record_prefix = F.concat(
        F.to_csv(F.struct(*keys, "group_size"), _CSV_OPTIONS), F.lit(',"[')
    )
    line = F.concat(
        F.when(F.col("position") == 1, record_prefix).otherwise(""),
        F.replace(
            F.to_json(F.struct(*value_cols), TIMESTAMP_OPTIONS), F.lit('"'), F.lit('""')
        ),
        F.when(F.col("position") == F.col("group_size"), ']"').otherwise(","),
    )
    if in_parts:
        _save_preformatted_lines(entries.select(line.alias("line")).write, path)
    else:
        write_single_files(
            entries.select(line.alias("line")),
            path,
            _save_preformatted_lines,
            SINGLE_FILE_NAME,
        )


def save_and_reload(rows: DataFrame, path: str, schema: str | None = None) -> DataFrame:
    """Write ``rows`` as CSV and read them back with ``schema``, which defaults to the schema of ``rows``."""
    write_csv(rows, path)
    return read_result_csv(rows.sparkSession, path, schema or rows.schema)
