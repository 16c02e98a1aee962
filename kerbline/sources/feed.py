"""Read and write the feed's daily files: line-delimited text with no header, quoting or escaping.

A *record* is one line, represented as ``(file_name, row_no, raw_text)``; ``row_no`` is only a sort key within a file.
A daily file is either a plain file or a partition directory ``file_name=<name>`` of part files, taken in name order.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from kerbline.schema import RAW_PINGS_SCHEMA
from kerbline.session import checkpoint
from kerbline.sources.filesystem import FileEntry, FileSystem, escape_glob

_PARTITION_PREFIX = "file_name="
_BYTE_ORDER_MARK = "\ufeff"
# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_IDS_PER_TASK = 1 << 33
_MAX_BROADCAST_SPLITS = 1_000_000


@dataclass(frozen=True, order=True)
class DailyFile:
    """The name and path of one daily feed file."""

    name: str
    path: str


def _to_daily_file(entry: FileEntry) -> DailyFile:
    if not entry.is_folder:
        return DailyFile(entry.name, entry.path)
    if not entry.name.startswith(_PARTITION_PREFIX):
        raise ValueError(
            f"{entry.path} is neither a daily file nor a folder named {_PARTITION_PREFIX}<name>"
        )
    return DailyFile(unquote(entry.name.removeprefix(_PARTITION_PREFIX)), entry.path)


def list_daily_files(
    spark: SparkSession, paths: str | Sequence[str]
) -> list[DailyFile]:
    """List daily files in name order without opening them. Each path is a daily file or a directory of them."""
    fs, entries = FileSystem(spark), []
    for path in [paths] if isinstance(paths, str) else paths:
        path_entry = FileEntry(path.rstrip("/"), is_folder=True)
        entries += (
            [path_entry]
            if path_entry.name.startswith(_PARTITION_PREFIX)
            else fs.entries(path)
        )
    return sorted(set(map(_to_daily_file, entries)))


def _unescape(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def daily_file_name() -> Column:
    """Return the name of each row's daily file. Spark URL-encodes paths, on top of any escaping in the name itself.

    This is evaluated per row, so cheap checks select only the decoding that each path needs.
    """
    path = F.col("_metadata.file_path")
    base_name = F.col("_metadata.file_name")
    partition_value = F.regexp_extract(path, f"/{_PARTITION_PREFIX}([^/]*+)/", 1)
    decoded_value = F.when(
        path.contains("%"), _unescape(_unescape(partition_value))
    ).otherwise(partition_value)
    return (
        F.when(path.contains(f"/{_PARTITION_PREFIX}"), decoded_value)
        .when(base_name.contains("%"), _unescape(base_name))
        .otherwise(base_name)
        .alias("file_name")
    )


def _scan(reader: DataFrameReader, files: Sequence[DailyFile]) -> DataFrame:
    return reader.option("recursiveFileLookup", True).load(
        [escape_glob(file.path) for file in files]
    )


def read_records(spark: SparkSession, files: Sequence[DailyFile]) -> DataFrame:
    """Read every line of the files as a record. Large files are split across tasks."""
    row_no = F.struct(
        F.col("_metadata.file_name").alias("part"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    lines = _scan(spark.read.format("text").schema("raw_text string"), files)
    return lines.select(daily_file_name(), row_no.alias("row_no"), "raw_text")


def read_numbered_records(spark: SparkSession, files: Sequence[DailyFile]) -> DataFrame:
    """Read records with ``row_no`` 1, 2, ... per file. Scans the input twice, but shuffles only per-split counts."""
    records = read_records(spark, files).select("file_name", "row_no.*", "raw_text")
    split_keys = ("part", "block")
    cumulative_count = F.sum("records").over(
        Window.partitionBy("file_name").orderBy(*split_keys)
    )
    offsets = checkpoint(
        records.groupBy("file_name", *split_keys)
        .agg(F.count("*").alias("records"), F.max("row").alias("last_row"))
        .select(
            "file_name",
            *split_keys,
            (cumulative_count - F.col("last_row")).alias("shift"),
        )
    )
    offsets = (
        F.broadcast(offsets) if offsets.count() <= _MAX_BROADCAST_SPLITS else offsets
    )
    return records.join(offsets, ["file_name", *split_keys]).selectExpr(
        "file_name", "row + shift AS row_no", "raw_text"
    )


def read_csv_records(spark: SparkSession, files: Sequence[DailyFile]) -> DataFrame:
    """Read the files as headerless CSV: 15 positional string columns, followed by ``file_name``.

    Unlike :func:`read_records`, this skips blank lines, pads short records with nulls and truncates long ones.
    """
    return _scan(
        spark.read.format("csv").schema(RAW_PINGS_SCHEMA).option("quote", ""), files
    ).select("*", daily_file_name())


def write_daily_files(records: DataFrame, output_dir: str) -> None:
    """Append archived records to ``output_dir`` as partitioned daily files that :func:`read_records` reads losslessly.

    Readers strip a leading byte order mark (BOM) from each part file, so an extra BOM is prepended when the first
    record of a part already starts with one.
    """
    has_bom = F.col("raw_text").startswith(_BYTE_ORDER_MARK)
    record_key = F.struct("file_name", "row_no")
    # One element per daily file, so this is no larger than a directory listing.
    first_keys = (
        records.groupBy("file_name")
        .agg(F.min("row_no").alias("row_no"))
        .agg(F.collect_list(record_key))
        .scalar()
    )
    sorted_df = records.orderBy("file_name", "row_no").withColumn(
        "index", F.monotonically_increasing_id()
    )
    is_first_in_part = (F.col("index") % _IDS_PER_TASK == 0) | F.array_contains(
        first_keys, record_key
    )
    bom_prefix = F.when(has_bom & is_first_in_part, _BYTE_ORDER_MARK).otherwise("")
    lines = sorted_df.select(
        "file_name", F.concat(bom_prefix, "raw_text").alias("raw_text")
    )
    lines.write.mode("append").option("maxRecordsPerFile", 0).partitionBy(
        "file_name"
    ).text(output_dir)
