"""Input loaders for jobs. A *source* is one of:

* a directory of Parquet tables: ``pings.parquet``, ``ping_files.parquet``, ``delay_series.parquet`` and
  ``line_features.parquet``, or the subset that the job needs;
* one or more paths to headerless text files, or to directories of them;
* for jobs on clean pings, a store written by an ingest job. It gives the same result as the original feed, but skips
  parsing and deduplication, and only the required columns, days and lines are read;
* for jobs on typed pings, a DataFrame, which is used as is; or any such source wrapped in :class:`DateRangeSource`.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.times import parse_ctime
from kerbline.incremental.pings import PINGS, read_stored_pings, read_untimed_pings
from kerbline.operators.cleaning import (
    FINGERPRINT,
    on_lines,
    to_clean_pings,
    to_typed,
    to_valid,
    with_fingerprint,
)
from kerbline.operators.cuts import SAMPLE_KEY, draw_sample, estimate_scan_tasks
from kerbline.operators.records import select_complete_pings, is_complete, split_records
from kerbline.schema import (
    DELAY_SERIES_SCHEMA,
    FIELDS,
    LINE_FEATURES_SCHEMA,
    RAW_PINGS_SCHEMA,
    column_names,
)
from kerbline.session import with_min_scan_partitions
from kerbline.sources.csv_files import read_csv, require_expected_format
from kerbline.sources.feed import list_daily_files, read_records
from kerbline.sources.filesystem import FileSystem
from kerbline.sources.store import COMMITS_DIR, TableStore

Paths = str | Sequence[str]
LineIds = Sequence[int] | None
PrepareFn = Callable[[DataFrame], DataFrame]

# Upper bound on the average size of a ping in bytes, even as plain text.
_PING_BYTES = 128


@dataclass(frozen=True)
class DateRangeSource:
    """A source filtered to service dates from ``first`` to ``last``, inclusive. Jobs still apply their own cleaning."""

    source: Paths | DataFrame
    first: date
    last: date

    def choose(self, pings: DataFrame) -> DataFrame:
        return pings.filter(F.col("service_date").between(self.first, self.last))


Source = Paths | DataFrame | DateRangeSource


def _has_entry(spark: SparkSession, source: Source, name: str) -> bool:
    """Return whether the source is a single directory containing the named entry."""
    fs = FileSystem(spark)
    return (
        isinstance(source, str)
        and fs.is_folder(source)
        and fs.exists(f"{source}/{name}")
    )


def is_store(spark: SparkSession, source: Source) -> bool:
    """Return whether the source is a store of clean pings."""
    return _has_entry(spark, source, COMMITS_DIR) and _has_entry(
        spark, source, PINGS.name
    )


def is_text_source(spark: SparkSession, source: Source) -> bool:
    """Return whether a ping source consists of text files."""
    non_text_entries = ("pings.parquet", "ping_files.parquet", COMMITS_DIR)
    return isinstance(source, str | Sequence) and not any(
        _has_entry(spark, source, name) for name in non_text_entries
    )


def _read_table_if_exists(
    spark: SparkSession, source: Paths, name: str, schema: str
) -> DataFrame | None:
    """Read the named Parquet table, or return ``None`` if the source is not a directory containing it."""
    if not _has_entry(spark, source, f"{name}.parquet"):
        return None
    return spark.read.schema(schema).parquet(f"{source}/{name}.parquet")


def filter_by_lines(df: DataFrame, lines: LineIds) -> DataFrame:
    """Filter typed rows to the given line IDs. Return all rows if ``lines`` is ``None``."""
    return df if lines is None else df.filter(F.col("line_id").isin(list(lines)))


def load_records(spark: SparkSession, source: Paths) -> DataFrame:
    """Load unparsed ``(file_name, row_no, raw_text)`` records from the ``ping_files`` table or daily text files."""
    if is_store(spark, source):
        raise ValueError(
            f"{source} is a store of clean pings, but this job needs the feed as it was delivered"
        )
    table = _read_table_if_exists(
        spark, source, "ping_files", "file_name string, row_no bigint, raw_text string"
    )
    return (
        read_records(spark, list_daily_files(spark, source)) if table is None else table
    )


def load_pings(
    spark: SparkSession, source: Paths, complete_only: bool = True
) -> DataFrame:
    """Load raw pings (15 string fields and ``file_name``) from the ``pings`` table or complete records in daily files.

    If ``complete_only`` is false, records with too few or too many fields are also included and parsed by position.
    """
    table = _read_table_if_exists(
        spark, source, "pings", f"{RAW_PINGS_SCHEMA}, file_name string"
    )
    if table is not None:
        return table
    records = load_records(spark, source)
    return (
        select_complete_pings(records)
        if complete_only
        else split_records(records).select(*FIELDS, "file_name")
    )


def list_ping_file_names(spark: SparkSession, source: Paths) -> set[str]:
    """Return the names of the daily files the raw pings came from. Text files are listed without being read."""
    if is_text_source(spark, source):
        return {file.name for file in list_daily_files(spark, source)}
    return {
        row.file_name
        for row in load_pings(spark, source).select("file_name").distinct().collect()
    }


def load_typed(
    spark: SparkSession,
    source: Source,
    lines: LineIds = None,
    prepare: PrepareFn = to_typed,
) -> DataFrame:
    """Load typed pings, optionally filtered to ``lines``. Raw pings go through ``prepare``, by default just casting.

    Stores are rejected because they no longer contain the raw pings.
    """
    if isinstance(source, DateRangeSource):
        return source.choose(load_typed(spark, source.source, lines, prepare))
    if is_text_source(spark, source):
        records = split_records(
            load_records(spark, source).filter("trim(raw_text) != ''")
        )
        require_expected_format(
            records, is_complete(), source, f"pings of {len(FIELDS)} fields"
        )
    return filter_by_lines(
        source if isinstance(source, DataFrame) else prepare(load_pings(spark, source)),
        lines,
    )


def load_cleaned(
    spark: SparkSession, source: Source, lines: LineIds, clean_fn: PrepareFn
) -> DataFrame:
    """Like :func:`load_typed` with ``clean_fn``, but also accepts a store, including its pings without a timestamp."""
    if isinstance(source, DateRangeSource):
        return source.choose(load_cleaned(spark, source.source, lines, clean_fn))
    if is_store(spark, source):
        store = TableStore(spark, source)
        source = read_stored_pings(store).unionByName(read_untimed_pings(store))
    return load_typed(spark, source, lines, clean_fn)


def load_valid(spark: SparkSession, source: Source, lines: LineIds = None) -> DataFrame:
    """Load typed pings that have no null marker. The result may contain duplicates."""
    return load_cleaned(spark, source, lines, to_valid)


def load_clean(
    spark: SparkSession,
    source: Source,
    lines: LineIds = None,
    fields: Sequence[str] = FIELDS,
) -> DataFrame:
    """Load deduplicated, typed pings that have no null marker.

    Unselected ``lines`` and ``fields`` are pruned before deduplication, so request only the ones you need.
    """
    return load_cleaned(
        spark,
        source,
        lines,
        lambda raw_df: to_clean_pings(on_lines(raw_df, lines), fields),
    )


def load_fingerprinted(
    spark: SparkSession, source: Source, lines: LineIds = None
) -> DataFrame:
    """Load valid pings with a fingerprint column, which ordered operators use to deduplicate.

    Pings read from a store have neither duplicates nor fingerprints.
    """
    return load_cleaned(
        spark, source, lines, lambda raw_df: to_valid(with_fingerprint(raw_df))
    )


def load_sample(
    spark: SparkSession,
    source: Source,
    lines: LineIds = None,
    records: int | None = None,
) -> DataFrame:
    """Load a small sample of typed pings, which ordered operators use to choose split points for large groups.

    A feed is never counted: if ``records`` is not given, the count is estimated from its size in bytes. Only sampled
    records are parsed.
    """
    paths = source.source if isinstance(source, DateRangeSource) else source
    if isinstance(paths, DataFrame) or is_store(spark, paths):
        return draw_sample(load_valid(spark, source, lines)).dropna(subset=["ts"])
    fs = FileSystem(spark)
    text_paths = [paths] if isinstance(paths, str) else paths
    if _has_entry(spark, paths, "pings.parquet"):
        raw_df = draw_sample(
            load_pings(spark, paths),
            records or fs.size(f"{paths}/pings.parquet") // _PING_BYTES,
        )
    else:
        size = sum(
            map(
                fs.size,
                (
                    text_paths
                    if is_text_source(spark, paths)
                    else [f"{paths}/ping_files.parquet"]
                ),
            )
        )
        raw_df = select_complete_pings(
            draw_sample(load_records(spark, paths), records or size // _PING_BYTES),
            SAMPLE_KEY,
        )
    sample_df = filter_by_lines(to_typed(raw_df), lines).dropna(subset=["ts"])
    return (
        source.choose(sample_df) if isinstance(source, DateRangeSource) else sample_df
    )


def load_for_sorting(spark: SparkSession, source: Paths) -> tuple[DataFrame, DataFrame]:
    """Load the raw pings and a sample of them, for a job that range-partitions full ping rows.

    A task that writes to more than 200 shuffle partitions buffers all its rows in memory or spills them. A text split
    has about a million rows, but a split of a compressed table can have any number. Tables are therefore counted, which
    reads no columns, and the scan tasks and sample are sized by row count instead of bytes.
    """
    if is_text_source(spark, source):
        return load_pings(spark, source), load_sample(spark, source)
    n_records = (
        load_pings if _has_entry(spark, source, "pings.parquet") else load_records
    )(spark, source).count()
    return load_pings(
        with_min_scan_partitions(spark, estimate_scan_tasks(n_records)), source
    ), load_sample(spark, source, records=n_records)


def split_sorted_days(
    spark: SparkSession, source: Source, lines: LineIds
) -> tuple[DataFrame | None, Source | None]:
    """Return the clean pings of a store's days that are sorted by line, stop and time, and a source for the other days.

    Either may be ``None``. A day stays sorted until a later batch appends to it, and is sorted again by compaction.
    """
    paths, filter_dates = (
        (source.source, source.choose)
        if isinstance(source, DateRangeSource)
        else (source, lambda df: df)
    )
    if not is_store(spark, paths):
        return None, source
    store = TableStore(spark, paths)
    unsorted_df, sorted_df = (
        (
            filter_dates(
                filter_by_lines(store.read(PINGS, days).drop(*FINGERPRINT), lines)
            )
            if days
            else None
        )
        for days in store.scattered_partitions(PINGS)
    )
    return (None, source) if sorted_df is None else (sorted_df, unsorted_df)


def _load_archive(
    spark: SparkSession, source: Paths, name: str, schema: str
) -> DataFrame:
    df = _read_table_if_exists(spark, source, name, schema)
    if df is None:
        df = read_csv(spark, source, schema)
        expected_format = f"rows of {', '.join(column_names(schema))}"
        require_expected_format(
            df, parse_ctime(F.col("first_seen")).isNotNull(), source, expected_format
        )
    return df


def load_delay_series(
    spark: SparkSession, source: Paths, lines: LineIds = None
) -> DataFrame:
    """Load archived daily delays from the ``delay_series`` table or three-column CSV files."""
    return filter_by_lines(
        _load_archive(spark, source, "delay_series", DELAY_SERIES_SCHEMA), lines
    )


def load_line_features(
    spark: SparkSession, source: Paths, lines: LineIds = None
) -> DataFrame:
    """Load archived daily features from the ``line_features`` table or five-column CSV files."""
    return filter_by_lines(
        _load_archive(spark, source, "line_features", LINE_FEATURES_SCHEMA), lines
    )
