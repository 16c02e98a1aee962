"""Jobs that return ping-level data: cleaned, typed, filtered, sorted or collected into lists."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.inputs import (
    LineIds,
    Paths,
    Source,
    load_clean,
    load_cleaned,
    load_fingerprinted,
    load_pings,
    load_sample,
)
from kerbline.operators import histories
from kerbline.operators.cleaning import (
    clean_text,
    select_text_fields,
    to_clean_whole_rows,
)
from kerbline.plans.feed import DEFAULT_OPERATOR
from kerbline.schema import LINE_DAY_KEYS, LINE_STOP_DAY_KEYS
from kerbline.session import resolve_output_path
from kerbline.sources.csv_files import write_grouped_lists


def clean_pings(spark: SparkSession, source: Paths) -> DataFrame:
    """Drop rows in which any field is the string ``null``, then deduplicate. Fields remain strings."""
    return clean_text(load_pings(spark, source))


def typed_pings(
    spark: SparkSession, source: Source, lines: LineIds = None
) -> DataFrame:
    """Cast clean pings to their column types and add a service date. Unparseable values become null."""
    return load_cleaned(spark, source, lines, to_clean_whole_rows)


def operator_pings(
    spark: SparkSession, source: Paths, operator: str = DEFAULT_OPERATOR
) -> DataFrame:
    """Return the raw pings whose operator exactly matches the given code, including duplicates."""
    return select_text_fields(
        load_pings(spark, source, complete_only=False).filter(
            F.col("operator") == operator
        )
    )


def register_views(spark: SparkSession, source: Paths) -> None:
    """Register the source as the temporary views ``raw_pings`` (raw strings) and ``clean_pings`` (typed)."""
    select_text_fields(
        load_pings(spark, source, complete_only=False)
    ).createOrReplaceTempView("raw_pings")
    load_clean(spark, source).createOrReplaceTempView("clean_pings")


def sql_view(
    spark: SparkSession,
    source: Paths,
    sql: str = f"SELECT * FROM raw_pings WHERE operator = '{DEFAULT_OPERATOR}'",
) -> DataFrame:
    """Run Spark SQL on the views ``raw_pings`` and ``clean_pings``; by default, select one operator's pings."""
    register_views(spark, source)
    return spark.sql(sql)


def sort_by_time(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    lines: LineIds = None,
) -> DataFrame:
    """Export every line's numbered ping history to Parquet, globally sorted by line and position in file name order."""
    path = resolve_output_path(spark, output, "histories")
    pings = load_fingerprinted(spark, source, lines)
    line_histories = histories.build_line_histories(
        pings, load_sample(spark, source, lines).dropna(subset=["line_id"])
    )
    line_histories.write.parquet(path)
    return spark.read.schema(line_histories.schema).parquet(path)


@dataclass(frozen=True)
class ReadingListSpec:
    """Specification of a time-ordered list: its grouping ``keys`` and the ``values`` columns of each reading."""

    keys: tuple[str, ...]
    values: tuple[str, ...]

    def collect(
        self, spark: SparkSession, source: Source, lines: LineIds = None
    ) -> DataFrame:
        """Return one row per group, with its list of readings."""
        return histories.collect_reading_lists(
            load_fingerprinted(spark, source, lines), self.keys, self.values
        )

    def export(
        self,
        spark: SparkSession,
        source: Source,
        output: str,
        in_parts: bool,
        lines: LineIds = None,
    ) -> None:
        """Stream the lists to CSV one reading at a time, so that a list need not fit in a single row or task."""
        sample = load_sample(spark, source, lines).dropna(subset=list(self.keys))
        entries = histories.build_reading_entries(
            load_fingerprinted(spark, source, lines), self.keys, self.values, sample
        )
        write_grouped_lists(entries, self.keys, output, in_parts)


LINE_LIST_SPEC = ReadingListSpec(LINE_DAY_KEYS, ("delay",))
STOP_LIST_SPEC = ReadingListSpec(LINE_STOP_DAY_KEYS, ("at_stop", "delay"))


def collect_by_line(
    spark: SparkSession, source: Source, lines: LineIds = None
) -> DataFrame:
    """Collect delay readings into one time-ordered list per line and day."""
    return LINE_LIST_SPEC.collect(spark, source, lines)


def collect_by_line_stop(
    spark: SparkSession, source: Source, lines: LineIds = None
) -> DataFrame:
    """Collect readings into one time-ordered list per line, stop and day."""
    return STOP_LIST_SPEC.collect(spark, source, lines)


def collect_line_pages(
    spark: SparkSession,
    source: Source,
    page_readings: int = histories.READINGS_PER_PAGE,
) -> DataFrame:
    """Paginate each line's delay readings into fixed-size lists, for lines whose daily list is too large for one row."""
    pings = load_fingerprinted(spark, source)
    return histories.paginate_readings(
        pings, ["line_id"], ["delay"], page_readings, load_sample(spark, source)
    )
