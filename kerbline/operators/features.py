"""Daily per-line features for delay prediction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.flags import is_congested
from kerbline.functions.parsing import with_pushdown_barrier
from kerbline.functions.stats import finite_or_null
from kerbline.functions.times import format_ctime, parse_ctime, utc_date
from kerbline.operators.cleaning import get_fingerprint_columns, drop_nulls
from kerbline.operators.cuts import get_sample_key_columns
from kerbline.operators.departures import (
    at_stored_stops,
    departure_counts,
    is_departure,
)
from kerbline.operators.grouping import max_per_group
from kerbline.operators.sequences import Sample
from kerbline.operators.slices import ShuffledSlices, least, total
from kerbline.schema import LINE_DAY_KEYS, LINE_STOP_DAY_KEYS, STOP_SORT_COLUMNS

FEATURES = ("congestions", "stops")
LABEL = "avg_delay"


def _assign_sequence_keys(pings: DataFrame) -> DataFrame:
    """Assign each ping to its stop's sequence, and copy congested pings into a per-line congestion sequence."""
    columns = (
        *LINE_STOP_DAY_KEYS,
        *STOP_SORT_COLUMNS,
        "congestion",
        *get_fingerprint_columns(pings),
        *get_sample_key_columns(pings),
    )
    rows = drop_nulls(pings.select(*columns), LINE_DAY_KEYS)
    jam_flags = F.when(is_congested(), F.lit([False, True])).otherwise(F.lit([False]))
    exploded = rows.withColumn("is_jam", F.explode(jam_flags)).drop("congestion")
    return exploded.withColumn("stop_id", F.when(~F.col("is_jam"), F.col("stop_id")))


def _select_features(daily_stats: DataFrame) -> DataFrame:
    mean_delay = F.try_divide("delay_sum", "delays")
    first_seen = format_ctime("first_ts")
    return daily_stats.select(
        *LINE_DAY_KEYS,
        *FEATURES,
        mean_delay.alias(LABEL),
        first_seen.alias("first_seen")
    )


def compute_daily_features(pings: DataFrame, sample: Sample = None) -> DataFrame:
    """Compute congestion count, stop departures, mean delay and first report time per line and day from clean pings.

    All four come from one ordered pass: each congested timestamp is counted at its last ping, avoiding a distinct count.
    If the input is valid pings with fingerprints, the same pass also deduplicates them.
    """
    is_jam = F.col("is_jam")
    sample = None if sample is None else _assign_sequence_keys(sample)
    delay_weight = F.when(~is_jam & F.isnotnull("delay"), F.col("copies"))
    daily_stats = ShuffledSlices(
        _assign_sequence_keys(pings),
        (*LINE_STOP_DAY_KEYS, "is_jam"),
        STOP_SORT_COLUMNS,
        sample,
    ).measure(
        LINE_DAY_KEYS,
        congestions=total(is_jam & ~F.col("ts").eqNullSafe(F.col("next.ts"))),
        stops=total(is_departure() & F.isnotnull("stop_id")),
        delays=total(delay_weight),
        delay_sum=total(delay_weight * F.col("delay")),
        first_ts=least(F.col("ts")),
    )
    return _select_features(daily_stats)


def compute_daily_features_from_store(sorted_pings: DataFrame) -> DataFrame:
    """Compute daily features from a sorted store, shuffling only sums, slice endpoints and congested timestamps."""
    ping_stats = (
        sorted_pings.dropna(subset=["ts", "line_id"])
        .groupBy(*LINE_DAY_KEYS)
        .agg(
            F.count_distinct(F.when(is_congested(), F.col("ts"))).alias("congestions"),
            F.count("delay").alias("delays"),
            F.sum("delay").alias("delay_sum"),
            F.min("ts").alias("first_ts"),
        )
    )
    daily_stats = ping_stats.join(
        departure_counts(at_stored_stops(sorted_pings)), list(LINE_DAY_KEYS), "left"
    )
    return _select_features(daily_stats.withColumn("stops", F.zeroifnull("departures")))


def parse_archive(archive: DataFrame) -> DataFrame:
    """Parse the archive's ``first_seen`` into ``first_ts`` and ``service_date``, and set non-finite delays to null."""
    return (
        archive.withColumn(
            "first_ts", with_pushdown_barrier(parse_ctime(F.col("first_seen")))
        )
        .withColumns(
            {LABEL: finite_or_null(F.col(LABEL)), "service_date": utc_date("first_ts")}
        )
        .drop("first_seen")
    )


def to_examples(archive: DataFrame) -> DataFrame:
    """Return one complete, labelled example per line and day, keeping the maximum row by label, then features."""
    rows = parse_archive(archive).select(*LINE_DAY_KEYS, *FEATURES, LABEL).dropna()
    return max_per_group(rows, LINE_DAY_KEYS, (LABEL, *FEATURES)).select(*rows.columns)
