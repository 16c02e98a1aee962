"""Incremental tables for bus activity: departures, congestion windows and the latest status of each vehicle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.flags import is_congested
from kerbline.functions.times import utc_date
from kerbline.incremental.pings import FINGERPRINT_SCHEMA, append_new_pings
from kerbline.operators.cleaning import to_valid
from kerbline.operators.cuts import DEFAULT_SAMPLE_FRACTION, draw_sample, merge_samples
from kerbline.operators.departures import (
    at_stops,
    departure_counts,
    draw_stop_pings,
    to_distinct_stop_pings,
)
from kerbline.operators.journeys import get_latest_pings
from kerbline.schema import LINE_DAY_KEYS, LINE_STOP_DAY_KEYS, STOP_SORT_COLUMNS
from kerbline.session import cached
from kerbline.sources.store import Batch, TableStore, TableSpec

STOP_PINGS = TableSpec(
    "stop_pings",
    "line_id bigint, stop_id bigint, ts timestamp, vehicle_id bigint, at_stop int, delay int, service_date date",
    partition="service_date",
    order=("line_id", "stop_id", *STOP_SORT_COLUMNS),
)
STOP_DEPARTURES = TableSpec(
    "stop_departures",
    "line_id bigint, stop_id bigint, departures bigint, service_date date",
    partition="service_date",
)
# The (line, stop, day) keys affected by a batch are broadcast as hash buckets, so this caps the broadcast size.
_STOP_BUCKETS = 1 << 20

WINDOWED_PINGS = TableSpec(
    "windowed_pings",
    f"{FINGERPRINT_SCHEMA}, line_id bigint, ts timestamp, congestion int, at_stop int, service_date date",
    partition="service_date",
)
CONGESTION_WINDOWS = TableSpec(
    "congestion_windows",
    "line_id bigint, window_start timestamp, pings bigint, congested_pings bigint, window_date date",
    partition="window_date",
)
WINDOW_LENGTH = "15 minutes"
WINDOW_SLIDE = "5 minutes"

VEHICLE_STATUS = TableSpec(
    "vehicle_status",
    "vehicle_id bigint, ts timestamp, line_id bigint, stop_id bigint, delay int, lon double, lat double, bucket int",
    partition="bucket",
)
_VEHICLE_BUCKETS = 8


def _upsert_departures(batch: Batch, pings: DataFrame, sample: DataFrame) -> None:
    batch.upsert(
        STOP_DEPARTURES,
        departure_counts(at_stops(pings, sample=sample), keys=LINE_STOP_DAY_KEYS),
        LINE_STOP_DAY_KEYS,
    )


def update_busy_lines(batch: Batch, raw: DataFrame) -> None:
    """Recompute departure counts from stored and new pings for each (line, stop, day) affected by the batch.

    Counts are not additive: a late-arriving ping can fall between two stored pings and add or remove a departure.
    A key that only shares a hash bucket with an affected key is also recomputed from all its pings, so its count is
    unchanged. One sample of the raw pings is reused for both the write and the count. Stored pings are sampled
    separately, since a stop may have far more stored pings than new ones.
    """
    with cached(draw_stop_pings(raw)) as sample:
        new_pings = batch.append(
            STOP_PINGS, to_distinct_stop_pings(raw, sample), is_in_ranges=True
        )
        dates = batch.extended_partitions(STOP_PINGS)
        if not dates:
            _upsert_departures(batch, new_pings, sample)
            return
        bucket = F.pmod(F.hash(*LINE_STOP_DAY_KEYS), F.lit(_STOP_BUCKETS))
        with cached(
            batch.read(STOP_PINGS, dates).select(bucket.alias("touched")).distinct()
        ) as affected_buckets:
            stored_pings = batch.store.read_beside(STOP_PINGS, new_pings, dates)
            affected_pings = stored_pings.join(
                F.broadcast(affected_buckets), bucket == F.col("touched"), "left_semi"
            )
            _upsert_departures(
                batch,
                affected_pings.unionByName(new_pings),
                merge_samples(
                    sample, draw_sample(affected_pings, share=DEFAULT_SAMPLE_FRACTION)
                ),
            )


def read_busy_lines(store: TableStore) -> DataFrame:
    """Return ``departures`` per line and day, summed from the stored per-stop counts."""
    return (
        store.read(STOP_DEPARTURES)
        .groupBy(*LINE_DAY_KEYS)
        .agg(F.sum("departures").alias("departures"))
    )


def _merge_window_aggregates(parts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("pings", "congested_pings"))
    return (
        parts.groupBy("line_id", "window_start")
        .agg(*sums)
        .withColumn("window_date", utc_date("window_start"))
    )


def update_congestion_windows(batch: Batch, raw: DataFrame) -> None:
    """Add pings not seen in earlier batches to the sliding-window counts for their line."""
    new_pings = append_new_pings(batch, WINDOWED_PINGS, raw)
    increments = new_pings.select(
        "line_id",
        F.window("ts", WINDOW_LENGTH, WINDOW_SLIDE)["start"].alias("window_start"),
        F.lit(1).alias("pings"),
        F.when(is_congested(), 1).otherwise(0).alias("congested_pings"),
    )
    batch.accumulate(CONGESTION_WINDOWS, increments, _merge_window_aggregates)


def read_congested_windows(store: TableStore) -> DataFrame:
    """Return windows with congestion. The others are also stored, since late-arriving pings may add congestion."""
    return (
        store.read(CONGESTION_WINDOWS)
        .filter(F.col("congested_pings") > 0)
        .drop("window_date")
    )


def _latest_reports_with_bucket(pings: DataFrame) -> DataFrame:
    return get_latest_pings(pings).withColumn(
        "bucket", F.pmod(F.hash("vehicle_id"), F.lit(_VEHICLE_BUCKETS))
    )


def update_vehicle_status(batch: Batch, raw: DataFrame) -> None:
    """Upsert the status of each vehicle in the batch, keeping the latest of its stored and new pings."""
    batch.accumulate(VEHICLE_STATUS, to_valid(raw), _latest_reports_with_bucket)


def read_vehicle_status(store: TableStore) -> DataFrame:
    """Return the latest ping for each vehicle."""
    return store.read(VEHICLE_STATUS).drop("bucket")
