"""Stop locations. The feed has no stop list, so locations are inferred from at-stop pings.

The input is typed pings. Duplicates do not affect results, except in :func:`find_busiest_stops`, which counts them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.flags import is_at_stop
from kerbline.functions.geo import has_valid_position
from kerbline.operators.departures import reaching_delay
from kerbline.operators.grouping import (
    min_per_group,
    with_group_aggregates,
    with_global_aggregates,
)
from kerbline.operators.proximity import cluster_sites, find_nearest_sites
from kerbline.session import checkpoint

_LINE_STOP_KEY = ("line_id", "stop_id")
_GPS_FIX_COLUMNS = ("ts", "lon", "lat")


def locate_stops(pings: DataFrame, keys: Sequence[str] = _LINE_STOP_KEY) -> DataFrame:
    """Return ``lon`` and ``lat`` of the earliest at-stop ping per key (by default, per line and stop)."""
    gps_fixes = pings.filter(is_at_stop()).dropna(subset=[*keys, *_GPS_FIX_COLUMNS])
    return min_per_group(gps_fixes, keys, _GPS_FIX_COLUMNS).drop("ts")


def _bounding_box_aggregates() -> dict[str, Column]:
    return {
        "min_lon": F.min("lon"),
        "max_lon": F.max("lon"),
        "min_lat": F.min("lat"),
        "max_lat": F.max("lat"),
    }


def compute_bounding_box(stops: DataFrame) -> DataFrame:
    """Return one row with the minimum and maximum longitude and latitude."""
    return stops.agg(
        *(bound.alias(name) for name, bound in _bounding_box_aggregates().items())
    )


def build_map_points(stops: DataFrame) -> DataFrame:
    """Add the overall bounding box to each located stop."""
    return with_global_aggregates(stops, **_bounding_box_aggregates())


def fill_locations(pings: DataFrame) -> DataFrame:
    """Locate every stop of every line, falling back to other lines' GPS fixes. ``source`` records which was used."""
    has_gps_fix = (
        is_at_stop()
        & F.col("ts").isNotNull()
        & F.col("lon").isNotNull()
        & F.col("lat").isNotNull()
    )
    line_stops = checkpoint(
        pings.dropna(subset=list(_LINE_STOP_KEY))
        .select(
            *_LINE_STOP_KEY,
            F.when(has_gps_fix, F.struct(*_GPS_FIX_COLUMNS)).alias("fix")
        )
        .groupBy(*_LINE_STOP_KEY)
        .agg(F.min("fix").alias("own"))
    )
    gps_fix = F.coalesce("own", "shared")
    source = (
        F.when(F.col("own").isNotNull(), "own")
        .when(F.col("shared").isNotNull(), "other_line")
        .otherwise("none")
    )
    return with_group_aggregates(line_stops, ["stop_id"], shared=F.min("own")).select(
        *_LINE_STOP_KEY,
        gps_fix["lon"].alias("lon"),
        gps_fix["lat"].alias("lat"),
        source.alias("source")
    )


def build_delay_map(departures: DataFrame, pings: DataFrame) -> DataFrame:
    """Return the position, departure count and mean departure delay of each departed stop, over all lines and days."""
    delays = reaching_delay(departures, ["stop_id"])
    positions = locate_stops(pings.dropna(subset=["line_id"]), ["stop_id"])
    return delays.join(positions, "stop_id", "left").select(
        "stop_id", "lon", "lat", "departures", "avg_reaching_delay"
    )


def find_busiest_stops(pings: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the stops with at least ``min_share`` of all at-stop pings. There are at most ``1 / min_share`` of them."""
    at_stop_pings = pings.filter(is_at_stop()).dropna(subset=["stop_id"])
    counts = at_stop_pings.groupBy("stop_id").agg(F.count("*").alias("standing_pings"))
    is_busy = F.col("standing_pings") >= min_share * F.col("total")
    return with_global_aggregates(counts, total=F.sum("standing_pings")).filter(is_busy)


def get_stop_sites(pings: DataFrame) -> DataFrame:
    """Return each stop as a ``site`` at its earliest valid position across all lines."""
    locations = locate_stops(
        pings.filter(is_at_stop() & has_valid_position()), ["stop_id"]
    )
    return locations.withColumnRenamed("stop_id", "site")


def match_nearest_stop(pings: DataFrame, max_metres: float = 200.0) -> DataFrame:
    """Match distinct pings with a valid position but no stop ID to the nearest stop within ``max_metres``, if any."""
    unmatched_pings = (
        pings.filter(F.col("stop_id").isNull() & has_valid_position())
        .select("ts", "vehicle_id", "lon", "lat")
        .dropna()
        .distinct()
    )
    return find_nearest_sites(
        unmatched_pings, get_stop_sites(pings), max_metres
    ).withColumnRenamed("site", "nearest_stop")


def cluster_stops(pings: DataFrame, max_metres: float = 50.0) -> DataFrame:
    """Cluster stops into connected components, linking those within ``max_metres`` of each other.

    Each cluster is labelled with its smallest stop ID.
    """
    return cluster_sites(get_stop_sites(pings), max_metres).withColumnRenamed(
        "site", "stop_id"
    )
