"""Coordinate and distance expressions using a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_METRES = 6_371_000.0


def has_valid_position() -> Column:
    """Return whether ``lon`` and ``lat`` are in range and not (0, 0), which GPS receivers report without a fix."""
    lon, lat = F.col("lon"), F.col("lat")
    return (F.abs(lon) <= 180) & (F.abs(lat) <= 90) & ((lon != 0) | (lat != 0))


def haversine_metres(lon_a: str, lat_a: str, lon_b: str, lat_b: str) -> Column:
    """Return the haversine distance in metres between two points, given their coordinate columns in degrees."""
    sin_lat = F.sin(F.radians(F.col(lat_b) - F.col(lat_a)) / 2)
    sin_lon = F.sin(F.radians(F.col(lon_b) - F.col(lon_a)) / 2)
    haversine = (
        sin_lat * sin_lat
        + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * sin_lon * sin_lon
    )
    return (
        2
        * EARTH_RADIUS_METRES
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def ecef_columns() -> dict[str, Column]:
    """Convert ``lon`` and ``lat`` to Earth-centred (ECEF) ``x``, ``y`` and ``z`` in metres, for ``withColumns``.

    A grid on these axes has a uniform cell size and no discontinuity at the poles or the antimeridian.
    """
    lon, lat = F.radians("lon"), F.radians("lat")
    return {
        "x": EARTH_RADIUS_METRES * F.cos(lat) * F.cos(lon),
        "y": EARTH_RADIUS_METRES * F.cos(lat) * F.sin(lon),
        "z": EARTH_RADIUS_METRES * F.sin(lat),
    }


def grid_cell_index(coordinate_col: str, cell_size_microdegrees: int) -> Column:
    """Return the grid cell index of a valid coordinate in degrees, after rounding it to the nearest microdegree."""
    microdegrees = (F.col(coordinate_col).try_cast("decimal(9,6)") * 1_000_000).cast(
        "bigint"
    )
    return F.floor(microdegrees / cell_size_microdegrees).cast("int")
