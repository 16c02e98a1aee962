"""Jobs that geolocate stops. Locations use every usable ping, even one with a null marker in an unrelated field."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.inputs import LineIds, Source, load_typed, load_valid
from kerbline.operators import stops
from kerbline.operators.cleaning import to_typed_with_line_zero
from kerbline.plans.departures import stop_departures
from kerbline.schema import STOP_LOCATIONS_SCHEMA
from kerbline.session import resolve_output_path
from kerbline.sources.csv_files import save_and_reload


def stop_locations(
    spark: SparkSession, source: Source, lines: LineIds = None
) -> DataFrame:
    """Locate each stop of each line from its first at-stop ping. A blank line id is treated as line 0."""
    return stops.locate_stops(load_typed(spark, source, lines, to_typed_with_line_zero))


def stop_bounding_box(
    spark: SparkSession, source: Source, lines: LineIds = None
) -> DataFrame:
    """Compute the bounding box of the located stops, for use as a map extent."""
    return stops.compute_bounding_box(stop_locations(spark, source, lines))


def stop_map_points(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    lines: LineIds = None,
) -> DataFrame:
    """Save the stop locations as CSV and return the saved points with their bounding box, ready for plotting."""
    path = resolve_output_path(spark, output, "stops")
    return stops.build_map_points(
        save_and_reload(
            stop_locations(spark, source, lines), path, STOP_LOCATIONS_SCHEMA
        )
    )


def fill_stop_locations(spark: SparkSession, source: Source) -> DataFrame:
    """Impute the locations of stops where a line has no at-stop pings, using other lines that stop there."""
    return stops.fill_locations(
        load_typed(spark, source, prepare=to_typed_with_line_zero)
    )


def stop_delay_map(spark: SparkSession, source: Source) -> DataFrame:
    """Return each stop's location and mean departure delay across all lines and days."""
    return stops.build_delay_map(
        stop_departures(spark, source), load_valid(spark, source)
    )


def match_nearest_stop(
    spark: SparkSession, source: Source, max_metres: float = 200.0
) -> DataFrame:
    """Match each ping with a missing stop id to the nearest located stop."""
    return stops.match_nearest_stop(load_typed(spark, source), max_metres)


def stop_clusters(
    spark: SparkSession, source: Source, max_metres: float = 50.0
) -> DataFrame:
    """Cluster stops that are within ``max_metres`` of each other."""
    return stops.cluster_stops(load_typed(spark, source), max_metres)


def approx_busiest_stops(
    spark: SparkSession, source: Source, min_share: float = 0.0015
) -> DataFrame:
    """Find the stops with the most at-stop pings. Skips cleaning, which trades some accuracy for speed."""
    return stops.find_busiest_stops(load_typed(spark, source), min_share)
