"""Transit network analysis derived from pings: links between stops, and lines that share stops."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.parsing import with_pushdown_barrier
from kerbline.functions.stats import array_pearson
from kerbline.functions.times import MICROS_PER_SECOND
from kerbline.operators.graphs import shortest_distances
from kerbline.operators.grouping import (
    join_per_group,
    summarise_histogram,
    with_group_aggregates,
)
from kerbline.operators.journeys import find_arrivals, build_segment_runs
from kerbline.operators.stops import get_stop_sites
from kerbline.schema import LINE_DAY_KEYS, LINE_STOP_DAY_KEYS
from kerbline.session import checkpoint, get_parallelism

LINES_PER_TILE = 256


def compute_shortest_travel_times(pings: DataFrame, origin_line: int) -> DataFrame:
    """Return the shortest travel time in ``seconds`` from the stops of ``origin_line`` to every reachable stop.

    Each edge between two stops is weighted by its median run time. Waiting and transfers have zero cost. Duplicate
    pings do not affect the result.
    """
    arrivals = checkpoint(find_arrivals(pings))
    edge_keys = ("from_stop", "to_stop")
    medians = summarise_histogram(
        build_segment_runs(arrivals).groupBy(*edge_keys, "micros").count(),
        edge_keys,
        "micros",
    )
    edges = medians.selectExpr(
        "from_stop AS source", "to_stop AS target", "median AS cost"
    )
    # Ordering by quarter-degree latitude band, then by longitude, keeps neighbouring stops together.
    spatial_keys = get_stop_sites(pings).selectExpr(
        "site AS node", "struct(floor(lat * 4), lon) AS place"
    )
    origins = arrivals.filter(F.col("line_id") == origin_line).select(
        F.col("stop_id").alias("node")
    )
    return shortest_distances(edges, origins, spatial_keys).select(
        F.col("node").alias("stop_id"),
        (F.col("distance") / MICROS_PER_SECOND).alias("seconds"),
    )


def find_lines_sharing_stops(
    line_stops: DataFrame, tile_lines: int = LINES_PER_TILE
) -> DataFrame:
    """Return ``(line_a, line_b, shared_stops)`` for lines that share a stop, from distinct ``(line_id, stop_id)`` rows.

    Every pair of lines at a stop is part of the result, so none can be pruned. To mitigate skew at hub stops, their
    lines are hashed into buckets of about ``tile_lines``, and each pair of buckets gets its own join key.
    """
    shared = with_group_aggregates(line_stops, ["stop_id"], lines=F.count("*")).filter(
        F.col("lines") > 1
    )
    num_buckets = F.ceil(F.col("lines") / tile_lines)
    salted = shared.select(
        "stop_id",
        "line_id",
        F.pmod(F.xxhash64("line_id"), num_buckets).alias("own"),
        F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias("other"),
    )
    left = salted.selectExpr(
        "stop_id", "line_id AS line_a", "own AS group_a", "other AS group_b"
    )
    right = salted.selectExpr(
        "stop_id", "line_id AS line_b", "other AS group_a", "own AS group_b"
    )
    join_keys = ["stop_id", "group_a", "group_b"]
    # The join's output is much larger than its input, so fix the partition count instead of sizing it by the input.
    num_partitions = get_parallelism(line_stops.sparkSession)
    return (
        left.repartition(num_partitions, *join_keys)
        .join(right.repartition(num_partitions, *join_keys), join_keys)
        .filter(F.col("line_a") < F.col("line_b"))
        .groupBy("line_a", "line_b")
        .agg(F.count("*").alias("shared_stops"))
    )


def compute_shared_stop_correlations(pings: DataFrame, min_days: int = 3) -> DataFrame:
    """Correlate the daily mean delays of each pair of lines that share a stop. Expects cleaned pings."""
    stop_days = checkpoint(
        pings.dropna(subset=["service_date", "line_id", "delay"])
        .groupBy(*LINE_STOP_DAY_KEYS)
        .agg(F.count("*").alias("pings"), F.sum("delay").alias("delay_sum"))
    )
    pairs = find_lines_sharing_stops(
        stop_days.select("line_id", "stop_id").dropna().distinct()
    )
    daily = stop_days.groupBy(*LINE_DAY_KEYS).agg(
        (F.sum("delay_sum") / F.sum("pings")).alias("delay")
    )
    delay_maps = daily.groupBy("line_id").agg(
        F.map_from_entries(F.collect_list(F.struct("service_date", "delay")))
    )
    for side in "ab":
        pairs = join_per_group(
            pairs, delay_maps.toDF(f"line_{side}", f"delays_{side}"), [f"line_{side}"]
        )
    shared_days = F.sort_array(
        F.array_intersect(F.map_keys("delays_a"), F.map_keys("delays_b"))
    )
    correlation = F.when(
        F.col("days") >= min_days, array_pearson(F.col("a"), F.col("b"))
    )
    return (
        pairs.withColumn("shared_days", with_pushdown_barrier(shared_days))
        .withColumn(
            "a",
            with_pushdown_barrier(
                F.transform("shared_days", lambda day: F.col("delays_a")[day])
            ),
        )
        .withColumn(
            "b",
            with_pushdown_barrier(
                F.transform("shared_days", lambda day: F.col("delays_b")[day])
            ),
        )
        .withColumn("days", F.size("shared_days").cast("bigint"))
        .select(
            "line_a", "line_b", "shared_stops", "days", correlation.alias("correlation")
        )
    )
