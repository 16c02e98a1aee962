"""Stop order along each route. The feed has no timetable, so the order is inferred from observed journeys."""

import sys
from collections import defaultdict

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.times import MICROS_PER_SECOND, micros_between
from kerbline.operators.journeys import find_arrivals
from kerbline.operators.sequences import Sample, with_next
from kerbline.schema import JOURNEY_KEYS

# Pickle this module by value, so that executors need pandas but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROUTE_KEY = ("line_id", "direction")
_PROFILE_SCHEMA = """line_id bigint, direction int, stop_id bigint, arrivals bigint, avg_elapsed_seconds double,
    avg_arrival_delay double, position int"""


def infer_stop_order(
    arrival_counts: dict[int, int], segments: list[tuple[int, int, int, float]]
) -> dict[int, float]:
    """Return a route's stops in order, each mapped to its mean elapsed seconds from the start of the route.

    ``arrival_counts`` holds the arrivals per stop, and each segment is ``(from_stop, to_stop, runs, total seconds)``.
    Each step greedily picks the stop with the smallest share of arrivals from unvisited stops. This gives a topological
    order where possible, and breaks a cycle where most journeys begin. Ties go to the stop that is reached sooner.
    """
    outgoing = defaultdict(list)
    runs_from_unvisited = dict.fromkeys(arrival_counts, 0)
    for from_stop, to_stop, runs, seconds in segments:
        outgoing[from_stop].append((to_stop, runs, seconds))
        runs_from_unvisited[to_stop] += runs
    runs_from_visited = defaultdict(int)
    total_seconds = defaultdict(float)
    elapsed_by_stop = {}

    def mean_elapsed(stop: int) -> float:
        return total_seconds[stop] / max(runs_from_visited[stop], 1)

    while runs_from_unvisited:
        stop = min(
            runs_from_unvisited,
            key=lambda stop: (
                runs_from_unvisited[stop] / arrival_counts[stop],
                mean_elapsed(stop),
                stop,
            ),
        )
        elapsed_by_stop[stop] = mean_elapsed(stop)
        del runs_from_unvisited[stop]
        for to_stop, runs, seconds in outgoing[stop]:
            if to_stop in runs_from_unvisited:
                runs_from_unvisited[to_stop] -= runs
                runs_from_visited[to_stop] += runs
                total_seconds[to_stop] += runs * elapsed_by_stop[stop] + seconds
    return elapsed_by_stop


def _build_route_profile(stops: pd.DataFrame) -> pd.DataFrame:
    segments = [
        (stop, *segment.values())
        for stop, outgoing in zip(stops["stop_id"], stops.pop("rides"))
        for segment in outgoing
    ]
    elapsed_by_stop = infer_stop_order(
        dict(zip(stops["stop_id"], stops["arrivals"], strict=True)), segments
    )
    ordered = stops.set_index("stop_id").loc[list(elapsed_by_stop)].reset_index()
    return ordered.assign(
        avg_elapsed_seconds=list(elapsed_by_stop.values()),
        position=range(1, len(ordered) + 1),
    )


def build_route_profiles(pings: DataFrame, sample: Sample = None) -> DataFrame:
    """Return the stops of each line and direction with their ``position``, arrival count and mean arrival delay.

    Journeys may start midway or skip stops; if one revisits a stop, only the first visit counts. A journey contributes
    to every direction that its pings report. Segments are pre-aggregated, so a task holds one row per stop of a route.
    """
    trip_keys = (*JOURNEY_KEYS, "direction")
    segments = (
        with_next(
            find_arrivals(pings, trip_keys),
            trip_keys,
            ("ts", "stop_id"),
            ("ts", "stop_id"),
            sample,
        )
        .groupBy(*_ROUTE_KEY, "stop_id", F.col("next.stop_id").alias("to_stop"))
        .agg(
            F.count("*").alias("runs"),
            (
                F.sum(micros_between("ts", "next.ts").cast("double"))
                / MICROS_PER_SECOND
            ).alias("seconds"),
            F.count("delay").alias("delays"),
            F.sum("delay").alias("delay_sum"),
        )
    )
    stops = segments.groupBy(*_ROUTE_KEY, "stop_id").agg(
        F.sum("runs").alias("arrivals"),
        F.try_divide(F.sum("delay_sum"), F.sum("delays")).alias("avg_arrival_delay"),
        F.collect_list(
            F.when(F.col("to_stop").isNotNull(), F.struct("to_stop", "runs", "seconds"))
        ).alias("rides"),
    )
    return stops.groupBy(*_ROUTE_KEY).applyInPandas(
        _build_route_profile, _PROFILE_SCHEMA
    )
