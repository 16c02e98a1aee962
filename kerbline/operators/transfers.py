"""Transfers between lines: how often an arriving passenger can connect to another line, and the wait time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.flags import is_at_stop
from kerbline.functions.times import MICROS_PER_SECOND, micros_between, time_bucket
from kerbline.operators.cuts import draw_sample
from kerbline.operators.grouping import join_per_group
from kerbline.operators.sequences import with_running_min
from kerbline.schema import JOURNEY_KEYS
from kerbline.session import checkpoint

_TRANSFER_KEY = ("stop_id", "to_line")


def _build_transfer_candidates(
    arrivals: DataFrame, departures: DataFrame, max_wait_seconds: int
) -> DataFrame:
    """Pair each arrival with every other line that departs from its stop in the same or the next time bucket.

    Buckets are as wide as the maximum wait.
    """
    bucket = time_bucket("ts", max(max_wait_seconds, 1))
    available_lines = departures.select(
        *_TRANSFER_KEY, F.explode(F.array(bucket - 1, bucket)).alias("period")
    ).distinct()
    candidates = join_per_group(
        arrivals.withColumn("period", bucket), available_lines, ["stop_id", "period"]
    )
    return candidates.filter("from_line != to_line").drop("period")


def _asof_join_next_departure(
    candidates: DataFrame, departures: DataFrame, candidate_sample: DataFrame
) -> DataFrame:
    """As-of join each arrival to the next departure, using a running minimum in reverse time order to avoid pairing."""
    events, sample = (
        left.unionByName(right, allowMissingColumns=True).withColumn(
            "ago", -F.unix_micros("ts")
        )
        for left, right in (
            (candidates, departures),
            (candidate_sample, draw_sample(departures)),
        )
    )
    # Departures have a null from_line and nulls sort first, so an arrival matches a departure with the same timestamp.
    departure_ts = F.when(F.isnull("from_line"), F.col("ts"))
    matched = with_running_min(
        events,
        _TRANSFER_KEY,
        ("ago", "from_line"),
        departure_ts,
        draw_sample(sample, least_rows=0),
    )
    return matched.dropna(subset=["from_line"]).withColumnRenamed(
        "running_min", "leave_ts"
    )


def compute_transfer_waits(
    pings: DataFrame, max_wait_seconds: int = 3_600
) -> DataFrame:
    """Compute the arrival count, connection count and wait times per stop and ordered pair of lines.

    A journey arrives at its first at-stop ping for a stop and departs at its last. An arrival connects to the earliest
    journey of the other line that departs at most ``max_wait_seconds`` later. Duplicates do not affect the result.
    """
    visit_keys = (*JOURNEY_KEYS, "stop_id")
    visits = checkpoint(
        pings.filter(is_at_stop())
        .dropna(subset=[*visit_keys, "ts"])
        .groupBy(*visit_keys)
        .agg(F.min("ts").alias("ts"), F.max("ts").alias("leave_ts"))
        .select("stop_id", F.col("line_id").alias("from_line"), "ts", "leave_ts")
    )
    departures = visits.selectExpr(
        "stop_id", "from_line AS to_line", "leave_ts AS ts"
    ).distinct()
    candidates = _build_transfer_candidates(
        visits.groupBy("stop_id", "from_line", "ts").count(),
        departures,
        max_wait_seconds,
    )
    candidate_sample = _build_transfer_candidates(
        draw_sample(visits).drop("leave_ts"), departures, max_wait_seconds
    )
    wait_seconds = micros_between("ts", "leave_ts") / MICROS_PER_SECOND
    aggregates = {
        "connections": F.sum("count"),
        "avg_wait_seconds": F.sum(wait_seconds * F.col("count")) / F.sum("count"),
        "max_wait_seconds": F.max(wait_seconds),
    }
    connections = (
        _asof_join_next_departure(candidates, departures, candidate_sample)
        .filter(wait_seconds <= max_wait_seconds)
        .groupBy("stop_id", "from_line", "to_line")
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
    )
    arrival_counts = visits.groupBy("stop_id", "from_line").agg(
        F.count("*").alias("arrivals")
    )
    return join_per_group(connections, arrival_counts, ["stop_id", "from_line"]).select(
        "stop_id", "from_line", "to_line", "arrivals", *aggregates
    )
