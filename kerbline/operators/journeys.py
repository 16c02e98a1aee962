"""Vehicle-level metrics: stop visits, journeys, runs between stops and distance driven."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.flags import is_between_stops, is_congested, is_at_stop
from kerbline.functions.geo import haversine_metres, has_valid_position
from kerbline.functions.stats import is_non_constant
from kerbline.functions.times import MICROS_PER_SECOND, micros_between, utc_date
from kerbline.operators.grouping import (
    max_per_group,
    min_per_group,
    summarise_histogram,
)
from kerbline.operators.sequences import Sample, with_next, with_run_number
from kerbline.schema import JOURNEY_KEYS, VEHICLE_DAY_KEYS


def find_stop_visits(pings: DataFrame, sample: Sample = None) -> DataFrame:
    """Group a vehicle's consecutive clean pings at the same stop into visits, numbered per vehicle and day."""
    order = ("ts", "line_id", "stop_id", "at_stop", "delay")
    rows = pings.select(*VEHICLE_DAY_KEYS, *order).dropna(
        subset=["ts", "line_id", "stop_id", "vehicle_id"]
    )
    visit_key = F.when(is_at_stop(), F.struct("line_id", "stop_id"))
    first_ping = F.min(F.struct("ts", "delay"))
    last_ping = F.max(F.struct("ts", "delay"))
    return (
        with_run_number(rows, VEHICLE_DAY_KEYS, order, visit_key, sample)
        .groupBy(
            *VEHICLE_DAY_KEYS,
            F.col("run").cast("int").alias("visit_no"),
            "line_id",
            "stop_id",
        )
        .agg(
            F.count("*").alias("pings"),
            first_ping["ts"].alias("arrival_ts"),
            (
                micros_between(first_ping["ts"], last_ping["ts"]) / MICROS_PER_SECOND
            ).alias("dwell_seconds"),
            first_ping["delay"].alias("arrival_delay"),
            last_ping["delay"].alias("departure_delay"),
        )
    )


def summarise_journeys(pings: DataFrame) -> DataFrame:
    """Summarise each journey's time range, stops served, congestion and delays from clean pings."""
    timestamped_delay = F.when(F.col("delay").isNotNull(), F.struct("ts", "delay"))
    return (
        pings.dropna(subset=[*JOURNEY_KEYS, "ts"])
        .groupBy(*JOURNEY_KEYS)
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count("*").alias("pings"),
            F.count_distinct(F.when(is_at_stop(), F.col("stop_id"))).alias(
                "stops_served"
            ),
            F.count_if(is_congested()).alias("congested_pings"),
            F.min(timestamped_delay)["delay"].alias("start_delay"),
            F.max(timestamped_delay)["delay"].alias("end_delay"),
            F.avg("delay").alias("avg_delay"),
        )
    )


def find_arrivals(
    pings: DataFrame, journey_keys: Sequence[str] = JOURNEY_KEYS
) -> DataFrame:
    """Return the first at-stop ping per journey and stop. Duplicate pings do not affect the result."""
    keys = (*journey_keys, "stop_id")
    return min_per_group(
        pings.filter(is_at_stop()).dropna(subset=[*keys, "ts"]), keys, ("ts", "delay")
    )


def build_segment_runs(arrivals: DataFrame, sample: Sample = None) -> DataFrame:
    """Return the travel time (``micros``) and ``delay_gain`` between consecutive arrivals of each journey."""
    return (
        with_next(
            arrivals,
            JOURNEY_KEYS,
            ("ts", "stop_id"),
            ("ts", "stop_id", "delay"),
            sample,
        )
        .dropna(subset=["next"])
        .select(
            "line_id",
            F.col("stop_id").alias("from_stop"),
            F.col("next.stop_id").alias("to_stop"),
            micros_between("ts", "next.ts").alias("micros"),
            (F.col("next.delay").cast("bigint") - F.col("delay")).alias("delay_gain"),
        )
    )


def compute_segment_times(pings: DataFrame, sample: Sample = None) -> DataFrame:
    """Compute run count, exact median travel time and mean delay gain per line and pair of consecutively served stops."""
    segment_keys = ("line_id", "from_stop", "to_stop")
    histogram = (
        build_segment_runs(find_arrivals(pings.dropna(subset=["delay"])), sample)
        .groupBy(*segment_keys, "micros")
        .agg(F.count("*").alias("count"), F.sum("delay_gain").alias("gain"))
    )
    return summarise_histogram(
        histogram, segment_keys, "micros", F.sum("gain").alias("gain")
    ).select(
        *segment_keys,
        F.col("count").alias("runs"),
        (F.col("median") / MICROS_PER_SECOND).alias("median_seconds"),
        (F.col("gain") / F.col("count")).alias("avg_delay_gain"),
    )


def compute_delay_by_state(pings: DataFrame, sample: Sample = None) -> DataFrame:
    """Compute hop count, total duration, and delay gained and recovered per line, day and vehicle state.

    A hop is a pair of consecutive clean pings, and is attributed to the day and state of the later one.
    """
    order = ("ts", "delay", "at_stop", "congestion")
    rows = pings.select(*JOURNEY_KEYS, *order).dropna(
        subset=[*JOURNEY_KEYS, "ts", "delay"]
    )
    hops = (
        with_next(rows, JOURNEY_KEYS, order, order, sample)
        .dropna(subset=["next"])
        .withColumn("seconds", micros_between("ts", "next.ts") / MICROS_PER_SECOND)
        .selectExpr(
            "line_id", "seconds", "bigint(next.delay) - delay AS rise", "next.*"
        )
    )
    is_running = is_between_stops() & (F.col("congestion") == 0)
    state = (
        F.when(is_at_stop(), "standing")
        .when(is_congested(), "congested")
        .when(is_running, "running")
    )
    return hops.groupBy(
        "line_id",
        utc_date("ts").alias("service_date"),
        state.otherwise("unknown").alias("state"),
    ).agg(
        F.count("*").alias("hops"),
        F.sum("seconds").alias("seconds"),
        F.expr("sum(greatest(rise, 0)) AS delay_gained"),
        F.expr("sum(greatest(-rise, 0)) AS delay_recovered"),
    )


def compute_turnarounds(pings: DataFrame, sample: Sample = None) -> DataFrame:
    """Compute each line's mean layover before a journey, and how much delay carries over from the previous journey.

    Overlapping journeys of a vehicle do not count as a turnaround. Duplicate pings do not affect the result.
    """
    timestamped_delay = F.struct("ts", "delay")
    journey_bounds = (
        pings.dropna(subset=[*JOURNEY_KEYS, "ts", "delay"])
        .groupBy(*JOURNEY_KEYS)
        .agg(
            F.min(timestamped_delay).alias("start"),
            F.max(timestamped_delay).alias("end"),
        )
        .select(*JOURNEY_KEYS, "start.*", "end")
    )
    order = ("ts", "line_id", "vehicle_journey_id")
    layover = micros_between("end.ts", "next.ts") / MICROS_PER_SECOND
    return (
        with_next(
            journey_bounds,
            ("timeframe", "vehicle_id"),
            order,
            ("ts", "line_id", "delay"),
            sample,
        )
        .filter(layover >= 0)
        .groupBy(F.col("next.line_id").alias("line_id"))
        .agg(
            F.count("*").alias("turnarounds"),
            F.avg(layover).alias("avg_layover_seconds"),
            F.avg("end.delay").alias("avg_inbound_delay"),
            F.avg("next.delay").alias("avg_outbound_delay"),
            F.when(
                is_non_constant("end.delay"), F.regr_slope("next.delay", "end.delay")
            ).alias("carry_over"),
        )
    )


def compute_daily_distances(
    pings: DataFrame,
    max_gap_seconds: int = 120,
    max_speed: float = 40.0,
    sample: Sample = None,
) -> DataFrame:
    """Compute metres driven and mean speed per vehicle and day from the hops between consecutive clean positions.

    A hop is rejected if its duration is zero or exceeds ``max_gap_seconds``, or if its speed exceeds ``max_speed``
    metres per second.
    """
    position_cols = ("ts", "lon", "lat")
    positions = (
        pings.filter(has_valid_position())
        .dropna(subset=["ts", "vehicle_id"])
        .select(*VEHICLE_DAY_KEYS, *position_cols)
    )
    hops = with_next(
        positions, VEHICLE_DAY_KEYS, position_cols, position_cols, sample
    ).select(
        *VEHICLE_DAY_KEYS,
        (micros_between("ts", "next.ts") / MICROS_PER_SECOND).alias("duration"),
        haversine_metres("lon", "lat", "next.lon", "next.lat").alias("length"),
    )
    duration = F.col("duration")
    length = F.col("length")
    is_valid_hop = (
        (duration > 0)
        & (duration <= max_gap_seconds)
        & (length <= max_speed * duration)
    )
    total_metres = F.sum(F.when(is_valid_hop, length))
    return hops.groupBy(*VEHICLE_DAY_KEYS).agg(
        F.count_if(is_valid_hop).alias("hops"),
        F.count_if(~is_valid_hop).alias("rejected_hops"),
        F.coalesce(total_metres, F.lit(0.0)).alias("metres"),
        (total_metres / F.sum(F.when(is_valid_hop, duration))).alias(
            "metres_per_second"
        ),
    )


def get_latest_pings(pings: DataFrame) -> DataFrame:
    """Return the latest ping for each vehicle. Duplicates and input order do not affect the result."""
    status_cols = ("ts", "line_id", "stop_id", "delay", "lon", "lat")
    return max_per_group(
        pings.dropna(subset=["ts", "vehicle_id"]), ["vehicle_id"], status_cols
    )
