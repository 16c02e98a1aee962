"""Fleet size and punctuality metrics per operator. Operator codes are compared without normalisation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.flags import is_congested
from kerbline.functions.times import UTC, to_local_timestamp
from kerbline.operators.sequences import Sample, with_position, with_running_sum
from kerbline.schema import JOURNEY_KEYS

# 2**14 buckets give a standard error of 0.8% in at most 16 KiB per sketch.
_SKETCH_BITS = 14


def compute_fleet_sizes(pings: DataFrame) -> DataFrame:
    """Compute the exact number of distinct ``vehicles`` per operator. Duplicate pings do not affect the result."""
    return pings.groupBy("operator").agg(
        F.count_distinct("vehicle_id").alias("vehicles")
    )


def compute_operator_delays(pings: DataFrame) -> DataFrame:
    """Compute the mean delay per operator from clean pings."""
    return pings.groupBy("operator").agg(F.avg("delay").alias("avg_delay"))


def build_scorecard(pings: DataFrame) -> DataFrame:
    """Summarise pings, vehicles, lines, delay and congestion per operator and day. A null date marks the all-days total.

    The clean pings are pre-aggregated to one row per vehicle, line and day, because the two grouping sets and the two
    distinct counts multiply their input rows.
    """
    vehicle_line_stats = (
        pings.dropna(subset=["service_date", "operator"])
        .groupBy("operator", "service_date", "vehicle_id", "line_id")
        .agg(
            F.count("*").alias("reports"),
            F.count("delay").alias("delays"),
            F.sum("delay").alias("delay_sum"),
            F.count_if(is_congested()).alias("congested"),
        )
    )
    return vehicle_line_stats.groupingSets(
        [["operator", "service_date"], ["operator"]], "operator", "service_date"
    ).agg(
        F.sum("reports").alias("pings"),
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.count_distinct("line_id").alias("active_lines"),
        F.try_divide(F.sum("delay_sum"), F.sum("delays")).alias("avg_delay"),
        (F.sum("congested") / F.sum("reports")).alias("congested_share"),
    )


def _compute_fleet_deltas(
    pings: DataFrame, time_zone: str, timeout_seconds: int, sample: Sample
) -> DataFrame:
    """Sessionise each vehicle's pings, emitting a ``change`` of 1 at each session start and -1 at each session end.

    A session ends after ``timeout_seconds`` of inactivity. A new session also starts when the local date or UTC offset
    changes, so an operator's first ping of a date always starts one.
    """
    vehicle_keys = ("operator", "vehicle_id")
    numbered_pings = with_position(
        pings.select(*vehicle_keys, "ts").dropna(), vehicle_keys, ["ts"], ["ts"], sample
    )
    local_times = {
        "clock": to_local_timestamp("ts", time_zone),
        "next_clock": to_local_timestamp("next_ts", time_zone),
    }
    same_date_and_offset = F.expr("""
        date(next_clock) = date(clock)
        AND next_clock - clock = (unix_seconds(next_ts) - unix_seconds(ts)) * INTERVAL 1 SECOND
    """)
    timeout_ts = F.col("ts") + F.expr(f"INTERVAL {timeout_seconds} SECOND")
    session_bounds = {
        "first": F.when(F.col("position") == 1, F.col("ts")),
        "until": F.when(F.col("ends"), F.least("next_ts", timeout_ts)),
        "again": F.when(F.col("ends"), F.col("next_ts")),
    }
    return (
        numbered_pings.withColumns(local_times)
        .withColumn(
            "ends",
            F.isnull("next_ts")
            | (F.col("next_ts") > timeout_ts)
            | ~same_date_and_offset,
        )
        .withColumns(session_bounds)
        .selectExpr(
            "operator", "stack(3, first, 1, until, -1, again, 1) AS (ts, change)"
        )
        .dropna(subset=["ts"])
    )


def compute_peak_fleet_sizes(
    pings: DataFrame,
    time_zone: str = UTC,
    timeout_seconds: int = 120,
    sample: Sample = None,
) -> DataFrame:
    """Compute the peak number of active vehicles at any ping, and when it first occurred, per operator and local date.

    A vehicle is active for ``timeout_seconds`` after a ping. A peak is always first reached at a session start, so a
    running sum over session starts and ends is enough and no self-join of pings is needed. Duplicate pings do not
    affect the result.
    """
    deltas = _compute_fleet_deltas(pings, time_zone, timeout_seconds, sample)
    peak_ts = F.min(F.struct(-F.col("running_sum"), "ts"))["ts"]
    # Session ends sort before starts at the same timestamp, so the running sum never overshoots the active count.
    return (
        with_running_sum(deltas, ["operator"], ["ts"], "change", sample)
        .filter("change = 1")
        .groupBy(
            "operator",
            to_local_timestamp("ts", time_zone).cast("date").alias("local_date"),
        )
        .agg(F.max("running_sum").alias("peak_vehicles"), peak_ts.alias("peak_ts"))
        .withColumn(
            "peak_local_time",
            F.right(to_local_timestamp("peak_ts", time_zone).cast("string"), F.lit(8)),
        )
    )


def build_fleet_sketches(pings: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of vehicles and journeys per operator and day. Duplicate pings have no effect."""
    has_journey_keys = F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in JOURNEY_KEYS)
    )
    return (
        pings.dropna(subset=["ts", "operator"])
        .groupBy("operator", "service_date")
        .agg(
            F.hll_sketch_agg("vehicle_id", _SKETCH_BITS).alias("vehicles"),
            F.hll_sketch_agg(
                F.when(has_journey_keys, F.xxhash64(*JOURNEY_KEYS)), _SKETCH_BITS
            ).alias("journeys"),
        )
    )


def estimate_fleet_sizes(sketches: DataFrame) -> DataFrame:
    """Estimate vehicle and journey counts per operator and day from sketches. A null date marks the all-days total."""
    return sketches.groupingSets(
        [["operator", "service_date"], ["operator"]], "operator", "service_date"
    ).agg(
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in ("vehicles", "journeys")
        )
    )
