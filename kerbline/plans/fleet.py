"""Jobs that compare the network's bus operators."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.times import UTC
from kerbline.inputs import Source, load_clean, load_sample, load_valid
from kerbline.models.operator_effects import compute_adjusted_delays
from kerbline.operators import fleet
from kerbline.schema import DELAY_FIELDS
from kerbline.session import resolve_output_path

# Time zone of the standard peak fleet report.
REPORT_TIME_ZONE = "America/St_Johns"


def operator_influence(spark: SparkSession, source: Source) -> DataFrame:
    """Measure each operator's fleet size as its number of distinct vehicles."""
    return fleet.compute_fleet_sizes(load_valid(spark, source))


def operator_latency(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean delay of each operator across the network."""
    pings = load_clean(spark, source, fields=("operator", "delay"))
    return fleet.compute_operator_delays(pings)


def operator_adjusted_delay(spark: SparkSession, source: Source) -> DataFrame:
    """Compare operator delays, controlling for the lines and days each operator runs."""
    return compute_adjusted_delays(
        load_clean(spark, source, fields=(*DELAY_FIELDS, "operator"))
    )


def operator_daily_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Report each operator's fleet, lines, delay and congestion per day, plus an overall row with a null date."""
    pings = load_clean(
        spark,
        source,
        fields=(*DELAY_FIELDS, "operator", "vehicle_id", "congestion", "at_stop"),
    )
    return fleet.build_scorecard(pings)


def peak_fleet(spark: SparkSession, source: Source, time_zone: str = UTC) -> DataFrame:
    """Find each operator's peak number of concurrently active buses and when it occurs, per day in ``time_zone``."""
    return fleet.compute_peak_fleet_sizes(
        load_valid(spark, source), time_zone, sample=load_sample(spark, source)
    )


def operator_peak_fleet(spark: SparkSession, source: Source) -> DataFrame:
    """Run ``peak_fleet`` in the St. John's time zone, for the standard report."""
    return peak_fleet(spark, source, REPORT_TIME_ZONE)


def approx_operator_fleet(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Store a small sketch per operator and day, and use them to estimate daily and overall vehicle and journey counts."""
    path = resolve_output_path(spark, output, "sketches")
    sketches = fleet.build_fleet_sketches(load_valid(spark, source))
    sketches.write.parquet(path)
    return fleet.estimate_fleet_sizes(spark.read.schema(sketches.schema).parquet(path))
