"""Jobs that analyse vehicle journeys and the stop network derived from them."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.inputs import LineIds, Source, load_clean, load_sample, load_valid
from kerbline.models import arrival_times
from kerbline.operators import journeys, network, routes, transfers
from kerbline.operators.series import TRAIN_POINTS
from kerbline.schema import DELAY_FIELDS, JOURNEY_KEYS, STOP_FIELDS
from kerbline.session import resolve_output_path
from kerbline.sources.csv_files import write_csv


def stop_visits(spark: SparkSession, source: Source) -> DataFrame:
    """Group each vehicle's at-stop pings into stop visits, with dwell time and arrival and departure delays."""
    pings = load_clean(spark, source, fields=STOP_FIELDS)
    return journeys.find_stop_visits(pings, load_sample(spark, source))


def journey_summaries(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise every journey's time range, stops served, congestion and delays."""
    pings = load_clean(
        spark,
        source,
        fields=(*JOURNEY_KEYS, "ts", "delay", "stop_id", "at_stop", "congestion"),
    )
    return journeys.summarise_journeys(pings)


def segment_travel_times(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the travel time and added delay between consecutively served stops, to show where lines lose time."""
    return journeys.compute_segment_times(
        load_valid(spark, source), load_sample(spark, source)
    )


def route_delay_profile(
    spark: SparkSession, source: Source, lines: LineIds = None
) -> DataFrame:
    """List each line's stops in route order, and show how delay accumulates along the route."""
    return routes.build_route_profiles(
        load_valid(spark, source, lines), load_sample(spark, source, lines)
    )


def vehicle_daily_distance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute every vehicle's daily distance and mean speed, excluding GPS jumps and reporting gaps."""
    pings = load_clean(spark, source, fields=("ts", "vehicle_id", "lon", "lat"))
    return journeys.compute_daily_distances(pings, sample=load_sample(spark, source))


def fastest_stop_times(
    spark: SparkSession, source: Source, origin_line: int = 747
) -> DataFrame:
    """Compute the shortest in-vehicle time from one line's stops to every stop in the network, over observed links."""
    return network.compute_shortest_travel_times(load_valid(spark, source), origin_line)


def shared_stop_delay_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Correlate the daily delays of lines that share stops."""
    pings = load_clean(spark, source, fields=(*DELAY_FIELDS, "stop_id"))
    return network.compute_shared_stop_correlations(pings)


def delay_attribution(
    spark: SparkSession, source: Source, lines: LineIds = None
) -> DataFrame:
    """Compute the delay each line gains and recovers per day at stops, in congestion and in free-flowing traffic."""
    pings = load_clean(
        spark, source, lines, (*JOURNEY_KEYS, "ts", "delay", "at_stop", "congestion")
    )
    return journeys.compute_delay_by_state(pings, load_sample(spark, source, lines))


def knock_on_delays(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the delay each line's buses carry over from their previous journey, and their layover time."""
    return journeys.compute_turnarounds(
        load_valid(spark, source), load_sample(spark, source)
    )


def transfer_waits(
    spark: SparkSession, source: Source, max_wait_seconds: int = 3_600
) -> DataFrame:
    """Measure how often passengers can transfer between lines at each shared stop, and how long they wait."""
    return transfers.compute_transfer_waits(load_valid(spark, source), max_wait_seconds)


def arrival_time_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    train_days: int = TRAIN_POINTS,
) -> DataFrame:
    """Predict a bus's remaining travel time from each stop to its last stop, for the days after the training period.

    Writes the Parquet table ``predictions``, and the CSV directory ``errors`` with the prediction count and the mean
    absolute error of the model and of the training-median baseline.
    """
    output_dir = resolve_output_path(spark, output, "arrivals")
    predictions = arrival_times.predict_holdout(
        arrival_times.to_examples(load_valid(spark, source), train_days)
    )
    predictions.write.parquet(f"{output_dir}/predictions")
    saved_predictions = spark.read.schema(predictions.schema).parquet(
        f"{output_dir}/predictions"
    )
    write_csv(
        arrival_times.compute_mean_absolute_errors(saved_predictions),
        f"{output_dir}/errors",
    )
    return saved_predictions.drop("median_seconds")
