"""Job registry, and the logic to run a job on a source and write its result to an output path."""

import inspect
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kerbline.inputs import Source
from kerbline.plans import (
    congestion,
    delays,
    departures,
    feed,
    fleet,
    forecasts,
    journeys,
    loads,
    pings,
    profiles,
    regressions,
    reports,
    stops,
)
from kerbline.schema import (
    FIELDS,
    JOURNEY_KEYS,
    LINE_DAY_KEYS,
    LINE_FEATURES_SCHEMA,
    LINE_STOP_DAY_KEYS,
    VEHICLE_DAY_KEYS,
    column_names,
)
from kerbline.sources.csv_files import write_csv, write_single_csv
from kerbline.sources.filesystem import FileSystem
from kerbline.streaming import jobs as streams


@dataclass(frozen=True)
class Job:
    """A job function with the sort order and columns of its CSV output (default: unsorted, all columns).

    A job whose rows may be too large to materialize provides a ``stream`` function that writes them incrementally.
    """

    run: Callable[..., DataFrame]
    order: Sequence[str] = ()
    columns: Sequence[str] = ("*",)
    stream: Callable[..., None] | None = None

    @property
    def has_own_output(self) -> bool:
        """Whether the job writes its own tables, models or files instead of only returning a DataFrame."""
        return "output" in inspect.signature(self.run).parameters

    def export(
        self,
        spark: SparkSession,
        source: Source,
        output: str,
        in_parts: bool = False,
        **options
    ) -> None:
        """Run the job and write its result to ``output``.

        Unless the job writes its own output, the path must not exist and the result is written as headerless CSV:
        a single file, or part files if ``in_parts`` is set.
        """
        if self.has_own_output:
            self.run(spark, source, output=output, **options)
            return
        FileSystem(spark).require_absent(output)
        if self.stream:
            self.stream(spark, source, output, in_parts, **options)
            return
        result = self.run(spark, source, **options)
        ordered = result.orderBy(*self.order) if self.order else result
        (write_csv if in_parts else write_single_csv)(
            ordered.select(*self.columns), output
        )


_LINE_KEYS = ("line_id",)
_LINE_STOP_KEYS = ("line_id", "stop_id")
_LINE_ARIMA_KEYS = ("line_id", "p", "d", "q")

JOBS = {
    job.run.__name__: job
    for job in (
        Job(
            feed.scan_pings,
            ("file_name", "row_no"),
            ("file_name", "field_count", *FIELDS),
        ),
        Job(feed.count_operators),
        Job(feed.operator_match_counts, ("file_name",)),
        Job(feed.file_record_counts, ("file_name",)),
        Job(feed.scan_first_days, ("position",)),
        Job(feed.restore_daily_files),
        Job(feed.republish_daily_files),
        Job(feed.union_days, ("service_date",)),
        Job(pings.clean_pings),
        Job(pings.typed_pings),
        Job(pings.operator_pings),
        Job(pings.sql_view),
        Job(pings.sort_by_time),
        Job(pings.collect_by_line, stream=pings.LINE_LIST_SPEC.export),
        Job(pings.collect_by_line_stop, stream=pings.STOP_LIST_SPEC.export),
        Job(pings.collect_line_pages, ("line_id", "page")),
        Job(profiles.active_lines, _LINE_KEYS),
        Job(profiles.records_per_line, ("file_name", "line_id")),
        Job(profiles.category_levels, ("field", "level")),
        Job(profiles.field_quality_report, ("file_name", "field")),
        Job(profiles.ping_time_labels, ("ts", "ts_text")),
        Job(profiles.describe_pings),
        Job(profiles.delay_correlations, ("field",)),
        Job(delays.daily_line_avg_delay, LINE_DAY_KEYS),
        Job(delays.line_avg_delay, ("file_name", "line_id")),
        Job(delays.line_delay_series),
        Job(delays.series_from_delay_report),
        Job(delays.delay_by_weekday_hour, ("line_id", "day_label", "hour_of_day")),
        Job(delays.approx_delay_quantiles, _LINE_KEYS),
        Job(departures.ping_sequence, (*LINE_STOP_DAY_KEYS, "position")),
        Job(departures.adjacent_pairs, (*LINE_STOP_DAY_KEYS, "position")),
        Job(departures.stop_departures, (*_LINE_STOP_KEYS, "ts", "vehicle_id")),
        Job(departures.vehicle_departures, (*_LINE_STOP_KEYS, "vehicle_id", "ts")),
        Job(departures.busy_lines, LINE_DAY_KEYS),
        Job(departures.stop_reaching_delay, LINE_STOP_DAY_KEYS),
        Job(departures.top_busy_lines, ("service_date", "position")),
        Job(departures.stop_headways, LINE_STOP_DAY_KEYS),
        Job(departures.line_punctuality, LINE_DAY_KEYS),
        Job(congestion.congestion_times, ("line_id", "ts")),
        Job(congestion.congestion_episodes, ("line_id", "start_ts")),
        Job(congestion.congestion_hotspots, ("cell_x", "cell_y")),
        Job(fleet.operator_influence, ("operator",)),
        Job(fleet.operator_latency, ("operator",)),
        Job(fleet.operator_adjusted_delay, ("operator",)),
        Job(fleet.operator_daily_scorecard, ("operator", "service_date")),
        Job(fleet.peak_fleet, ("operator", "local_date")),
        Job(fleet.operator_peak_fleet, ("operator", "local_date")),
        Job(fleet.approx_operator_fleet),
        Job(stops.stop_locations, _LINE_STOP_KEYS),
        Job(stops.stop_bounding_box),
        Job(stops.stop_map_points),
        Job(stops.fill_stop_locations, _LINE_STOP_KEYS),
        Job(stops.stop_delay_map, ("stop_id",)),
        Job(stops.match_nearest_stop, ("vehicle_id", "ts")),
        Job(stops.stop_clusters, ("cluster_id", "stop_id")),
        Job(stops.approx_busiest_stops, ("stop_id",)),
        Job(journeys.stop_visits, (*VEHICLE_DAY_KEYS, "visit_no")),
        Job(journeys.journey_summaries, JOURNEY_KEYS),
        Job(journeys.segment_travel_times, ("line_id", "from_stop", "to_stop")),
        Job(journeys.route_delay_profile, ("line_id", "direction", "position")),
        Job(journeys.vehicle_daily_distance, VEHICLE_DAY_KEYS),
        Job(journeys.fastest_stop_times, ("seconds", "stop_id")),
        Job(journeys.shared_stop_delay_correlation, ("line_a", "line_b")),
        Job(journeys.delay_attribution, (*LINE_DAY_KEYS, "state")),
        Job(journeys.knock_on_delays, _LINE_KEYS),
        Job(journeys.transfer_waits, ("stop_id", "from_line", "to_line")),
        Job(journeys.arrival_time_model),
        Job(forecasts.align_series, LINE_DAY_KEYS),
        Job(forecasts.chronological_split, LINE_DAY_KEYS),
        Job(forecasts.rolling_delay_stats, LINE_DAY_KEYS),
        Job(forecasts.delay_anomalies, LINE_DAY_KEYS),
        Job(forecasts.delay_stationarity, ("line_id", "d")),
        Job(forecasts.delay_decomposition, LINE_DAY_KEYS),
        Job(forecasts.delay_acf, ("line_id", "lag")),
        Job(forecasts.delay_pacf, ("line_id", "lag")),
        Job(forecasts.suggest_arima_order, ("line_id", "d")),
        Job(forecasts.naive_forecast, LINE_DAY_KEYS),
        Job(forecasts.forecast_error, _LINE_KEYS),
        Job(forecasts.arima_fit, _LINE_KEYS),
        Job(forecasts.arima_forecast, ("line_id", "step")),
        Job(forecasts.forecast_comparison, _LINE_KEYS),
        Job(forecasts.walk_forward_backtest, ("line_id", "d")),
        Job(forecasts.arima_grid_search, _LINE_ARIMA_KEYS),
        Job(forecasts.arima_likelihood_fit, _LINE_ARIMA_KEYS),
        Job(forecasts.best_arima_forecast, ("line_id", "step")),
        Job(forecasts.forecast_from_pings),
        Job(
            regressions.daily_line_features,
            LINE_DAY_KEYS,
            column_names(LINE_FEATURES_SCHEMA),
        ),
        Job(regressions.reload_feature_file),
        Job(regressions.train_test_split, LINE_DAY_KEYS),
        Job(regressions.linear_regression_fit, _LINE_KEYS),
        Job(regressions.linear_regression_score, LINE_DAY_KEYS),
        Job(regressions.line_regression_holdout, LINE_DAY_KEYS),
        Job(regressions.regression_cross_validation, _LINE_KEYS),
        Job(regressions.regression_from_pings),
        Job(regressions.random_forest_regression, LINE_DAY_KEYS),
        Job(regressions.line_random_forests, LINE_DAY_KEYS),
        Job(regressions.score_saved_forest),
        Job(regressions.score_with_forest),
        Job(regressions.ping_delay_model, LINE_DAY_KEYS),
        Job(regressions.next_day_delay_model),
        Job(loads.ingest_daily_files),
        Job(loads.resume_file_ingest),
        Job(loads.store_pings),
        Job(loads.compact_store, ("service_date",)),
        Job(loads.look_up_lines, ("line_id", "ts", "vehicle_id")),
        Job(loads.line_history_lookup),
        Job(loads.upsert_daily_delays),
        Job(loads.merge_delay_series),
        Job(reports.run_all_reports),
        Job(streams.stream_clean_pings),
        Job(streams.stream_daily_line_delay),
        Job(streams.stream_busy_lines),
        Job(streams.stream_congestion_windows),
        Job(streams.stream_vehicle_status),
    )
}
