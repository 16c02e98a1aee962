"""Tests for the ping jobs, using small synthetic inputs and hand-computed expected results."""

import math
from functools import partial

import pytest

from kerbline.plans import feed, fleet, journeys, profiles, stops
from kerbline.plans import pings as ping_jobs
from tests.by_hand import assert_rows
from tests.samples import SECONDS_PER_DAY, read_csv_lines, make_ping, make_record

# Great-circle distance spanned by 0.001 degrees.
STEP_METRES = 6_371_000 * math.pi / 180_000


def make_departure_pings(seconds: float, **fields) -> list[tuple]:
    return [
        make_ping(seconds, at_stop=1, **fields),
        make_ping(seconds + 1, at_stop=0, **fields),
    ]


def make_journey_pings(
    journey_id: int, stop_times: list[tuple[float, int]], **fields
) -> list[tuple]:
    """Return one at-stop ping for each ``(seconds, stop_id)`` pair."""
    return [
        make_ping(
            seconds, vehicle_journey_id=journey_id, stop_id=stop_id, at_stop=1, **fields
        )
        for seconds, stop_id in stop_times
    ]


def test_scan_pings_splits_records_on_every_comma(run):
    records = [
        ("a", 1, ""),
        ("a", 2, '"x,y", 0'),
        ("a", 3, make_record(ts="null") + ","),
    ]
    result_df = run(feed.scan_pings, records=records).select(
        "field_count", "ts", "line_id", "direction", "at_stop"
    )
    assert_rows(
        result_df,
        [
            (1, "", None, None, None),
            (3, '"x', 'y"', " 0", None),
            (16, "null", "747", "0", "0"),
        ],
    )


def test_union_days_counts_stored_and_incoming_pings_per_day(run):
    raw_texts = [
        make_record(block_id=""),
        make_record(SECONDS_PER_DAY),
        make_record(ts="?"),
        "cut,short",
    ]
    records = [("a", row_no, text) for row_no, text in enumerate(raw_texts)]
    result_df = run(
        feed.union_days,
        pings=[make_ping(block_id=None), make_ping(), make_ping()],
        records=records,
    )
    assert_rows(result_df, [(1, 3, 1, 2), (2, 0, 1, 1), (None, 0, 1, 1)])


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (ping_jobs.collect_by_line, [(4, "[9, null, 5, 5]"), (1, "[1]")]),
        (ping_jobs.collect_by_line_stop, [(3, "[5, 5, null]"), (1, "[1]")]),
        (
            partial(ping_jobs.collect_line_pages, page_readings=3),
            [(3, "[9, null, 5]"), (2, "[5, 1]")],
        ),
    ],
)
def test_collected_lists_keep_equal_readings_from_distinct_pings(run, job, expected):
    pings = [
        make_ping(20, delay=5),
        make_ping(20, delay=5),
        make_ping(20, delay=5, vehicle_id=2),
        make_ping(20, delay="", at_stop=1),
    ]
    pings += [
        make_ping(0, delay=9, stop_id=""),
        make_ping(SECONDS_PER_DAY, delay=1),
        make_ping(ts=""),
    ]
    assert_rows(
        run(job, pings=pings).selectExpr("pings", "string(readings.delay)"), expected
    )


def test_line_ids_and_category_levels_are_compared_as_raw_strings(run):
    pings = [
        make_ping(0, "a", line_id=text, operator=text)
        for text in ("747", "747", "0747", "null", "", None)
    ]
    expected_counts = {"747": 2, "0747": 1, "null": 1, None: 2}
    assert_rows(
        run(profiles.records_per_line, pings=pings),
        [("a", text, n, 4) for text, n in expected_counts.items()],
    )
    expected_levels = [
        ("direction", "0", 1),
        *(("operator", text, 4) for text in expected_counts),
    ]
    assert_rows(run(profiles.category_levels, pings=pings), expected_levels)


def test_field_quality_report_assigns_each_value_to_one_category(run):
    pings = [
        make_ping(0, "a", delay=text, operator=text)
        for text in ("", None, "null", "NULL", "12.5", " -300 ")
    ]
    result_df = run(profiles.field_quality_report, pings=pings).filter(
        "field IN ('delay', 'operator')"
    )
    assert_rows(
        result_df, [("a", "delay", 2, 1, 2, 1, 6), ("a", "operator", 2, 1, 0, 3, 6)]
    )


def test_ping_time_labels(run):
    result_df = run(
        profiles.ping_time_labels,
        pings=[make_ping(ts=text) for text in ("1.73569E+15", "null", "null", "")],
    )
    assert_rows(
        result_df,
        [
            ("1.73569E+15", 400, "Wed Jan  1 00:06:40 2025", "Wed", "Jan  1"),
            ("null", *[None] * 4),
        ],
    )


def test_summary_statistics_and_correlations_deduplicate_pings(run):
    pings = [
        make_ping(second, delay=delay, lat="")
        for second, delay in ((0, 1), (0, 1), (1, 3))
    ]
    pings += [
        make_ping(2, delay=2, operator="ab", lat=5),
        make_ping(3, delay=99, stop_id="null"),
    ]
    assert_rows(
        run(profiles.describe_pings, pings=pings).filter(
            "field IN ('delay', 'lat', 'operator')"
        ),
        [("delay", 3, 2, 1, 1, 3, None, None), ("lat", 1, 5, None, 5, 5, None, None)]
        + [("operator", 3, None, None, None, None, "RD", "ab")],
    )
    correlations_df = run(profiles.delay_correlations, pings=pings).filter(
        "field IN ('ts', 'delay', 'lat', 'lon')"
    )
    assert_rows(
        correlations_df,
        [("ts", 3, 0.5), ("delay", 3, 1), ("lat", 1, None), ("lon", 3, None)],
    )


def test_scorecard_totals_aggregate_pings_rather_than_daily_rows(run):
    pings = [
        make_ping(0, congestion=1),
        make_ping(9, vehicle_id=2, delay=""),
        make_ping(SECONDS_PER_DAY, line_id=15, delay=40),
        make_ping(operator=""),
    ]
    expected = [
        ("RD", 1, 2, 2, 1, 10, 0.5),
        ("RD", 2, 1, 1, 1, 40, 0),
        ("RD", None, 3, 2, 2, 25, 1 / 3),
    ]
    assert_rows(run(fleet.operator_daily_scorecard, pings=pings), expected)


def test_peak_fleet_uses_half_open_two_minute_window_across_midnight(run):
    vehicle_reports = [
        (0, 1),
        (120, 2),
        (SECONDS_PER_DAY - 10, 1),
        (SECONDS_PER_DAY - 5, 1),
        (SECONDS_PER_DAY + 5, 2),
        (SECONDS_PER_DAY + 114.5, 3),
        (SECONDS_PER_DAY + 115, 4),
    ]
    pings = [
        make_ping(seconds, vehicle_id=vehicle_id)
        for seconds, vehicle_id in vehicle_reports
    ]
    expected_utc = [
        ("RD", 1, 1, 0, "00:00:00"),
        ("RD", 2, 3, SECONDS_PER_DAY + 114.5, "00:01:54"),
    ]
    assert_rows(run(fleet.peak_fleet, pings=pings), expected_utc)
    expected_st_johns = [
        ("RD", 31, 1, 0, "20:30:00"),
        ("RD", 1, 3, SECONDS_PER_DAY + 114.5, "20:31:54"),
    ]
    assert_rows(run(fleet.operator_peak_fleet, pings=pings), expected_st_johns)


def test_stop_location_comes_from_earliest_at_stop_ping(run):
    pings = [
        *make_departure_pings(50, lon=1, lat=2, delay=30),
        *make_departure_pings(90, lon=9, lat=9),
        make_ping(0, line_id=15),
        make_ping(stop_id=8),
    ]
    pings.append(make_ping(20, line_id="", at_stop=1, lon=-3, lat=4, block_id="null"))
    expected_locations = [
        (747, 7, 1, 2, "own"),
        (0, 7, -3, 4, "own"),
        (15, 7, -3, 4, "other_line"),
        (747, 8, None, None, "none"),
    ]
    assert_rows(run(stops.fill_stop_locations, pings=pings), expected_locations)
    assert_rows(
        run(stops.stop_map_points, pings=pings),
        [(747, 7, 1, 2, -3, 1, 2, 4), (0, 7, -3, 4, -3, 1, 2, 4)],
    )
    assert_rows(run(stops.stop_delay_map, pings=pings), [(7, 1, 2, 2, 20)])


def test_busiest_stops_include_duplicate_pings(run):
    pings = [
        make_ping(stop_id=stop, at_stop=1)
        for stop in ["7"] * 1995 + ["8", "08"] * 2 + ["9", "null"]
    ]
    assert_rows(
        run(stops.approx_busiest_stops, pings=[*pings, make_ping()]),
        [(7, 1995, 2000), (8, 4, 2000)],
    )


def test_journey_summary_spans_midnight(run):
    pings = [
        make_ping(SECONDS_PER_DAY - 40, delay="", at_stop=1),
        make_ping(SECONDS_PER_DAY - 20, delay=5, at_stop=1),
        make_ping(SECONDS_PER_DAY, congestion=1, delay=30),
    ]
    pings += [
        make_ping(SECONDS_PER_DAY, delay=25, stop_id=8, at_stop=1),
        make_ping(vehicle_journey_id=""),
    ]
    expected = (
        "2025-01-01",
        747,
        101,
        1,
        SECONDS_PER_DAY - 40,
        SECONDS_PER_DAY,
        4,
        2,
        1,
        5,
        30,
        20,
    )
    assert_rows(run(journeys.journey_summaries, pings=pings), [expected])


def test_segment_travel_times_are_measured_between_arrivals(run):
    pings = [
        *make_journey_pings(1, [(0, 1), (20, 1), (60, 2)]),
        *make_journey_pings(2, [(0, 1)]),
        *make_journey_pings(2, [(91, 2), (99, 3)], delay=40),
    ]
    assert_rows(
        run(journeys.segment_travel_times, pings=pings),
        [(747, 1, 2, 2, 75.5, 15), (747, 2, 3, 1, 8, 0)],
    )


@pytest.mark.parametrize(
    ("stop_lists", "order"),
    [
        ([[1, 2, 3, 4], [3, 4], [3, 4], [3, 4]], [1, 2, 3, 4]),
        ([[9, 8, 7, 6], [9, 6], [9, 6], [9, 7, 6]], [9, 8, 7, 6]),
        ([[5, 2], [2, 7], [7, 1]], [5, 2, 7, 1]),
        ([[3, 1, 2, 3], [3, 1, 2, 3], [2, 3, 1]], [3, 1, 2]),
        ([[1, 2, 3, 4]] * 3 + [[4, 1, 2, 3]], [1, 2, 3, 4]),
    ],
    ids=["starting midway", "skipping stops", "never whole", "a loop", "a stray time"],
)
def test_route_profile_infers_stop_sequence(run, stop_lists, order):
    stop_times = [
        [(60 * position, stop) for position, stop in enumerate(stop_list)]
        for stop_list in stop_lists
    ]
    result_df = run(
        journeys.route_delay_profile,
        pings=[
            ping
            for journey in enumerate(stop_times)
            for ping in make_journey_pings(*journey)
        ],
    )
    assert [row.stop_id for row in result_df.orderBy("position").collect()] == order


def test_route_profile_measures_elapsed_time_from_first_stop(run):
    pings = [
        *make_journey_pings(1, [(0, 1), (60, 2), (100, 3)]),
        *make_journey_pings(2, [(500, 2), (560, 3)], delay=30),
    ]
    expected = [
        (747, 0, 1, 1, 0, 10, 1),
        (747, 0, 2, 2, 60, 20, 2),
        (747, 0, 3, 2, 110, 20, 3),
    ]
    assert_rows(run(journeys.route_delay_profile, pings=pings), expected)


def test_route_profile_follows_travel_order_on_network_data(spark, network_tables):
    route_df = journeys.route_delay_profile(spark, network_tables, lines=[24]).filter(
        "direction = 0"
    )
    position_by_stop = dict(route_df.select("stop_id", "position").collect())
    assert position_by_stop[20] < position_by_stop[22]


def test_daily_distance_rejects_zero_duration_hops_long_gaps_and_gps_jumps(run):
    gps_fixes = [(0, 0), (0, 1), (120, 2), (241, 3), (243, 4), (246, 5)]
    pings = [
        make_ping(seconds, lon=1, lat=steps / 1000) for seconds, steps in gps_fixes
    ]
    result_df = run(
        journeys.vehicle_daily_distance,
        pings=[*pings, make_ping(60, lon=0, lat=0), make_ping(SECONDS_PER_DAY)],
    )
    assert_rows(
        result_df,
        [
            (101, 1, 2, 3, 2 * STEP_METRES, 2 * STEP_METRES / 123),
            (101, 2, 0, 0, 0, None),
        ],
    )


def test_delay_is_attributed_to_state_at_end_of_each_hop(run):
    pings = [
        make_ping(0, delay=0),
        make_ping(20, delay=15, at_stop=1),
        make_ping(50, delay=40, congestion=1),
        make_ping(60, delay=30),
    ]
    pings += [
        make_ping(60, delay=30),
        make_ping(70, delay=34),
        make_ping(SECONDS_PER_DAY, delay=0, at_stop=""),
    ]
    expected = [
        (1, "standing", 1, 20, 15, 0),
        (1, "congested", 1, 30, 25, 0),
        (1, "running", 2, 20, 4, 10),
    ]
    result_df = run(journeys.delay_attribution, pings=pings).drop("line_id")
    assert_rows(result_df, [*expected, (2, "unknown", 1, SECONDS_PER_DAY - 70, 0, 34)])


def test_turnarounds_are_attributed_to_later_line_and_require_non_negative_layover(run):
    # Each trip is (line_id, start_seconds, start_delay, end_seconds, end_delay).
    trips = [
        (1, 0, 0, 100, 40),
        (2, 100, 30, 200, 80),
        (2, 260, 50, 400, 0),
        (3, 399, 0, 500, 7),
        (4, 510, 9, 600, 9),
    ]
    pings = [
        make_ping(seconds, line_id=line_id, vehicle_journey_id=journey_id, delay=delay)
        for journey_id, (line_id, *endpoints) in enumerate(trips)
        for seconds, delay in (endpoints[:2], endpoints[2:])
    ]
    assert_rows(
        run(journeys.knock_on_delays, pings=pings),
        [(2, 2, 30, 60, 40, 0.5), (4, 1, 10, 7, 9, None)],
    )


def test_transfer_waits_include_zero_and_one_hour_boundaries(run):
    feeder_pings = [
        ping
        for journey_id, seconds in enumerate([0, 1, 3601, 3601, 3602])
        for ping in make_journey_pings(journey_id, [(seconds, 7)], line_id=1)
    ]
    result_df = run(
        journeys.transfer_waits,
        pings=[
            *feeder_pings,
            *make_journey_pings(1, [(3590, 7), (3601, 7)], line_id=2),
        ],
    )
    assert_rows(result_df, [(7, 1, 2, 5, 3, 1200, 3600), (7, 2, 1, 1, 1, 11, 11)])


def test_arrival_time_model_is_fitted_on_training_days_only(run):
    train_pings = make_journey_pings(1, [(0, 1), (200, 2), (300, 3)])
    holdout_pings = [
        *make_journey_pings(2, [(SECONDS_PER_DAY, 1), (SECONDS_PER_DAY + 999, 3)]),
        *make_journey_pings(
            3, [(SECONDS_PER_DAY, 5), (SECONDS_PER_DAY + 7, 6)], line_id=15
        ),
    ]
    result_df = run(
        partial(journeys.arrival_time_model, train_days=1),
        pings=train_pings + holdout_pings,
    )
    assert_rows(
        result_df.select(result_df.columns[-5:]),
        [(1, SECONDS_PER_DAY, 3, 999, 300), (5, SECONDS_PER_DAY, 6, 7, 100)],
    )


def test_arrival_time_model_beats_median_baseline_on_network_data(
    spark, network_tables, tmp_path
):
    predictions_df = journeys.arrival_time_model(spark, network_tables, str(tmp_path))
    num_examples, model_error, baseline_error = map(
        float, read_csv_lines(tmp_path / "errors")[0].split(",")
    )
    assert (
        num_examples == predictions_df.filter("predicted_seconds >= 0").count()
        and model_error < 0.6 * baseline_error
    )
