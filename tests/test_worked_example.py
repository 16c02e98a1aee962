"""Test batch plans against hand-calculated results for fourteen synthetic records in two daily files."""

from datetime import date

import pytest

from kerbline.plans import feed, fleet, pings, profiles, regressions, stops
from tests.samples import SECONDS_PER_DAY, make_record, write_files

FIRST, SECOND = date(2025, 1, 1), date(2025, 1, 2)
OTHER_BUS = {"vehicle_id": 102, "congestion": 1}
OTHER_LINE = {"line_id": 15, "operator": "SL", "vehicle_id": 201, "stop_id": 9}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    first_day = [
        make_record(0, delay=-10),
        make_record(20, delay=-20, at_stop=1, lon=-33.1),
        make_record(40, delay=-30, at_stop=1, congestion=1),
        make_record(40, delay=-30, at_stop=1, congestion=1),
        make_record(30, delay=40, **OTHER_BUS),
        make_record(60, delay=-40, congestion=1),
        make_record(60, delay=50, **OTHER_BUS),
        make_record(100, delay=-60, stop_id=8, at_stop=1, lon=-33.2),
        make_record(120, delay=999, stop_id="null"),
        make_record(3600, delay=100, at_stop=1, lon=-33.3, **OTHER_LINE),
        make_record(3640, line_id="", journey_pattern_id="null", operator="BQ/RD"),
    ]
    second_day = [
        make_record(SECONDS_PER_DAY, delay=5),
        make_record(ts="1.73578E+15", congestion=1),
        make_record(3620, delay=121, **OTHER_LINE),
    ]
    return write_files(
        tmp_path_factory.mktemp("feed"), {"one.csv": first_day, "two.csv": second_day}
    )


def rows(df) -> set[tuple]:
    return set(map(tuple, df.collect()))


def test_raw_counts(spark, folder):
    assert rows(feed.count_operators(spark, folder)) == {(2, 14, 3)}
    assert rows(feed.operator_match_counts(spark, folder)) == {
        ("one.csv", 11, 10),
        ("two.csv", 3, 2),
    }
    assert rows(profiles.active_lines(spark, folder)) == {("747",), ("15",), (None,)}
    assert (
        pings.operator_pings(spark, folder).count()
        == pings.sql_view(spark, folder).count()
        == 11
    )


def test_cleaning_drops_two_null_marker_records_and_one_duplicate(spark, folder):
    assert pings.clean_pings(spark, folder).count() == 11
    assert (
        pings.sql_view(spark, folder, "SELECT count(*) FROM clean_pings").first()[0]
        == 11
    )


def test_stop_locations_use_first_at_stop_ping(spark, folder):
    assert rows(stops.stop_locations(spark, folder).drop("lat")) == {
        (747, 7, -33.1),
        (747, 8, -33.2),
        (15, 9, -33.3),
    }
    assert rows(stops.stop_bounding_box(spark, folder, lines=[747])) == {
        (-33.2, -33.1, 46.48, 46.48)
    }


def test_operator_influence_and_latency(spark, folder):
    assert rows(fleet.operator_influence(spark, folder)) == {("RD", 2), ("SL", 1)}
    assert rows(fleet.operator_latency(spark, folder)) == {
        ("RD", -55 / 9),
        ("SL", 110.5),
    }


def test_daily_features(spark, folder):
    assert rows(regressions.daily_line_features(spark, folder)) == {
        (747, FIRST, 2, 2, -10.0, "Wed Jan  1 00:00:00 2025"),
        (747, SECOND, 1, 0, 7.5, "Thu Jan  2 00:00:00 2025"),
        (15, FIRST, 0, 1, 110.5, "Wed Jan  1 01:00:00 2025"),
    }
