"""Tests that peak fleet sizes match a brute-force count and rows per task stay bounded. All pings are synthetic."""

import random
from datetime import datetime
from zoneinfo import ZoneInfo

import pytest

from kerbline.operators import cuts
from kerbline.operators.fleet import compute_peak_fleet_sizes
from kerbline.operators.sequences import with_position
from tests.query_plans import sum_metric, get_max_partition_fraction
from tests.samples import NEW_YEAR_EPOCH_SECONDS

TIME_ZONE = "America/St_Johns"
NUM_PINGS = 20_000


def make_typed_pings_df(spark, pings: list[tuple]):
    df = spark.createDataFrame(
        pings, "operator string, vehicle_id bigint, second bigint"
    )
    return df.selectExpr("operator", "vehicle_id", "timestamp_seconds(second) AS ts")


def make_steady_pings_df(spark, vehicles: int):
    return make_typed_pings_df(
        spark,
        [
            ("RD", second % vehicles, NEW_YEAR_EPOCH_SECONDS + second)
            for second in range(NUM_PINGS)
        ],
    )


# In November 2010, DST ended at 00:01 local time, so the local date reverted to the previous day.
@pytest.mark.parametrize("midnight", ["2025-01-02T03:30Z", "2010-11-07T02:30Z"])
def test_peak_fleet_sizes_match_brute_force_count(spark, midnight):
    rng = random.Random(5)
    midnight_ts = int(datetime.fromisoformat(midnight).timestamp())
    pings = [
        (str(operator), rng.randrange(6), midnight_ts + 10 * rng.randint(-30, 30))
        for operator in range(300)
        for _ in range(1 + operator % 30)
    ]
    expected_peaks = {}
    for operator, _, window_end in sorted(pings):
        fleet_size = len(
            {
                vehicle_id
                for ping_operator, vehicle_id, ts in pings
                if ping_operator == operator and window_end - 120 < ts <= window_end
            }
        )
        operator_day = (
            operator,
            datetime.fromtimestamp(window_end, ZoneInfo(TIME_ZONE)).date(),
        )
        expected_peaks[operator_day] = max(
            expected_peaks.get(operator_day, (0, 0)), (fleet_size, -window_end)
        )
    peaks_df = compute_peak_fleet_sizes(make_typed_pings_df(spark, pings), TIME_ZONE)
    actual_df = peaks_df.selectExpr(
        "operator", "local_date", "peak_vehicles", "-unix_seconds(peak_ts)"
    )
    assert sorted(map(tuple, actual_df.collect())) == sorted(
        (*operator_day, *peak) for operator_day, peak in expected_peaks.items()
    )


def test_shuffles_pings_once_then_only_active_interval_endpoints(spark):
    peaks_df = compute_peak_fleet_sizes(make_steady_pings_df(spark, vehicles=20))
    assert peaks_df.toArrow()["peak_vehicles"].to_pylist() == [20]
    assert sum_metric(peaks_df, "Exchange", "shuffleRecordsWritten") < 1.05 * NUM_PINGS


@pytest.mark.parametrize("vehicles", [1, 5_000])
def test_with_position_keeps_partition_size_bounded(spark, monkeypatch, vehicles):
    monkeypatch.setattr(cuts, "ROWS_PER_TASK", 400)
    assert (
        get_max_partition_fraction(
            with_position(make_steady_pings_df(spark, vehicles), ["vehicle_id"], ["ts"])
        )
        * NUM_PINGS
        < 3 * 400
    )
