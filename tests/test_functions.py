"""Tests for the parsing, time formatting, geospatial and statistics functions. Invalid values are synthetic."""

import math
import time
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from kerbline.functions.geo import (
    EARTH_RADIUS_METRES,
    haversine_metres,
    has_valid_position,
    grid_cell_index,
)
from kerbline.functions.parsing import (
    blank_to_null,
    blank_to_zero,
    parse_double,
    parse_epoch_micros,
    parse_integer,
)
from kerbline.functions.stats import pearson
from kerbline.functions.times import format_ctime, parse_ctime, utc_date, utc_hour


def evaluate(spark, expression, inputs, data_type="string") -> dict:
    df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
    return dict(df.select("value", expression).collect())


def test_parse_integer_accepts_only_optional_sign_and_ascii_digits(spark):
    valid_cases = {
        "747": 747,
        "0747": 747,
        "+5": 5,
        " -5\t": -5,
        "\x0b1\n": 1,
        "2147483647": 2**31 - 1,
        "0" * 99: 0,
    }
    invalid_inputs = [
        None,
        "",
        " ",
        "null",
        "12.5",
        "1e3",
        "- 5",
        "1 2",
        "５",
        "5\x00",
        "\u00a05",
        "2147483648",
        "9" * 9000,
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert evaluate(spark, parse_integer("value", "int"), expected) == expected


def test_parse_double_accepts_only_finite_decimals(spark):
    valid_cases = {
        "-33.49": -33.49,
        "5.": 5.0,
        ".5": 0.5,
        " +1e2 ": 100.0,
        "999": 999.0,
        "1e-999": 0.0,
    }
    invalid_inputs = [
        None,
        "",
        ".",
        "NaN",
        "Infinity",
        "1e999",
        "9" * 400 + ".0",
        "1.5f",
        "0x1p3",
        "46.4°",
        "1e",
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert evaluate(spark, parse_double("value"), expected) == expected


def test_parse_epoch_micros_preserves_precision_within_valid_range(spark):
    valid_cases = {
        "1735689600000001": 1735689600000001,
        "1.73569E+15": 1735690000000000,
        "7.9": 7,
        "0": 0,
        "-0": 0,
    }
    invalid_inputs = ["9E15", "9" + "0" * 15, "-0.5", "1e999"]
    expected = (
        valid_cases
        | {"8999999999999999": 9 * 10**15 - 1}
        | dict.fromkeys(invalid_inputs)
    )
    assert (
        evaluate(spark, F.unix_micros(parse_epoch_micros("value")), expected)
        == expected
    )


def test_blank_to_null_and_blank_to_zero(spark):
    assert evaluate(spark, blank_to_null("value"), ["", None, " "]) == {
        "": None,
        None: None,
        " ": " ",
    }
    assert evaluate(spark, blank_to_zero("value"), ["", None, "7"]) == {
        "": "0",
        None: "0",
        "7": "7",
    }


def test_time_functions_match_standard_library_in_utc(spark):
    epoch_seconds = [0, 951_868_799, 1_735_689_599, 1_735_689_600, 8_999_999_999]
    epoch_seconds += range(1_700_000_000, 1_740_000_000, 999_983)
    ts = F.timestamp_micros(F.col("value") * 1_000_000 + 999_999)
    time_fields = F.struct(
        format_ctime(ts),
        utc_date(ts),
        utc_hour(ts),
        F.unix_seconds(parse_ctime(format_ctime(ts))),
    )
    for second, actual in evaluate(spark, time_fields, epoch_seconds, "bigint").items():
        expected_dt = datetime.fromtimestamp(second, UTC)
        assert tuple(actual) == (
            time.asctime(time.gmtime(second)),
            expected_dt.date(),
            expected_dt.hour,
            second,
        )


@pytest.mark.parametrize("policy", ["CORRECTED", "EXCEPTION"])
def test_parse_ctime_returns_null_for_invalid_timestamps(spark, spark_settings, policy):
    spark_settings({"spark.sql.legacy.timeParserPolicy": policy})
    valid_inputs = [
        "Sun Dec  1 05:36:40 2024",
        "Sun Dec 1 05:36:40 2024",
        "Fri   Dec 01  05:36:40  2024",
    ]
    invalid_inputs = [
        None,
        "null",
        "Dec-01",
        "Sun Dec 32 05:36:40 2024",
        "Sun Nov 31 05:36:40 2024",
    ]
    invalid_inputs += [
        "Sun DEC  1 05:36:40 2024",
        "Sun Dec  1 5:36:40 2024",
        "Sun Dec  1 05:36:40 2024\n",
    ]
    expected = dict.fromkeys(valid_inputs, 1_733_031_400) | dict.fromkeys(
        invalid_inputs
    )
    assert (
        evaluate(spark, F.unix_seconds(parse_ctime(F.col("value"))), expected)
        == expected
    )


def test_haversine_returns_great_circle_distance(spark):
    degrees_apart = {
        (0.0, 1.0, 0.0, 2.0): 1,
        (179.5, 0.0, -179.5, 0.0): 1,
        (10.0, 30.0, -170.0, -30.0): 180,
    }
    df = spark.createDataFrame(
        [*degrees_apart, (1.0, 1.0, None, None)],
        "a double, b double, c double, d double",
    )
    *distances, null_distance = (
        row[0] for row in df.select(haversine_metres(*"abcd")).collect()
    )
    assert distances == pytest.approx(
        [math.radians(angle) * EARTH_RADIUS_METRES for angle in degrees_apart.values()]
    )
    assert null_distance is None


def test_has_valid_position_rejects_origin_out_of_range_and_null(spark):
    positions = [
        (0.0, 1.0),
        (-180.0, 90.0),
        (0.0, 0.0),
        (180.1, 1.0),
        (1.0, -90.1),
        (None, 1.0),
    ]
    valid_df = spark.createDataFrame(positions, "lon double, lat double").filter(
        has_valid_position()
    )
    assert [tuple(row) for row in valid_df.collect()] == positions[:2]


def test_grid_cell_index_rounds_half_away_from_zero_then_floors(spark):
    expected = {
        0.0019994: 0,
        0.0019995: 1,
        -0.0000004: 0,
        -0.0000005: -1,
        -0.002: -1,
        -0.0020005: -2,
        180.0: 90_000,
    }
    assert (
        evaluate(spark, grid_cell_index("value", 2_000), expected, "double") == expected
    )


def test_pearson_is_null_for_constant_column_across_partitions(spark):
    df = spark.range(0, 1_000, numPartitions=7).selectExpr(
        "id", "0.1D AS constant", "-3 * id AS falling"
    )
    assert tuple(
        df.agg(pearson("id", "constant"), pearson("id", "falling")).first()
    ) == (None, pytest.approx(-1))
