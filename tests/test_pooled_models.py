"""Tests for the models pooled across all lines: operator effects and next-day delay forecasts."""

import random
from datetime import date

import numpy as np
import pandas as pd
import pytest

from kerbline.inputs import load_clean
from kerbline.models.operator_effects import compute_adjusted_delays
from kerbline.plans import fleet, regressions
from tests.by_hand import assert_rows
from tests.samples import SECONDS_PER_DAY, read_csv_lines, format_first_seen, make_ping


def test_adjusted_operator_delay_controls_for_line_effects(run):
    observations = [
        (1, "A", 100),
        (1, "A", 100),
        (1, "A", 100),
        (1, "B", 120),
        (2, "B", 10),
        (2, "B", 10),
        (3, "alone", 50),
    ]
    pings = [
        make_ping(second, line_id=line_id, operator=operator, delay=delay)
        for second, (line_id, operator, delay) in enumerate(observations)
    ]
    pings += [
        pings[0],
        make_ping(9, operator=None),
        make_ping(SECONDS_PER_DAY, delay=None),
        make_ping(ts="", operator="untimed"),
    ]
    expected = [("A", 3, 100, 60), ("B", 3, 140 / 3, 80), ("alone", 1, 50, 70)]
    assert_rows(run(fleet.operator_adjusted_delay, pings=pings), expected)


@pytest.mark.parametrize(
    ("tables", "max_dense_operators"),
    [("awkward", 99), ("two cities", 99), ("two cities", 0)],
)
def test_operator_effects_match_minimum_norm_least_squares(
    spark, run, awkward_tables, tables, max_dense_operators
):
    rng = random.Random(1)
    two_city_pings = [
        make_ping(
            i * 600,
            line_id=i % 6,
            operator=rng.choice(["AAB", "BC", "XY"][i % 3]),
            delay=rng.randint(0, 99),
        )
        for i in range(400)
    ]
    clean_df = (
        load_clean(spark, awkward_tables)
        if tables == "awkward"
        else run(load_clean, pings=two_city_pings)
    )
    pings_pdf = (
        clean_df.select("line_id", "service_date", "operator", "delay")
        .dropna()
        .toPandas()
    )
    dummies = pd.get_dummies(pings_pdf.operator, dtype=float)
    group_keys = [pings_pdf.line_id, pings_pdf.service_date]
    x, y = (
        values - values.groupby(group_keys).transform("mean")
        for values in (dummies, pings_pdf.delay)
    )
    scale = np.sqrt(dummies.sum())
    expected = (
        pings_pdf.delay.mean() + np.linalg.lstsq(x / scale, y, rcond=1e-9)[0] / scale
    )
    actual = dict(
        compute_adjusted_delays(clean_df, max_dense_operators)
        .select("operator", "adjusted_delay")
        .collect()
    )
    assert actual == pytest.approx(expected.to_dict(), rel=1e-8)


def make_weekly_seasonal_rows(lines: int = 40) -> list[tuple]:
    rng = random.Random(2)
    return [
        (
            line,
            0,
            0,
            10.0 * line + 50 * (day % 7 == 3) + rng.gauss(0, 1),
            format_first_seen(day),
        )
        for line in range(lines)
        for day in range(30)
    ]


def test_forecast_learns_weekly_seasonality_without_future_data_leakage(run):
    rows = make_weekly_seasonal_rows()
    predictions = (
        run(regressions.next_day_delay_model, features=rows)
        .toPandas()
        .set_index(["line_id", "service_date"])
    )
    assert len(predictions) == 40 * 9 and predictions.avg_delay.isna().sum() == 40
    assert (predictions.prediction - predictions.avg_delay).abs().max() < 5

    perturbed_rows = [
        (*row[:3], -999.0, row[4]) if i % 30 >= 25 else row
        for i, row in enumerate(rows)
    ]
    early_predictions = run(
        regressions.next_day_delay_model, features=perturbed_rows
    ).where(f"service_date <= '{date(2024, 12, 26)}'")
    early_predictions = early_predictions.toPandas().set_index(
        ["line_id", "service_date"]
    )
    assert len(early_predictions) == 40 * 4 and list(
        early_predictions.prediction
    ) == pytest.approx(list(predictions.prediction[early_predictions.index]))


def test_forecast_handles_short_histories_gaps_and_extreme_delays(run):
    def forecast(spark, source):
        return regressions.next_day_delay_model(spark, source, train_days=2)

    def make_feature_rows(*observations: tuple) -> list[tuple]:
        return [
            (line, 0, 0, delay, format_first_seen(day))
            for line, day, delay in observations
        ]

    untrained_df = run(
        forecast,
        features=make_feature_rows((1, 0, 5.0), (2, 1, 6.0), (2, 7, 8.0), (3, 9, 1.0)),
    )
    assert_rows(
        untrained_df,
        [
            (1, 2, None, 5, None),
            (2, 8, 8, 6, None),
            (2, 9, None, 8, None),
            (3, 11, None, 1, None),
        ],
    )
    extreme_df = run(
        forecast,
        features=make_feature_rows(
            (1, 0, 1.7e308), (1, 1, -1.7e308), (1, 2, 1.7e308), (2, 2, 0.0)
        ),
    )
    assert np.isfinite(extreme_df.toPandas().prediction).tolist() == [True] * 3


def test_forecast_beats_previous_day_baseline_on_network_data(
    spark, network_tables, tmp_path
):
    predictions = (
        regressions.next_day_delay_model(spark, network_tables, str(tmp_path))
        .dropna()
        .toPandas()
    )
    rmses = [
        np.sqrt(np.mean((predictions[column] - predictions.avg_delay) ** 2))
        for column in ("prediction", "previous_delay")
    ]
    assert rmses[0] ** 2 < 0.9 * rmses[1] ** 2
    (reported_metrics,) = read_csv_lines(tmp_path / "errors")
    assert list(map(float, reported_metrics.split(","))) == pytest.approx(
        [len(predictions), *rmses]
    )
