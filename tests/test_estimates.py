"""Tests that approximate jobs stay within their error bounds of the exact results."""

import numpy as np
import pytest

from kerbline.plans import fleet, pings
from kerbline.schema import JOURNEY_KEYS


@pytest.fixture(scope="module", params=["awkward_tables", "network_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def clean(spark, tables):
    return (
        pings.typed_pings(spark, tables)
        .drop("ts")
        .toArrow()
        .to_pandas(integer_object_nulls=True)
    )


def test_fleet_estimates_are_within_error_tolerance(spark, tables, clean):
    valid_pdf = clean.dropna(subset=["operator", "service_date"])
    groups = dict(iter(valid_pdf.groupby(["operator", "service_date"])))
    groups |= {
        (operator, None): group for operator, group in valid_pdf.groupby("operator")
    }
    estimates = fleet.approx_operator_fleet(spark, tables).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        group = groups[row.operator, row.service_date]
        assert row.vehicles == pytest.approx(
            group.vehicle_id.nunique(), rel=0.05, abs=2
        )
        assert row.journeys == pytest.approx(
            len(group[list(JOURNEY_KEYS)].dropna().drop_duplicates()), rel=0.05, abs=2
        )
