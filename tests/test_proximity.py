"""Compare the grid-based proximity searches with a brute-force pairwise reference."""

import numpy as np
import pytest

from kerbline.functions.geo import EARTH_RADIUS_METRES
from kerbline.operators.proximity import (
    CELL_CAPACITY,
    cluster_sites,
    find_nearest_sites,
)


def generate_positions(rng: np.random.Generator, count: int) -> np.ndarray:
    """Generate positions in a town (with two clusters a few metres wide), across the date line and near the North Pole."""
    town = rng.normal((-33.49, 46.48), 0.002, (count, 2))
    dense_clusters = rng.normal((-33.49, 46.48), 0.00002, (count, 2)) + rng.choice(
        [0, 0.00052], (count, 1)
    ) * (0, 1)
    date_line = rng.normal((180, 0), 0.002, (count, 2))
    date_line[:, 0] = (date_line[:, 0] + 180) % 360 - 180
    pole = np.column_stack(
        [rng.uniform(-180, 180, count), 90 - rng.uniform(0, 0.004, count)]
    )
    return np.vstack([town, dense_clusters, date_line, pole, town[:5]])


def metres(points: np.ndarray, sites: np.ndarray) -> np.ndarray:
    (lon_a, lat_a), (lon_b, lat_b) = np.radians(points.T)[..., None], np.radians(
        sites.T
    )
    haversine = (
        np.sin((lat_b - lat_a) / 2) ** 2
        + np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_METRES * np.arcsin(np.sqrt(haversine))


def make_positions_df(spark, positions: np.ndarray, id_column: str):
    rows = [(row_id, *position) for row_id, position in enumerate(positions.tolist())]
    return spark.createDataFrame(rows, f"{id_column} bigint, lon double, lat double")


@pytest.mark.parametrize(
    "capacity", [CELL_CAPACITY * 4, 8], ids=["whole cells", "divided cells"]
)
def test_nearest_sites_match_brute_force(spark, capacity):
    rng = np.random.default_rng(5)
    sites = generate_positions(rng, 40)
    points = np.vstack([generate_positions(rng, 100), [(10.0, 10.0)]])
    result_df = find_nearest_sites(
        make_positions_df(spark, points, "point"),
        make_positions_df(spark, sites, "site"),
        200,
        capacity,
    )
    for row, distances in zip(
        result_df.orderBy("point").collect(), metres(points, sites), strict=True
    ):
        expected = (
            (distances.argmin(), pytest.approx(distances.min()))
            if distances.min() <= 200
            else (None, None)
        )
        assert (row.site, row.metres) == expected


@pytest.mark.parametrize(
    "capacity", [CELL_CAPACITY, 4], ids=["whole cells", "divided cells"]
)
def test_clusters_match_connected_components(spark, capacity):
    sites = generate_positions(np.random.default_rng(6), 60)
    connected = metres(sites, sites) <= 50
    for _ in range(8):
        connected = connected @ connected
    actual = (
        cluster_sites(make_positions_df(spark, sites, "site"), 50, capacity)
        .orderBy("site")
        .collect()
    )
    assert list(map(tuple, actual)) == [
        (site, row.argmax(), row.sum()) for site, row in enumerate(connected)
    ]
