import math
import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from kerbline.operators import graphs
from kerbline.operators.graphs import connected_components, shortest_distances
from kerbline.operators.network import find_lines_sharing_stops
from kerbline.plans.journeys import fastest_stop_times
from tests.samples import make_ping, write_tables


def test_connected_components_handles_long_chain_star_and_cycles(spark):
    chain = random.Random(1).sample(range(1_000, 1_300), 300)
    edges = [
        *pairwise(chain),
        *((99, leaf) for leaf in range(-20, 20)),
        (500, 500),
        (601, 600),
        (600, 601),
    ]
    roots = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    ).collect()
    expected = (
        dict.fromkeys(range(1_001, 1_300), 1_000)
        | dict.fromkeys([*range(-19, 20), 99], -20)
        | {601: 600}
    )
    assert sorted(map(tuple, roots)) == sorted(expected.items())


def bellman_ford(edges: list[tuple], origins: list[int]) -> dict[int, float]:
    distances = dict.fromkeys(origins, 0.0)
    for source, target, cost in edges * len(edges):
        if source in distances:
            distances[target] = min(
                distances.get(target, math.inf), distances[source] + cost
            )
    return distances


@pytest.mark.parametrize(
    "block_links", [1_000, 40], ids=["fewest blocks", "small blocks"]
)
def test_shortest_distances_match_bellman_ford(spark, block_links):
    rng, base_node_id = random.Random(2), 2**62
    routes = [rng.sample(range(base_node_id, base_node_id + 120), 25) for _ in range(6)]
    edges = [
        (*edge, rng.randint(0, 9) / 2) for stops in routes for edge in pairwise(stops)
    ]
    edges.append((1, routes[0][0], 1.0))
    origins = [routes[0][0], routes[0][0], 2]
    distances_df = shortest_distances(
        spark.createDataFrame(edges, "source bigint, target bigint, cost double"),
        spark.createDataFrame([(origin,) for origin in origins], "node bigint"),
        spark.createDataFrame(
            list(zip(routes[0], range(25), strict=True)), "node bigint, place int"
        ),
        block_links,
    )
    assert sorted(map(tuple, distances_df.collect())) == sorted(
        bellman_ford(edges, origins).items()
    )


def test_shortest_path_search_splits_small_network_into_multiple_blocks(
    spark, tmp_path, monkeypatch
):
    seen_blocks = set()
    original_relax_blocks = graphs._relax_blocks

    def spy_relax_blocks(edges_df, distances_df):
        seen_blocks.update(row.block for row in edges_df.collect())
        return original_relax_blocks(edges_df, distances_df)

    monkeypatch.setattr(graphs, "_relax_blocks", spy_relax_blocks)
    feeder_pings = [
        make_ping(60 * stop, line_id=15, stop_id=stop, at_stop=1, lon=stop / 100)
        for stop in range(1, 8)
    ]
    tables = write_tables(
        tmp_path, pings=[make_ping(stop_id=1, at_stop=1, lon=0.01), *feeder_pings]
    )
    assert sorted(fastest_stop_times(spark, tables).collect()) == [
        (stop, 60.0 * (stop - 1)) for stop in range(1, 8)
    ]
    assert len(seen_blocks) > 1


def test_line_pairs_are_counted_once_per_shared_stop_when_tiled(spark):
    lines_by_stop = {1: range(40), 2: range(35, 45), 3: [7], 4: [7, 8]}
    rows = [(line, stop) for stop, lines in lines_by_stop.items() for line in lines]
    actual = find_lines_sharing_stops(
        spark.createDataFrame(rows, "line_id bigint, stop_id bigint"), tile_lines=6
    ).collect()
    expected = Counter(
        pair for lines in lines_by_stop.values() for pair in combinations(lines, 2)
    )
    assert sorted(map(tuple, actual)) == sorted(
        (*pair, count) for pair, count in expected.items()
    )
