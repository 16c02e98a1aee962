"""Exact nearest-neighbour search and single-linkage clustering of *sites*, which are rows ``(site, lon, lat)``.

Both are equi-joins on the cells of a cubic grid in Earth-centred (ECEF) coordinates. Euclidean distance is a lower
bound on great-circle distance, so cells beyond the search radius can be pruned without scanning their sites. Points are
only compared with the sites of sparse cells. Dense cells are subdivided recursively, and subcells that cannot contain
a site nearer than the best candidate so far are pruned, so a hotspot never causes an all-pairs comparison.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.geo import ecef_columns, haversine_metres
from kerbline.operators.graphs import connected_components
from kerbline.operators.grouping import (
    join_per_group,
    min_per_group,
    with_group_aggregates,
)
from kerbline.session import checkpoint

# Cells with more sites than this are subdivided, not truncated.
CELL_CAPACITY = 64
_AXES = ("x", "y", "z")
# A power of two, so that subcells nest exactly in floating point.
_DIVISIONS = 4
# Padding for distance bounds, larger than their rounding error. Cells this small are not subdivided further.
_TOLERANCE_METRES = 1e-6


def _grid_cell(cell_size: float) -> Column:
    """Return the grid cell that contains a row's point."""
    return F.struct(*(F.floor(F.col(axis) / cell_size).alias(axis) for axis in _AXES))


def _metres_to_cell(cell_size: float) -> Column:
    """Return the Euclidean distance from a row's point to the nearest point of its ``cell``."""
    gaps = (
        F.abs(F.col(axis) - (F.col("cell")[axis] + 0.5) * cell_size) - cell_size / 2
        for axis in _AXES
    )
    return F.sqrt(sum(F.pow(F.greatest(gap, F.lit(0.0)), 2) for gap in gaps))


def _metres_to_site() -> Column:
    return haversine_metres("lon", "lat", "spot.lon", "spot.lat")


def _deduplicate_positions(sites: DataFrame) -> DataFrame:
    """Return one row per distinct position, keeping the smallest site id."""
    return (
        sites.groupBy("lon", "lat")
        .agg(F.min("site").alias("site"))
        .withColumns(ecef_columns())
    )


def _explode_neighbour_cells(points: DataFrame, radius: float) -> DataFrame:
    """Pair each point with every ``cell`` of size ``2 * radius`` within its ``reach``, normally at most eight."""
    cell_size = 2 * radius
    padded_radius = radius + _TOLERANCE_METRES
    queries = points
    for axis in _AXES:
        span = F.sequence(
            F.floor((F.col(axis) - padded_radius) / cell_size),
            F.floor((F.col(axis) + padded_radius) / cell_size),
        )
        queries = queries.withColumn(f"cell_{axis}", F.explode(span))
    cell = F.struct(*(F.col(f"cell_{axis}").alias(axis) for axis in _AXES))
    queries = queries.select(
        *points.columns, cell.alias("cell"), F.lit(padded_radius).alias("reach")
    )
    return queries.filter(_metres_to_cell(cell_size) <= padded_radius)


def _descend_to_subcells(
    queries: DataFrame, sites: DataFrame, cell_size: float
) -> DataFrame:
    """Expand each query to the non-empty subcells within ``reach``, adding each subcell's smallest site as ``spot``."""
    subcells = sites.groupBy(
        _grid_cell(cell_size).alias("cell"),
        _grid_cell(cell_size / _DIVISIONS).alias("part"),
    ).agg(F.min(F.struct("site", "lon", "lat")).alias("spot"))
    subcell_queries = (
        queries.join(subcells, "cell").drop("cell").withColumnRenamed("part", "cell")
    )
    return subcell_queries.filter(
        _metres_to_cell(cell_size / _DIVISIONS) <= F.col("reach")
    )


def _find_candidates(
    queries: DataFrame,
    keys: Sequence[str],
    sites: DataFrame,
    cell_size: float,
    capacity: int,
) -> DataFrame:
    """Return ``(*keys, site, metres)`` candidates from each query's cells, including the nearest site within reach."""
    candidate_dfs = []
    while True:
        limit = capacity if cell_size > _TOLERANCE_METRES else float("inf")
        sites = sites.withColumn("cell", _grid_cell(cell_size))
        dense_cells = sites.groupBy("cell").count().filter(F.col("count") > limit)
        is_last_level = dense_cells.isEmpty()
        sparse_sites = (
            sites
            if is_last_level
            else join_per_group(sites, dense_cells, ["cell"], "left_anti")
        )
        pairs = queries.join(
            sparse_sites.select("cell", F.struct("site", "lon", "lat").alias("spot")),
            "cell",
        )
        candidate_dfs.append(
            pairs.select(*keys, "spot.site", _metres_to_site().alias("metres"))
        )
        if is_last_level:
            return reduce(DataFrame.union, candidate_dfs)
        sites = checkpoint(
            join_per_group(sites, dense_cells, ["cell"], "left_semi").drop("cell")
        )
        upper_bound = (
            F.min(_metres_to_site()).over(Window.partitionBy(*keys)) + _TOLERANCE_METRES
        )
        subcell_queries = _descend_to_subcells(queries, sites, cell_size).withColumn(
            "reach", F.least("reach", upper_bound)
        )
        cell_size /= _DIVISIONS
        queries = checkpoint(
            subcell_queries.filter(_metres_to_cell(cell_size) <= F.col("reach")).drop(
                "spot"
            )
        )


def find_nearest_sites(
    points: DataFrame, sites: DataFrame, radius: float, capacity: int = CELL_CAPACITY
) -> DataFrame:
    """Add the nearest ``site`` within ``radius`` metres and its distance in ``metres``, or nulls, to each point.

    Ties are broken by the smallest site id. Each distinct position is searched once.
    """
    coord_keys = ["lon", "lat"]
    points = checkpoint(points)
    unique_sites = checkpoint(_deduplicate_positions(sites))
    queries = _explode_neighbour_cells(
        points.select(*coord_keys).distinct().withColumns(ecef_columns()), radius
    )
    in_range = _find_candidates(
        queries, coord_keys, unique_sites, 2 * radius, capacity
    ).filter(F.col("metres") <= radius)
    nearest = min_per_group(in_range, coord_keys, ("metres", "site"))
    return join_per_group(points, nearest, coord_keys, "left").select(
        *points.columns, "site", "metres"
    )


def cluster_sites(
    sites: DataFrame, radius: float, capacity: int = CELL_CAPACITY
) -> DataFrame:
    """Return ``(site, cluster_id, cluster_size)`` from single-linkage clustering with a ``radius``-metre threshold.

    The sites in a cell of size ``radius / 2`` are all within range of each other, so each cell collapses to one graph
    node, identified by its smallest site id. Two nodes share an edge if a site in one is in range of a site in the other.
    """
    cell_size = 2 * radius / _DIVISIONS
    gridded = sites.withColumns(ecef_columns()).withColumn(
        "cell", _grid_cell(cell_size)
    )
    members = checkpoint(
        with_group_aggregates(gridded, ["cell"], node=F.min("site")).drop("cell")
    )
    unique_sites = members.groupBy("node", "lon", "lat", *_AXES).agg(
        F.min("site").alias("site")
    )
    queries = (
        _descend_to_subcells(
            _explode_neighbour_cells(unique_sites.drop("site"), radius),
            unique_sites,
            2 * radius,
        )
        .withColumn("other", F.col("spot.site"))
        .filter(F.col("node") < F.col("other"))
        .drop("spot")
    )
    candidates = _find_candidates(
        queries, ("lon", "lat", "node", "other"), unique_sites, cell_size, capacity
    )
    roots = connected_components(
        candidates.filter(F.col("metres") <= radius).selectExpr(
            "node AS a", "other AS b"
        )
    )
    clustered = members.join(roots, "node", "left").select(
        "site", F.coalesce("root", "node").alias("cluster_id")
    )
    return with_group_aggregates(clustered, ["cluster_id"], cluster_size=F.count("*"))
