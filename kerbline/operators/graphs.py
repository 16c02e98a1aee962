"""Connected components and shortest paths. Each iteration is checkpointed, so losing an executor costs at most one."""

import heapq
import math
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.operators.grouping import join_per_group, with_group_aggregates
from kerbline.session import checkpoint

_MIN_BLOCKS = 4


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    return join_per_group(edges, min_neighbours, ["low"], "left").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        with_group_aggregates(edges, ["high"], least=F.min("low"))
        .select(new_high, "least")
        .toDF("high", "low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    is_unconverged = (F.max("is_high") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("tangled"))
        .where("tangled")
        .isEmpty()
    )


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for undirected pairs ``(a, b)``. The root, a component's smallest node, has no row itself.

    Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    The edge count never grows, and a chain converges in a logarithmic number of iterations.
    """
    edges = checkpoint(
        pairs.where("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)).distinct())
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _assign_blocks(
    links: DataFrame, locality_keys: DataFrame, links_per_block: int
) -> DataFrame:
    """Add a ``block`` ID by range partitioning on the source's ``place``, with up to about ``links_per_block`` links each."""
    links = checkpoint(links)
    num_blocks = links.count() // links_per_block + _MIN_BLOCKS
    keyed_links = join_per_group(
        links, locality_keys.withColumnRenamed("node", "source"), ["source"], "left"
    )
    partitioned = keyed_links.repartitionByRange(
        num_blocks, "place", "source", "target"
    )
    return checkpoint(
        partitioned.select(*links.columns, F.spark_partition_id().alias("block"))
    )


def _relax_blocks(links: DataFrame, known: DataFrame) -> DataFrame:
    """Return improved distances found within each block, starting from nodes whose distance just decreased (``fell``)."""

    def relax(block: pd.DataFrame) -> pd.DataFrame:
        reached = block.dropna(subset="distance")
        frontier = block[block["fell"]]
        distances = dict(zip(reached["source"], reached["distance"], strict=True))
        updates = {}
        heap = sorted(set(zip(frontier["distance"], frontier["source"], strict=True)))
        adjacency = defaultdict(list)
        for source, target, cost in zip(
            block["source"], block["target"], block["cost"], strict=True
        ):
            adjacency[source].append((target, cost))
        while heap:
            distance, node = heapq.heappop(heap)
            for target, cost in adjacency.pop(node, ()):
                if distance + cost < distances.get(target, math.inf):
                    distances[target] = updates[target] = distance + cost
                    heapq.heappush(heap, (distance + cost, target))
        return pd.DataFrame(updates.items(), columns=["node", "distance"])

    links_with_distance = join_per_group(
        links, known.withColumnRenamed("node", "source"), ["source"], "left"
    ).fillna({"fell": False})
    return links_with_distance.groupBy("block").applyInPandas(
        relax, "node bigint, distance double"
    )


def shortest_distances(
    links: DataFrame,
    origins: DataFrame,
    locality_keys: DataFrame,
    links_per_block: int = 100_000,
) -> DataFrame:
    """Return ``(node, distance)`` for every node reachable from an origin over links ``(source, target, cost)``.

    Costs must be non-negative. The links are partitioned into blocks of bounded size. Each iteration runs Dijkstra's
    algorithm within every block and then exchanges the improved distances, so an iteration is needed per block crossing
    rather than per link (Tian et al., "From 'Think Like a Vertex' to 'Think Like a Graph'", 2013). ``locality_keys``
    holds ``(node, place)``, where ``place`` should sort neighbours close together; it affects only the iteration count.
    """
    links = _assign_blocks(links, locality_keys, links_per_block)
    known = checkpoint(
        origins.distinct().select(
            "node", F.lit(0.0).alias("distance"), F.lit(True).alias("fell")
        )
    )
    while not known.where("fell").isEmpty():
        previous = known.select("node", "distance", F.col("distance").alias("earlier"))
        min_distance = F.min("distance")
        known = checkpoint(
            previous.unionByName(_relax_blocks(links, known), allowMissingColumns=True)
            .groupBy("node")
            .agg(
                min_distance.alias("distance"),
                (~min_distance.eqNullSafe(F.min("earlier"))).alias("fell"),
            )
        )
    return known.drop("fell")
