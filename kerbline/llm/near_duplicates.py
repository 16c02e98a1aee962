"""Near-duplicate document detection using a multi-index Hamming join on b-bit MinHash signatures.

Identical texts are collapsed into one node. Nodes that share an index key are candidates, but candidate pairs are never
materialised: nodes are partitioned into tiles of bounded size, and each task finds the edges within a tile. There are
two passes. The first assigns each node to two tiles with its most likely matches, which connects even a very large
group of duplicates at linear cost. The second covers every pair that shares a key and is not yet connected, so no
edge is lost.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.llm.batches import (
    Columns,
    fingerprint,
    map_partitions,
    map_slices,
    materialise,
    with_unique_id,
    slice_batches,
)
from kerbline.llm.ragged import from_binary, to_binary
from kerbline.llm.signatures import HammingIndex, compute_shingle_sets
from kerbline.llm.tiles import Tile
from kerbline.operators.graphs import connected_components
from kerbline.operators.grouping import join_per_group, with_group_aggregates
from kerbline.session import get_parallelism

BLOCK_SHINGLES = 1 << 19
# Fixed per-node overhead added to its shingle count. It bounds the nodes per block, and therefore the pairs per tile.
_NODE_WEIGHT = 512
_LARGE_COMPONENT_SIZE = 64
_SIGNATURE_SLICE_BYTES = 1 << 18


@dataclass(frozen=True)
class _DedupConfig:
    index: HammingIndex
    similarity: Fraction
    shingle_words: int
    block_shingles: int


def _compute_signatures(documents: DataFrame, config: _DedupConfig) -> DataFrame:
    def compute_batch_signatures(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = compute_shingle_sets(batch["text"], config.shingle_words)
        symbols = config.index.sign(shingles, offsets)
        signatures = to_binary(
            symbols.ravel(), np.arange(len(batch) + 1) * config.index.symbols
        )
        return batch["doc_id"], batch["fingerprint"], np.diff(offsets), signatures

    schema = "doc_id bigint, fingerprint binary, n_shingles bigint, signature binary"
    return map_slices(
        documents.select("doc_id", fingerprint(), "text"),
        "text",
        compute_batch_signatures,
        schema,
    )


def _find_shared_keys(nodes: DataFrame, index: HammingIndex) -> DataFrame:
    """Return ``(key, node)`` for keys shared by multiple nodes, with the ``least`` and ``greatest`` node id per key."""

    def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "signature", _SIGNATURE_SLICE_BYTES):
            keys = index.keys(
                from_binary(batch["signature"])[0].reshape(len(batch), -1)
            )
            yield keys.ravel(), np.repeat(batch["node"].to_numpy(), keys.shape[1])

    # Repartition first: signatures are small but expand to many keys, so one input file would be too much work for a task.
    repartitioned = nodes.select("node", "signature").repartition(
        get_parallelism(nodes.sparkSession), "node"
    )
    keys = map_partitions(repartitioned, generate_keys, "key bigint, node bigint")
    buckets = keys.groupBy("key").agg(
        F.min("node").alias("least"), F.max("node").alias("greatest")
    )
    return keys.join(materialise(buckets.filter("least < greatest"), "buckets"), "key")


def _assign_blocks(nodes: DataFrame, config: _DedupConfig) -> DataFrame:
    """Hash-partition the nodes of each ``group`` into ``n_blocks`` blocks of bounded weight, adding a ``block`` column."""
    group_weight = F.sum(F.col("n_shingles") + _NODE_WEIGHT)
    with_block_counts = with_group_aggregates(
        nodes, ["group"], n_blocks=F.ceil(group_weight / config.block_shingles)
    )
    return with_block_counts.withColumn(
        "block", F.pmod(F.xxhash64("group", "node"), F.col("n_blocks"))
    )


def _build_initial_tiles(candidates: DataFrame, config: _DedupConfig) -> DataFrame:
    """Assign each node to two tiles, grouping once by the minimum and once by the maximum node id in its buckets."""
    group_keys = F.array(
        F.xxhash64("least", F.lit(0)), F.xxhash64("greatest", F.lit(1))
    )
    blocked_nodes = _assign_blocks(
        candidates.withColumn("group", F.explode(group_keys)), config
    )
    return blocked_nodes.withColumn("tile", F.xxhash64("group", "block"))


def _build_remaining_tiles(
    node_roots: DataFrame, shared_keys: DataFrame, config: _DedupConfig
) -> DataFrame:
    """Build tiles that cover every pair of nodes with a shared key but different ``root`` values.

    A large component forms one group, whose nodes need no comparison with each other. Other nodes are grouped by the
    minimum node id in their buckets, so even a large bucket contains few groups. Each node is replicated to one tile
    per block of the groups it must be compared with.
    """
    in_large_component = F.col("component_size") >= _LARGE_COMPONENT_SIZE
    grouped_nodes = with_group_aggregates(
        node_roots, ["root"], component_size=F.count("*")
    ).withColumns(
        {
            "is_connected": in_large_component,
            "group": F.xxhash64(
                in_large_component,
                F.when(in_large_component, F.col("root")).otherwise(F.col("least")),
            ),
        }
    )
    blocked_nodes = materialise(_assign_blocks(grouped_nodes, config), "blocks")
    bucket_members = shared_keys.select("key", "node")
    unresolved_buckets = (
        bucket_members.join(blocked_nodes, "node")
        .groupBy("key")
        .agg(
            (F.min("root") < F.max("root")).alias("is_open"),
            F.collect_set(F.struct("group", "n_blocks")).alias("groups"),
        )
        .filter("is_open")
    )
    groups_to_compare = (
        join_per_group(bucket_members, unresolved_buckets, ["key"])
        .groupBy("node")
        .agg(F.array_distinct(F.flatten(F.collect_set("groups"))).alias("groups"))
    )
    block_key = F.xxhash64("group", "block")
    other_block_key = F.xxhash64("other.group", "other_block")
    return (
        blocked_nodes.join(groups_to_compare, "node")
        .withColumn("other", F.explode("groups"))
        .filter("NOT is_connected OR other.group != group")
        .withColumn(
            "other_block", F.explode(F.sequence(F.lit(0), F.col("other.n_blocks") - 1))
        )
        .withColumn(
            "tile",
            F.xxhash64(
                F.least(block_key, other_block_key),
                F.greatest(block_key, other_block_key),
            ),
        )
    )


def _collect_tile_members(tiled_nodes: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per tile that spans multiple components, with its ``members``."""
    members = F.collect_list(
        F.struct("node", "root", "n_shingles", "signature", *extra_columns)
    ).alias("members")
    tiles = (
        tiled_nodes.repartition("tile")
        .groupBy("tile")
        .agg(members, (F.min("root") < F.max("root")).alias("is_open"))
    )
    return tiles.filter("is_open").drop("is_open")


def _find_duplicate_edges(
    tiled_nodes: DataFrame, candidates: DataFrame, config: _DedupConfig
) -> DataFrame:
    """Return edges ``(a, b)`` between roots. Signatures are compared first, and texts are joined only for close matches."""
    max_distance = config.index.reach(float(config.similarity))

    def iter_tiles(batch: pa.RecordBatch) -> Iterator[Tile]:
        return (
            Tile(members.values, max_distance, config.similarity)
            for members in batch["members"]
        )

    def filter_by_signature(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            members, tile_ids = batch["members"].flatten(), batch["tile"].take(
                batch["members"].value_parent_indices()
            )
            has_match = np.concatenate(
                [tile.has_partner() for tile in iter_tiles(batch)]
            )
            yield [
                column.filter(has_match)
                for column in (tile_ids, members.field("node"), members.field("root"))
            ]

    def verify_by_jaccard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            edges = [
                edge
                for tile, members in zip(
                    iter_tiles(batch), batch["members"], strict=True
                )
                for edge in tile.merge_similar(
                    compute_shingle_sets(
                        members.values.field("text"), config.shingle_words
                    )[0]
                )
            ]
            yield list(np.array(edges, np.int64).reshape(-1, 2).T)

    matched_nodes = map_partitions(
        _collect_tile_members(tiled_nodes),
        filter_by_signature,
        "tile bigint, node bigint, root bigint",
    )
    return map_partitions(
        _collect_tile_members(matched_nodes.join(candidates, "node"), "text"),
        verify_by_jaccard,
        "a bigint, b bigint",
    )


def _merge_components(node_roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Update each node's ``root`` to the minimum root reachable through ``edges``."""
    root_mapping = connected_components(edges).toDF("root", "merged")
    updated_roots = node_roots.join(root_mapping, "root", "left").withColumn(
        "root", F.coalesce("merged", "root")
    )
    return materialise(updated_roots.drop("merged"), "roots")


def _roots(documents: DataFrame, nodes: DataFrame, config: _DedupConfig) -> DataFrame:
    """Return ``(node, root)`` for every node that has an edge. Isolated nodes may also be included."""
    shared_keys = materialise(_find_shared_keys(nodes, config.index), "shared-keys")
    neighbour_bounds = shared_keys.groupBy("node").agg(
        F.min("least").alias("least"), F.max("greatest").alias("greatest")
    )
    texts = documents.select(F.col("doc_id").cast("bigint"), fingerprint(), "text")
    with_texts = join_per_group(
        texts, nodes.join(neighbour_bounds, "node"), ["doc_id", "fingerprint"]
    )
    candidates = materialise(
        with_texts.drop("doc_id", "fingerprint").distinct(), "candidates"
    )

    node_roots = candidates.drop("text").withColumn("root", F.col("node"))
    node_roots = _merge_components(
        node_roots,
        _find_duplicate_edges(
            _build_initial_tiles(node_roots, config), candidates, config
        ),
    )
    edges = _find_duplicate_edges(
        _build_remaining_tiles(node_roots, shared_keys, config), candidates, config
    )
    return _merge_components(node_roots.select("node", "root"), edges)


def _assign_representatives(
    documents: DataFrame, similarity: float, shingle_words: int, block_shingles: int
) -> DataFrame:
    """Return ``(doc_id, fingerprint, n_shingles)`` per row, with its representative's id and fingerprint in ``leader``."""
    index = HammingIndex.for_similarity(similarity)
    config = _DedupConfig(
        index,
        Fraction(similarity).limit_denominator(10**6),
        shingle_words,
        block_shingles,
    )
    signatures = materialise(_compute_signatures(documents, config), "signatures")
    grouped_by_text = signatures.filter("n_shingles > 0").groupBy(
        "fingerprint", "n_shingles", "signature"
    )
    nodes = with_unique_id(
        grouped_by_text.agg(F.min("doc_id").alias("doc_id")), "node", "nodes"
    )

    node_roots = nodes.join(_roots(documents, nodes, config), "node", "left")
    node_roots = node_roots.select(
        "fingerprint", "doc_id", F.coalesce("root", "node").alias("root")
    )
    doc_sort_key = F.struct(
        F.col("doc_id").isNull().alias("lacks_id"), "doc_id", "fingerprint"
    )
    representatives = with_group_aggregates(
        node_roots, ["root"], leader=F.min(doc_sort_key)
    ).select("fingerprint", "leader")
    return signatures.join(representatives, "fingerprint", "left").withColumn(
        "leader", F.coalesce("leader", doc_sort_key)
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: float = 0.8,
    shingle_words: int = 5,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for every row of ``(doc_id, text)``.

    Two texts share an edge if the Jaccard similarity of their shingle sets is greater than or equal to ``similarity``.
    All pairs within the signature radius are guaranteed to be considered, as are pairs just outside it that share a
    key, and edges are verified on the full sets. The false negative rate for a pair exactly at the threshold is at most
    about 1 in 10^8. ``component_id`` is the minimum ``doc_id`` in the connected component, and ``kept`` is true for the
    rows with that id. ``block_shingles`` controls the tile size and does not affect the guarantee.

    A null text or one without words has no shingles and matches nothing. There is no limit on text length. Rows with a
    null id are included, but are kept only if every id in their component is null. Duplicate rows get identical
    results, and sharing an id does not connect different texts. Empty input returns no rows. Other columns are ignored.
    """
    return _assign_representatives(
        documents, similarity, shingle_words, block_shingles
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        "leader.doc_id <=> doc_id AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each component that ``find_near_duplicate_groups`` finds.

    The row with the minimum id is kept. Ties are broken by the hash of the text, then by the hash of the row.
    """
    representatives = _assign_representatives(
        documents, similarity, shingle_words, BLOCK_SHINGLES
    )
    representative_keys = representatives.select(
        F.struct("leader.doc_id", "leader.fingerprint").alias("document")
    ).distinct()
    document_key = F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"), fingerprint()
    )
    dedup_window = Window.partitionBy("document").orderBy(
        F.xxhash64(F.col("given").cast("string"))
    )
    return (
        documents.select(document_key.alias("document"), F.struct("*").alias("given"))
        .withColumn("copy", F.row_number().over(dedup_window))
        .filter("copy = 1")
        .join(materialise(representative_keys, "leaders"), "document")
        .select("given.*")
    )
