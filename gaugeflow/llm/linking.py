"""Find connected components under a pairwise predicate within groups, without materializing pairs.

Each task processes a block of bounded size and emits only its spanning forest. A group too large
for one block is hash-partitioned into blocks twice, with different salts, which connects large sets
of duplicates at linear cost. Only members outside the group's largest component are then compared
with all other members, block by block, so no connection is missed.
"""

from collections.abc import Callable
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.batches import Rows, map_rows
from gaugeflow.operators.sizing import broadcast_if_small
from gaugeflow.sources.scratch import materialize

# Takes a member's index within its block and candidate indices; returns the matching candidates.
PairPredicate = Callable[[int, np.ndarray], np.ndarray]


def link_within_groups(
    members: DataFrame,
    predicate_factory: Callable[..., PairPredicate],
    known_edges: DataFrame | None = None,
) -> DataFrame:
    """Return ``node`` and ``root`` (its component's smallest node) for every node with an edge.

    ``members`` has integer ``group`` and ``node`` columns, ``share`` (the fraction of a block the
    member occupies) and payload columns. ``predicate_factory`` receives a block's payload, one
    argument per column. ``known_edges`` adds edges (``node``, ``root``) that skip the predicate.
    """
    members = materialize(members)
    payload_cols = [
        name for name in members.columns if name not in ("group", "node", "share")
    ]
    group_sizes = members.groupBy("group").agg(F.ceil(F.sum("share")).alias("blocks"))
    large_groups = broadcast_if_small(materialize(group_sizes.filter("blocks > 1")))

    edges = _find_spanning_edges(
        _assign_initial_tiles(members, large_groups), payload_cols, predicate_factory
    )
    components = resolve_components(
        edges if known_edges is None else edges.unionByName(known_edges)
    )
    if large_groups.isEmpty():
        return components

    large_group_members = members.join(large_groups, "group", "left_semi").join(
        components, "node", "left"
    )
    labelled = materialize(
        large_group_members.withColumn("label", F.coalesce("root", "node"))
    )
    new_edges = materialize(
        _find_spanning_edges(
            _build_block_pair_tiles(labelled), payload_cols, predicate_factory
        )
    )
    return (
        components
        if new_edges.isEmpty()
        else resolve_components(components.unionByName(new_edges))
    )


def resolve_components(edges: DataFrame) -> DataFrame:
    """Resolve edges (``node``, ``root``) into components, in the format of ``link_within_groups``.

    Each iteration points a node to its grandparent and moves its other edges to the parents of
    their endpoints (Liu and Tarjan, 2019). Parents are computed with partial aggregation and
    materialized before the join, so Spark can split partitions skewed by high-degree parents.
    """
    while True:
        endpoints = edges.select(
            F.greatest("node", "root").alias("node"), F.least("node", "root")
        )
        edges = materialize(
            endpoints.toDF("node", "root").filter("node <> root").distinct()
        )
        with_self_loop = F.stack(F.lit(2), "node", "root", "root", "root").alias(
            "node", "root"
        )
        root_bounds = [F.min("root").alias("parent"), F.max("root").alias("furthest")]
        nodes = materialize(
            edges.select(with_self_loop).groupBy("node").agg(*root_bounds)
        )
        if nodes.filter("parent <> furthest").isEmpty():
            return nodes.select("node", F.col("parent").alias("root"))

        parents = nodes.select("node", "parent")
        edges_with_parents = edges.join(parents, "node").join(
            parents.toDF("root", "above"), "root"
        )
        source_node = F.when(F.col("root") == F.col("parent"), F.col("node")).otherwise(
            F.col("parent")
        )
        edges = edges_with_parents.select(
            source_node.alias("node"), F.col("above").alias("root")
        )


def _assign_initial_tiles(members: DataFrame, large_groups: DataFrame) -> DataFrame:
    """Assign each small group to a single ``tile``, and each member of a large group to two."""
    salted_tiles = [
        2 * F.pmod(F.xxhash64("node", F.lit(salt)), "blocks") + salt for salt in (0, 1)
    ]
    tiles = F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(
        F.array(*salted_tiles)
    )
    with_block_counts = members.join(large_groups, "group", "left")
    return with_block_counts.select(
        "*", F.col("node").alias("label"), F.explode(tiles).alias("tile")
    )


def _build_block_pair_tiles(labelled: DataFrame) -> DataFrame:
    """Build a ``tile`` for each pair of blocks in a group, unless both are in its largest component."""
    component_sizes = labelled.groupBy("group", "label").agg(
        F.sum("share").alias("share")
    )
    layout = component_sizes.groupBy("group").agg(
        F.max_by("label", F.struct("share", "label")).alias("largest"),
        F.ceil(F.max("share")).alias("inner"),
        F.ceil(F.sum("share") - F.max("share")).alias("outer"),
    )
    with_layout = labelled.join(
        broadcast_if_small(materialize(layout.filter("outer > 0"))), "group"
    )

    inner_blocks = F.col("inner")
    outer_blocks = F.col("outer")
    node_hash = F.xxhash64("node")
    in_largest = F.col("label") == F.col("largest")
    block = F.when(
        in_largest, outer_blocks + F.pmod(node_hash, inner_blocks)
    ).otherwise(F.pmod(node_hash, outer_blocks))
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(in_largest, outer_blocks).otherwise(outer_blocks + inner_blocks) - 1,
    )
    block_pairs = with_layout.select(
        "*", block.alias("block"), F.explode(partner_blocks).alias("partner")
    )
    tile = F.least("block", "partner") * (outer_blocks + inner_blocks) + F.greatest(
        "block", "partner"
    )
    return block_pairs.filter("block <> partner").withColumn("tile", tile)


def _find_spanning_edges(
    tiles: DataFrame,
    payload_cols: list[str],
    predicate_factory: Callable[..., PairPredicate],
) -> DataFrame:
    def find_tile_edges(rows: Rows) -> Rows:
        for _, tile in groupby(rows, key=lambda row: row[:2]):
            _, _, labels, *columns = zip(*tile)
            merged = _merge_labels(np.array(labels), predicate_factory(*columns))
            yield from {
                (old, new) for old, new in zip(labels, merged.tolist()) if old != new
            }

    partitioned = tiles.select("group", "tile", "label", *payload_cols).repartition(
        "group", "tile"
    )
    sorted_tiles = partitioned.sortWithinPartitions("group", "tile")
    return map_rows(sorted_tiles, find_tile_edges, "node bigint, root bigint")


def _merge_labels(labels: np.ndarray, predicate: PairPredicate) -> np.ndarray:
    """Assign connected members their smallest label, skipping pairs that are already connected."""
    for member in range(len(labels) - 1):
        candidates = member + 1 + np.flatnonzero(labels[member + 1 :] != labels[member])
        if len(candidates) and len(matches := predicate(member, candidates)):
            labels_to_merge = np.append(labels[matches], labels[member])
            labels[np.isin(labels, labels_to_merge, kind="sort")] = (
                labels_to_merge.min()
            )
    return labels
