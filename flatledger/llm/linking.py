"""Connected components of a graph whose edges are found by comparing nodes within groups.

Candidate pairs are never materialized. Each task processes a *tile* of bounded size and emits one
edge per node, enough to span its components. An oversized group is hash-partitioned into tiles with
a few nodes replicated to all of them, which connects a group of duplicates in linear time. Only the
residual nodes still outside their group's largest component are then compared with all other
members, tile by tile. No edge that would change a component is missed.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from flatledger.llm.tasks import Batches, iter_groups, map_batches
from flatledger.operators.components import connected_components
from flatledger.sources.scratch import materialize

# Builds a predicate for a tile that tests which candidate rows are linked to a given row.
type Comparer = Callable[[pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]]
# Returns a subset of the given nodes that are guaranteed to have no edge to any of the others.
type Loners = Callable[[DataFrame], DataFrame]

# Approximate number of nodes replicated to all tiles of a group, capped at half a tile's capacity.
_SHARED_NODES = 16


def components_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    comparer: Comparer,
    capacity: int,
    find_isolated: Loners,
) -> DataFrame:
    """Label each linked ``node`` with its ``component``, identified by one of its node ids.

    ``members`` has ``group``, ``node``, ``weight`` and ``group_weight``. ``payloads`` has the
    columns that ``comparer`` needs for each ``node``. A tile's total weight is about ``capacity``,
    or twice that in the residual pass. If a group's residual nodes alone exceed ``capacity``, the
    nodes returned by ``find_isolated`` are pruned from it first.
    """

    def find_edges(tiles: DataFrame) -> DataFrame:
        partitioned = tiles.join(payloads, "node").repartition("group", "tile")
        ordered = partitioned.sortWithinPartitions("group", "tile", "node")
        return map_batches(
            ordered, partial(_find_spanning_edges, comparer=comparer), "a long, b long"
        )

    members = materialize(
        members.select("group", "node", "weight", "group_weight"), "members"
    )
    n_blocks = ceil(col("group_weight") / capacity)
    replicated_weight = least(_SHARED_NODES * col("weight"), lit(capacity / 2))
    is_replicated = _hash_bucket(ceil(col("group_weight") / replicated_weight)) == 0
    tiles = when(is_replicated, sequence(lit(0), n_blocks - 1)).otherwise(
        array(_hash_bucket(n_blocks))
    )
    labels = _compute_components(
        find_edges(members.select("group", "node", explode(tiles).alias("tile")))
    )

    oversized = members.where(n_blocks > 1)
    if oversized.isEmpty():
        return labels
    component = coalesce("component", "node")
    oversized = oversized.join(labels, "node", "left").withColumn(
        "component", component
    )
    plans = _plan_blocks(oversized, capacity)
    if not (skewed_groups := plans.where("stray_blocks > 1")).isEmpty():
        skewed_members = materialize(
            oversized.join(skewed_groups, "group", "semi"), "crowded"
        )
        candidates = skewed_members.join(
            find_isolated(skewed_members.select("node").distinct()), "node", "anti"
        )
        oversized = materialize(
            candidates.unionByName(oversized.join(skewed_groups, "group", "anti")),
            "members",
        )
        plans = _plan_blocks(oversized, capacity)
    if plans.isEmpty():
        return labels
    return _compute_components(
        find_edges(_meetings(oversized.join(plans, "group"))).union(labels)
    )


def _hash_bucket(choices: Column) -> Column:
    return pmod(xxhash64("group", "node"), choices)


def _compute_components(edges: DataFrame) -> DataFrame:
    labels = connected_components(edges.withColumn("graph", lit("")))
    return materialize(labels.select("node", "component"), "components")


def _plan_blocks(members: DataFrame, capacity: int) -> DataFrame:
    """Return the ``main`` component and the block counts of each group with residual nodes."""
    plans = (
        members.groupBy("group", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("group")
        .agg(
            max_by("component", "weight").alias("main"),
            ceil(F.max("weight") / capacity).alias("main_blocks"),
            ceil((F.sum("weight") - F.max("weight")) / capacity).alias("stray_blocks"),
        )
        .where("stray_blocks > 0")
    )
    return materialize(plans, "plans")


def _meetings(planned_members: DataFrame) -> DataFrame:
    """Assign nodes to tiles that pair each residual block with every block of its group."""
    residual_blocks = col("stray_blocks")
    main_blocks = col("main_blocks")
    is_residual = col("component") != col("main")
    block = when(is_residual, _hash_bucket(residual_blocks)).otherwise(
        residual_blocks + _hash_bucket(main_blocks)
    )
    other_blocks = sequence(
        lit(0),
        when(is_residual, residual_blocks + main_blocks).otherwise(residual_blocks) - 1,
    )
    tile = greatest(block, "other") * residual_blocks + least(block, "other")
    exploded = planned_members.withColumn("other", explode(other_blocks))
    return exploded.select("group", "node", tile.alias("tile"))


def _find_spanning_edges(batches: Batches, comparer: Comparer) -> Batches:
    """Emit an edge between each node and the first node of its component within the tile.

    The breadth-first search only checks unvisited nodes, so a tile of duplicates takes one pass.
    """
    edges = set()
    for tile in map(pa.concat_batches, iter_groups(batches, "group", "tile")):
        nodes, is_linked = tile["node"].to_pylist(), comparer(tile)
        unvisited = np.arange(len(nodes))
        while len(unvisited) > 1:
            visited, unvisited = [unvisited[0]], unvisited[1:]
            for row in visited:
                if not len(unvisited):
                    break
                is_neighbor = is_linked(row, unvisited)
                visited.extend(unvisited[is_neighbor])
                unvisited = unvisited[~is_neighbor]
            edges.update((nodes[visited[0]], nodes[row]) for row in visited[1:])
        if len(edges) > 2**16:
            yield _flush_edges(edges)
    yield _flush_edges(edges)


def _flush_edges(edges: set[tuple[int, int]]) -> pa.RecordBatch:
    a, b = np.array(list(edges), np.int64).reshape(-1, 2).T
    edges.clear()
    return pa.record_batch({"a": a, "b": b})
