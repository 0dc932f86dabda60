"""Connected components of many independent graphs with string or numeric node IDs.

Large graphs are reduced by randomised contraction (Bögeholz, Brand and Todor, "In-database
connected component analysis", 2020), which takes a logarithmic number of steps even on long
chains. Once every graph is small enough, each is solved with union-find in a single task.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from flatledger.runtime import ship_module_with_tasks
from flatledger.sources.scratch import materialize

ship_module_with_tasks(__name__)

MAX_EDGES_PER_TASK = 200_000


def connected_components(
    edges: DataFrame, max_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Compute ``(graph, node, component)`` rows from ``(graph, a, b)`` edges.

    Each component is labelled with one of its nodes. Nodes with only self-loops are omitted.
    """
    edges = _simplify_edges(edges)
    contractions = []
    while not edges.groupBy("graph").count().where(col("count") > max_edges).isEmpty():
        leaders = materialize(_choose_leaders(edges, seed=len(contractions)), "leaders")
        edges = _simplify_edges(
            _relabel_endpoint(_relabel_endpoint(edges, leaders, "a"), leaders, "b")
        )
        contractions.append(leaders)

    node_type = edges.schema["a"].dataType.simpleString()
    labels = edges.groupBy("graph").applyInArrow(
        _union_find, f"graph string, node {node_type}, component {node_type}"
    )
    for leaders in reversed(contractions):
        leader_labels = labels.withColumnRenamed("node", "leader")
        labels = leaders.join(leader_labels, ["graph", "leader"], "left").select(
            "graph", "node", coalesce("component", "leader").alias("component")
        )
    return labels


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate edges, then materialize to truncate the lineage."""
    non_loops = edges.where(col("a") != col("b"))
    ordered = non_loops.select(
        "graph", least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(ordered.distinct(), "edges")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Choose each node's ``leader`` from itself and its neighbours by lowest seeded hash."""
    candidates = [
        struct(
            xxhash64(lit(seed), endpoint).alias("lot"), col(endpoint).alias("leader")
        )
        for endpoint in ("a", "b")
    ]
    return (
        edges.withColumn("best", least(*candidates))
        .withColumn("node", explode(array("a", "b")))
        .groupBy("graph", "node")
        .agg(F.min("best")["leader"].alias("leader"))
    )


def _relabel_endpoint(edges: DataFrame, leaders: DataFrame, endpoint: str) -> DataFrame:
    """Replace the given endpoint of every edge with that node's leader."""
    joined = edges.join(
        leaders.withColumnRenamed("node", endpoint), ["graph", endpoint]
    )
    return joined.drop(endpoint).withColumnRenamed("leader", endpoint)


def _union_find(edges: pa.Table) -> pa.Table:
    parents = {}

    def find_root(node: str) -> str:
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for a, b in zip(edges["a"].to_pylist(), edges["b"].to_pylist()):
        parents[find_root(b)] = find_root(a)
    nodes = list(parents)
    return pa.table(
        {
            "graph": [edges["graph"][0].as_py()] * len(nodes),
            "node": nodes,
            "component": [find_root(node) for node in nodes],
        }
    )
