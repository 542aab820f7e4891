"""Distributed connected components using randomized graph contraction.

Each iteration randomly designates nodes as leaders and merges non-leaders into an adjacent leader.
This removes a constant fraction of the nodes regardless of topology, so the total cost is a
constant multiple of the first iteration. Union-find finishes once the graph fits in a single task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, xxhash64

from pulseloom.workspace import materialize

MAX_EDGES_PER_TASK = 500_000
EDGE_SCHEMA = "a long, b long"


def union_find(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of edges ``(a[i], b[i])`` and each one's minimum reachable node."""
    nodes, endpoints = np.unique(np.stack([a, b]), return_inverse=True)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents != (grandparents := parents[parents])).any():
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parents]


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batch_list := list(batches):
        edges = pa.Table.from_batches(batch_list)
        nodes, roots = union_find(edges["a"].to_numpy(), edges["b"].to_numpy())
        yield pa.record_batch({"node": nodes, "root": roots})


def replace_by_root(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root. Nodes missing from ``roots`` are unchanged."""
    root_lookup = roots.select(col("node").alias(column), col("root").alias("new_root"))
    joined = df.join(root_lookup, column, "left")
    return joined.withColumn(column, coalesce("new_root", column)).select(*df.columns)


def _materialize_distinct_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize(normalized.filter("a < b").distinct(), "links")


def connected_components(
    edges: DataFrame, max_task_links: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return a materialized ``node`` to ``root`` mapping for use with ``replace_by_root``.

    Nodes connected by ``edges`` (columns ``a`` and ``b``) share a root from their component.
    """
    edges = _materialize_distinct_edges(edges)
    contractions = []
    while edges.count() > max_task_links:
        node_is_leader, root_is_leader = (
            xxhash64(lit(len(contractions)), column) > 0 for column in ("node", "root")
        )
        symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, root)")
        candidates = symmetric_edges.filter(~node_is_leader & root_is_leader)
        mapping = materialize(
            candidates.groupBy("node").agg(F.min("root").alias("root")), "merges"
        )
        edges = _materialize_distinct_edges(
            replace_by_root(replace_by_root(edges, "a", mapping), "b", mapping)
        )
        contractions.append(mapping)
    roots = materialize(
        edges.coalesce(1).mapInArrow(_find_local_components, "node long, root long"),
        "roots",
    )
    for mapping in reversed(contractions):
        roots = materialize(
            replace_by_root(mapping, "root", roots).unionByName(roots), "roots"
        )
    return roots


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the ``node`` and its component's minimum ``label`` for each row of ``nodes``."""
    members = replace_by_root(
        nodes.select("node", "label", col("node").alias("root")),
        "root",
        connected_components(edges),
    )
    members = materialize(members, "members")
    min_labels = materialize(
        members.groupBy("root").agg(F.min("label").alias("label")), "labels"
    )
    return members.drop("label").join(min_labels, "root").select("node", "label")
