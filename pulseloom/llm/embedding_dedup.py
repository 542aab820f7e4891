"""Find near-duplicate vectors using a random projection forest and exact cosine verification.

Identical vectors are deduplicated first and weighted by their row count. Each distinct vector is
compared with the others in its leaves, and oversized leaves are tiled across tasks. A pair is only
counted in the first leaf it shares, so tasks can emit edge counts and a spanning forest without
ever listing all pairs of a large cluster.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    exists,
    explode,
    expr,
    first,
    forall,
    greatest,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    unhex,
    when,
    xxhash64,
)

from pulseloom.llm.arrays import (
    flatten_lists,
    list_array,
    lengths_to_segment_ids,
    slices_by_weight,
)
from pulseloom.llm.components import label_components, union_find
from pulseloom.llm.frames import broadcast_if_small, join_lookup
from pulseloom.llm.projection_forest import Forest
from pulseloom.workspace import materialize

_ROUTED_SCHEMA = (
    "key binary, weight long, label long, vector array<double>, leaves array<long>"
)
_VALUES_PER_BATCH = 500_000


@dataclass(frozen=True)
class EmbeddingSettings:
    """``recall`` is the probability of finding a pair at exactly ``min_cosine`` (must be > 0)."""

    min_cosine: float = 0.95
    recall: float = 0.999
    leaf_size: int = 256
    spill: float = 0.1
    tile_size: int = 1024
    seed: int = 0


def _vector_key() -> Column:
    """Return a hash of the embedding, or null if the embedding is invalid."""
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    hashes = (xxhash64(lit(seed), vector).cast("string") for seed in (1, 2))
    digest = unhex(md5(concat_ws(" ", *hashes)))
    return when(is_finite & exists(vector, lambda x: x != 0), digest)


def _to_scaled_matrix(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Scale equal-length vectors by powers of two to avoid overflow; return a matrix and norms."""
    matrix = flatten_lists(vectors)[0].reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)


def _route_to_leaves(
    forest: Forest, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = pc.list_value_length(batch["vector"]).to_numpy()
        for length in np.unique(lengths):
            same_length_batch = batch.filter(lengths == length)
            for chunk in slices_by_weight(
                lengths[lengths == length], _VALUES_PER_BATCH
            ):
                matrix, norms = _to_scaled_matrix(same_length_batch["vector"][chunk])
                leaves = list_array(*forest.route(matrix / norms[:, None]))
                yield same_length_batch[chunk].append_column("leaves", leaves)


def _deduplicate_leaf_pairs(adjacency: np.ndarray, earlier_leaves: pa.Array) -> None:
    """Remove edges in place for pairs that are already counted in a lower-numbered leaf."""
    leaf_ids, counts = flatten_lists(earlier_leaves)
    row_ids = lengths_to_segment_ids(counts)
    has_edge = (adjacency.any(axis=0) | adjacency.any(axis=1))[row_ids]
    order = np.argsort(leaf_ids[has_edge])
    leaf_ids = leaf_ids[has_edge][order]
    row_ids = row_ids[has_edge][order]
    for leaf_rows in np.split(row_ids, np.flatnonzero(np.diff(leaf_ids)) + 1):
        if len(leaf_rows) > 1:
            adjacency[np.ix_(leaf_rows, leaf_rows)] = False


def _compare_tile(min_cosine: float, tile: pa.Table) -> pa.Table:
    low, high = (tile[name][0].as_py() for name in ("low", "high"))
    nodes, weights, parts = (
        tile[name].to_numpy() for name in ("node", "weight", "part")
    )
    matrix, norms = _to_scaled_matrix(
        pc.coalesce(tile["vector"], tile["single"].cast(tile["vector"].type))
    )
    left = np.flatnonzero(parts == low)
    right = np.flatnonzero(parts == high)
    is_similar = (
        matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
        >= min_cosine
    )
    adjacency = np.zeros((len(tile), len(tile)), bool)
    adjacency[np.ix_(left, right)] = (
        np.triu(is_similar, 1) if low == high else is_similar
    )
    _deduplicate_leaf_pairs(adjacency, tile["earlier_leaves"])
    members, roots = union_find(*adjacency.nonzero())
    n_links = (adjacency[members] | adjacency.T[members]) @ weights
    return pa.table({"a": nodes[members], "b": nodes[roots], "n_links": n_links})


def _compare_in_leaves(routed: DataFrame, settings: EmbeddingSettings) -> DataFrame:
    """Return pairs of connected nodes ``a`` and ``b``, with a partial ``n_links`` for ``a``."""
    leaf_key = ["dimensions", "leaf"]
    payload_columns = ["vector", "single", "earlier_leaves"]
    # Vectors are shuffled once per leaf, so downcast to float32 when lossless to save bytes.
    float_vector = col("vector").cast("array<float>")
    is_lossless = float_vector.cast("array<double>") == col("vector")
    exploded = routed.withColumns(
        {
            "dimensions": size("vector"),
            "single": when(is_lossless, float_vector),
            "vector": when(~is_lossless, col("vector")),
        }
    ).withColumn("leaf", explode("leaves"))
    num_parts = ceil(count("*") / settings.tile_size).alias("parts")
    oversized = materialize(
        exploded.groupBy(leaf_key).agg(num_parts).filter("parts > 1"), "crowded-leaves"
    )
    exploded = exploded.join(broadcast_if_small(oversized), leaf_key, "left").fillna(
        1, "parts"
    )
    tiled = (
        exploded.withColumn("part", pmod(xxhash64("key"), "parts"))
        .withColumn(
            "earlier_leaves", F.filter("leaves", lambda leaf_id: leaf_id < col("leaf"))
        )
        .withColumn("other", explode(sequence(lit(0), col("parts") - 1)))
        .withColumns({"low": least("part", "other"), "high": greatest("part", "other")})
        .select(*leaf_key, "low", "high", "part", "node", "weight", *payload_columns)
    )
    return tiled.groupBy(*leaf_key, "low", "high").applyInArrow(
        lambda tile: _compare_tile(settings.min_cosine, tile),
        "a long, b long, n_links long",
    )


def link_embeddings(
    embeddings: DataFrame, settings: EmbeddingSettings = EmbeddingSettings()
) -> DataFrame:
    """Cluster near-duplicate embeddings, adding ``n_links``, ``component_id`` and a ``kept`` flag.

    Rows are linked if the cosine similarity of their ``embedding`` is at least ``min_cosine`` in
    double precision. A component's id is its minimum ``vec_id``. Vectors that are null, empty or
    zero, or contain a null or non-finite value, are never linked, nor are vectors of different
    lengths. Duplicate rows link to each other. Rows with a null id are linked but never kept.
    Existing columns with the output names are overwritten; all others pass through.
    """
    keyed = embeddings.select(_vector_key().alias("key"), "vec_id", "embedding")
    valid = keyed.filter("key IS NOT NULL")
    deduplicated = valid.groupBy("key").agg(
        count("*").alias("weight"),
        F.min("vec_id").cast("long").alias("label"),
        first("embedding").cast("array<double>").alias("vector"),
    )
    forest = Forest.sized(
        embeddings.count(),
        settings.leaf_size,
        settings.min_cosine,
        settings.recall,
        settings.spill,
        settings.seed,
    )
    routed = deduplicated.mapInArrow(partial(_route_to_leaves, forest), _ROUTED_SCHEMA)
    routed = materialize(
        routed.withColumn("node", monotonically_increasing_id()), "routed"
    )
    edges = materialize(_compare_in_leaves(routed, settings), "leaf-links")

    link_counts = edges.groupBy(col("a").alias("node")).agg(
        F.sum("n_links").alias("to_others")
    )
    assignments = (
        routed.select("key", "node", "weight")
        .join(label_components(routed, edges), "node")
        .join(link_counts, "node", "left")
        .selectExpr(
            "key", "weight - 1 + nvl(to_others, 0) AS n_links", "label AS component_id"
        )
    )
    labelled = join_lookup(embeddings, _vector_key(), assignments).fillna(0, "n_links")
    labelled = labelled.withColumn("component_id", coalesce("component_id", "vec_id"))
    return labelled.withColumn("kept", expr("coalesce(vec_id = component_id, false)"))
