"""Near-duplicate detection using SimHash (Charikar, 2002) and exact BK-tree search.

Fingerprints are deduplicated first. Two fingerprints within Hamming distance ``r`` match on at
least one of any ``r + 1`` disjoint bit bands, so only those in the same *cell* (band and value) are
compared. Oversized cells are split by banding their remaining bits. Each cell is partitioned into a
few shards of bounded size, and each shard is indexed by a BK-tree that is joined to the cell's
other shards for probing. Tasks emit a spanning forest of their matches rather than every pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    isnull,
    pmod,
    size,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from pulseloom.llm.arrays import (
    Words,
    flatten_lists,
    hash_strings,
    list_array,
    lengths_to_segment_ids,
)
from pulseloom.llm.bk_tree import BkTrees
from pulseloom.llm.columns import document_key
from pulseloom.llm.components import EDGE_SCHEMA, label_components, union_find
from pulseloom.llm.frames import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    make_text_udf,
    unique_column_name,
)
from pulseloom.sources.tables import union_all
from pulseloom.workspace import materialize

_SEED = 42


@dataclass(frozen=True)
class SimHashSettings:
    """``shingle_words`` and ``max_distance`` define near duplicates; the rest tune execution."""

    shingle_words: int = 3
    max_distance: int = 3
    tree_size: int = 2048
    max_trees_per_cell: int = 8
    max_broadcast_nodes: int = MAX_BROADCAST_ROWS


def simhashes(texts: pa.Array, shingle_words: int) -> list[pa.Array]:
    """Compute the SimHash fingerprint of each text.

    A bit is set if it is set in more than half of the XXH64 hashes of the lowercased word shingles.
    """
    words = Words.of(pc.ascii_lower(texts))
    starts = words.window_starts(shingle_words)
    shingle_tokens = [
        words.values.take(starts + offset) for offset in range(shingle_words)
    ]
    short_rows = np.flatnonzero((words.counts > 0) & (words.counts < shingle_words))
    short_texts = pc.binary_join(
        list_array(words.values, words.counts).take(short_rows), " "
    )
    shingles = pa.concat_arrays(
        [pc.binary_join_element_wise(*shingle_tokens, " "), short_texts]
    )
    row_ids = np.concatenate(
        [
            lengths_to_segment_ids(np.maximum(words.counts - shingle_words + 1, 0)),
            short_rows,
        ]
    )

    # Counting byte values and then expanding to bits takes an eighth of the per-bit operations.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    bit_counts = [
        np.bincount(row_ids * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ byte_to_bits
        for byte in hash_strings(shingles, _SEED).view(np.uint8).reshape(-1, 8).T
    ]
    is_set = (
        2 * np.hstack(bit_counts) > np.bincount(row_ids, minlength=len(texts))[:, None]
    )
    return [pa.array(np.packbits(is_set).view(np.int64))]


def _extend_masks(mask: int, n_bands: int) -> list[int]:
    """Split the unset bits into disjoint bands and return ``mask`` plus each, as signed int64s."""
    unset_bits = [
        -(1 << 63) if bit == 63 else 1 << bit
        for bit in range(64)
        if not mask >> bit & 1
    ]
    return [mask + sum(unset_bits[band::n_bands]) for band in range(n_bands)]


def _assign_subcells(df: DataFrame, child_masks: dict[int, list[int]]) -> DataFrame:
    map_args = ", ".join(
        f"{m}L, array({'L, '.join(map(str, ms))}L)" for m, ms in child_masks.items()
    )
    banded = df.select(
        "node", explode(expr(f"map({map_args})[cell.mask]")).alias("mask")
    )
    return banded.selectExpr("node", "struct(mask, node & mask AS value) AS cell")


def _build_shards(nodes: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Group fingerprints by ``cell`` and ``shard`` into sorted ``nodes`` arrays."""
    n_bands = settings.max_distance + 1
    pending, masks, finalized = (
        nodes.selectExpr("node", "struct(0L AS mask) AS cell"),
        [0],
        [],
    )
    while masks:
        child_masks = {mask: _extend_masks(mask, n_bands) for mask in masks}
        assigned = _assign_subcells(pending, child_masks)
        large_cells = assigned.groupBy("cell").agg(
            ceil(count("*") / settings.tree_size).alias("trees")
        )
        large_cells = materialize(large_cells.filter("trees > 1"), "large-cells")
        assigned = assigned.join(
            broadcast_if_small(large_cells), "cell", "left"
        ).fillna(1, "trees")
        can_split = bit_count("cell.mask") <= 64 - n_bands
        should_split = (col("trees") > settings.max_trees_per_cell) & can_split
        finalized.append(assigned.filter(~should_split))
        masks = (
            large_cells.filter(should_split).agg(collect_set("cell.mask")).first()[0]
        )
        if masks:
            pending = materialize(assigned.filter(should_split), "crowded-cells")
    shard = pmod(xxhash64("node"), "trees").alias("shard")
    sorted_nodes = sort_array(collect_list("node")).alias("nodes")
    shards = union_all(finalized).groupBy("cell", shard, "trees").agg(sorted_nodes)
    return shards.filter("trees > 1 OR size(nodes) > 1").drop("trees")


def _build_trees(nodes: pa.Array) -> pa.Array:
    trees = BkTrees.build(*flatten_lists(nodes))
    return list_array(trees.parents, trees.sizes)


def _search_bk_trees(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, sizes = flatten_lists(batch["nodes"])
        trees = BkTrees(nodes, flatten_lists(batch["parents"])[0], sizes)
        probes, probes_per_tree = flatten_lists(batch["probes"])
        for pairs in trees.search(
            probes, lengths_to_segment_ids(probes_per_tree), radius
        ):
            vertices, roots = union_find(*pairs)
            yield pa.record_batch({"a": vertices, "b": roots}).filter(vertices != roots)


def build_fingerprint_edges(
    nodes: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Build edges ``(a, b)`` between the distinct fingerprints in the ``node`` column.

    The edges form the same connected components as the full set of near-duplicate pairs.
    """
    build_udf = arrow_udf(_build_trees, "array<int>")
    trees = materialize(
        _build_shards(nodes, settings).withColumn("parents", build_udf("nodes")),
        "bk-trees",
    )
    probes = trees.selectExpr("cell", "shard AS own_shard", "nodes AS probes")
    if (
        trees.agg(F.sum(size("nodes"))).first()[0] or 0
    ) <= settings.max_broadcast_nodes:
        trees = broadcast(trees)
    shard_pairs = probes.join(trees, "cell").filter("shard <= own_shard")
    search_trees = partial(_search_bk_trees, settings.max_distance)
    return shard_pairs.select("probes", "nodes", "parents").mapInArrow(
        search_trees, EDGE_SCHEMA
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    simhash_udf = make_text_udf(
        docs.sparkSession,
        lambda: partial(simhashes, shingle_words=shingle_words),
        "bits long",
    )
    return docs.select(
        document_key().alias("key"), simhash_udf(col("text"))["bits"].alias("node")
    )


def group_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Assign each row of ``docs`` to a connected component of near-duplicate fingerprints.

    Returns ``doc_id``, ``fingerprint``, ``component_id`` (the component's smallest id) and
    ``keeper`` (the key of the document to retain).

    A text shorter than a shingle is treated as one shingle. Null, empty and blank texts have
    fingerprint 0 and are matched like any other. Rows with null or duplicate ids are included; a
    component whose ids are all null has a null id. Other columns are ignored, and empty input
    produces empty output.
    """
    fingerprints = materialize(
        _compute_fingerprints(docs, settings.shingle_words), "fingerprints"
    )
    sort_key = struct(isnull("key.doc_id").alias("lacks_id"), "key")
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min(sort_key).alias("label")), "nodes"
    )
    labels = materialize(
        label_components(nodes, build_fingerprint_edges(nodes, settings)), "components"
    )
    return fingerprints.join(labels, "node").selectExpr(
        "key.doc_id",
        "node AS fingerprint",
        "label.key.doc_id AS component_id",
        "label.key AS keeper",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate component, unchanged.

    Ties between rows with the same id and text are broken by the lowest hash of the other columns.
    """
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "rank")
    retained_keys = (
        group_near_duplicates(docs, settings)
        .select(col("keeper").alias(key_col))
        .distinct()
    )
    tiebreaker = xxhash64(to_json(struct("*").dropFields("text")))
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker))
    # Cast the join key to the exact stored type so that the join reuses the window's shuffle.
    keyed = docs.withColumn(
        key_col, document_key().cast(retained_keys.schema[key_col].dataType)
    )
    deduplicated = keyed.withColumn(rank_col, row_number).filter(col(rank_col) == 1)
    return deduplicated.join(retained_keys, key_col).drop(key_col, rank_col)
