import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from pulseloom.llm import jobs
from pulseloom.llm.bk_tree import BkTrees
from pulseloom.llm.components import connected_components
from pulseloom.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    group_near_duplicates,
    build_fingerprint_edges,
)
from pulseloom.llm.tables import DOCUMENTS
from pulseloom.sources.tables import read_table, create_small_table
from tests.llm.corpus import (
    assert_input_columns_preserved,
    documents,
    find_connected_components,
    make_documents,
    make_edge_case_documents,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import plan_text, records, read_arrow_table

EDGE_CASE_DOCS = make_edge_case_documents() + make_documents(
    [
        "One",
        "ONE",
        "one two",
        "one  two\nthree",
        random_text(1, 900),
        random_text(1, 900).upper() + " more",
    ]
)


def reference_fingerprint(text):
    words = split_words(text, lower=True)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def near_pairs(fingerprints):
    pairs = combinations(enumerate(fingerprints), 2)
    return [
        (i, j) for (i, a), (j, b) in pairs if ((a ^ b) % (1 << 64)).bit_count() <= 3
    ]


def brute_force(docs):
    fingerprints = [reference_fingerprint(doc["text"]) for doc in docs]
    components = find_connected_components(len(docs), near_pairs(fingerprints))
    component_ids = [
        min({docs[i]["doc_id"] for i in component} - {None}, default=None)
        for component in components
    ]
    return list(
        zip((doc["doc_id"] for doc in docs), fingerprints, component_ids, strict=True)
    )


def make_clustered_fingerprints(count):
    """Generate distinct signed fingerprints: a dense cluster, near-duplicate chains, outliers."""
    rng = random.Random(count)
    fingerprints = [rng.getrandbits(12) << 52 for _ in range(count // 3)]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 3, 3, 4, 30]))
        )
        fingerprints.append(fingerprints[-1] ^ flip_mask)
    return np.unique(np.array(fingerprints, np.uint64).view(np.int64))


def test_bk_tree_radius_search_matches_brute_force():
    nodes = make_clustered_fingerprints(600)
    tree_sizes = np.array([1, 200, 300])
    trees = BkTrees.build(nodes[:501], tree_sizes)
    node_tree_ids = np.repeat([0, 1, 2], tree_sizes)
    query_tree_ids = np.arange(len(nodes)) % 3
    actual = {
        pair
        for batch in trees.search(nodes, query_tree_ids, 3)
        for pair in zip(*batch, strict=True)
    }
    within_radius = (
        np.bitwise_count((nodes[:, None] ^ nodes[:501]).view(np.uint64)) <= 3
    )
    query_indices, match_indices = np.nonzero(
        within_radius & (query_tree_ids[:, None] == node_tree_ids)
    )
    assert actual == set(zip(nodes[query_indices], nodes[match_indices], strict=True))


@pytest.mark.parametrize("broadcast_nodes", [0, 10**6])
def test_splitting_skewed_buckets_preserves_connected_components(
    spark, broadcast_nodes
):
    fingerprints = make_clustered_fingerprints(500).tolist()
    settings = SimHashSettings(3, 3, 20, 3, broadcast_nodes)
    edges_df = build_fingerprint_edges(
        create_small_table(spark, [(fp,) for fp in fingerprints], "node long"), settings
    )
    edges = [
        (fingerprints.index(a), fingerprints.index(b))
        for a, b in edges_df.distinct().collect()
    ]
    assert find_connected_components(
        len(fingerprints), edges
    ) == find_connected_components(len(fingerprints), near_pairs(fingerprints))


def test_graph_contraction_handles_paths_stars_and_pairs(spark):
    edges = [(n, n + 1) for n in range(80)] + [(150, n) for n in range(100, 200)]
    edges += [(n, n + 1) for n in range(200, 240, 2)] + [(250, 250), (1, 0)]
    components_df = connected_components(
        create_small_table(spark, edges, "a long, b long"), max_task_links=90
    )
    roots = dict(components_df.collect())
    labels = [roots.get(node, node) for node in range(251)]
    actual = [
        {node for node in range(251) if labels[node] == label} for label in labels
    ]
    assert actual == find_connected_components(251, edges)


def test_grouping_edge_case_rows_matches_brute_force(spark):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_DOCS), "fingerprint", "component_id"
    )
    rows = records(group_near_duplicates(docs_df))
    actual = [
        (r["doc_id"], r["fingerprint"] % (1 << 64), r["component_id"]) for r in rows
    ]
    assert Counter(actual) == Counter(brute_force(EDGE_CASE_DOCS))


def test_deduplication_keeps_one_row_per_component(spark):
    deduplicated_rows = records(
        drop_near_duplicates(with_conflicting_columns(documents(spark, EDGE_CASE_DOCS)))
    )
    expected_ids = [None, 9001, 9001, 9003, 9005, 9006, -7, 0, 2, 3, 4]
    assert Counter(row["doc_id"] for row in deduplicated_rows) == Counter(expected_ids)
    assert_input_columns_preserved(deduplicated_rows)


def test_deduplication_shuffles_text_once(spark, tiny_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = plan_text(drop_near_duplicates(read_table(spark, tiny_dir, DOCUMENTS)))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan_above_scan = plan[: plan.index("FileScan")]
    assert (
        plan_above_scan.count("Exchange") == 1 and "WindowGroupLimit" in plan_above_scan
    )


def test_job_matches_brute_force(spark, tiny_dir):
    docs = read_arrow_table(tiny_dir, DOCUMENTS).to_pylist()
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in brute_force(docs)
    ]
    assert Counter(
        map(tuple, jobs.near_duplicate_documents(spark, tiny_dir).collect())
    ) == Counter(expected)
