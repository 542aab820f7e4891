import math

import numpy as np
import pyarrow.parquet as pq

from pulseloom.llm import jobs
from pulseloom.llm.embedding_dedup import EmbeddingSettings, link_embeddings
from pulseloom.llm.projection_forest import Forest
from pulseloom.llm.tables import EMBEDDINGS
from tests.llm.corpus import (
    assert_input_columns_preserved,
    find_connected_components,
    count_rows_by,
    with_conflicting_columns,
)
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    run_sql_spec,
    make_df,
    records,
    read_arrow_table,
    values,
)


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    noise = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(noise - np.vecdot(noise, vectors)[:, None] * vectors)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_forest_sized_for_billion_vectors_maintains_recall_at_threshold():
    rng = np.random.default_rng(0)
    base_vectors = l2_normalize(rng.standard_normal((1500, 64)))
    forest = Forest.sized(10**9, 256, cosine=0.95, recall=0.95, spill=0.1, seed=0)
    leaves, counts = forest.route(
        np.vstack([base_vectors, make_vectors_at_cosine(base_vectors, 0.95, rng)])
    )
    leaf_sets = [set(leaf_ids) for leaf_ids in np.split(leaves, np.cumsum(counts)[:-1])]
    assert (
        0.93
        <= np.mean([bool(leaf_sets[n] & leaf_sets[n + 1500]) for n in range(1500)])
        < 0.99
    )
    assert not any(leaf_sets[n] & leaf_sets[n + 1] for n in range(1499))


def test_links_match_brute_force_when_oversized_leaves_are_tiled(spark):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.standard_normal((400, 16)))
    cluster = make_vectors_at_cosine(
        np.repeat(base_vectors[:1], 300, axis=0), 0.99, rng
    )
    cluster[::2] = cluster[::2].astype(np.float32)
    matches, non_matches = (
        make_vectors_at_cosine(base_vectors[1:60], cosine, rng)
        for cosine in (0.97, 0.9499)
    )
    vectors = np.vstack(
        [
            base_vectors,
            cluster,
            matches,
            non_matches,
            base_vectors[:20],
            3 * base_vectors[20:30],
        ]
    )
    df = make_df(
        spark, EMBEDDINGS, [{"embedding": vector} for vector in vectors.tolist()]
    )
    settings = EmbeddingSettings(leaf_size=64, tile_size=100, recall=0.99999)
    actual = link_embeddings(df.repartition(3), settings)
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    component_ids = [
        min(nodes) + 1
        for nodes in find_connected_components(
            len(vectors), np.argwhere(adjacency).tolist()
        )
    ]
    expected = list(zip(adjacency.sum(axis=1) - 1, component_ids, strict=True))
    assert values(actual, "n_links", "component_id", order="vec_id") == expected


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    cases = [(n, vector, 0, n) for n, vector in enumerate(invalid_vectors * 2, 100)]
    cases += [
        (1, [1.0, 0.0, 0.0, 0.0, 0.0], 1, 1),
        (2, [19.0, 5.0, 3.0, 2.0, 1.0], 1, 1),
        (3, [1e300, 0.0], 3, 3),
        (4, [1e-300, 0.0], 3, 3),
        (4, [1e-300, 0.0], 3, 3),
        (None, [2.0, 0.0], 3, 3),
        (None, [0.0, 1.0], 0, None),
        (5, [-1.0, 0.0], 0, 5),
    ]
    df = make_df(
        spark, EMBEDDINGS, [{"vec_id": row[0], "embedding": row[1]} for row in cases]
    )
    actual = records(
        link_embeddings(with_conflicting_columns(df, "n_links", "kept", "label"))
    )
    expected = [{"vec_id": i, "n_links": n, "component_id": c} for i, _, n, c in cases]
    assert count_rows_by(actual, *expected[0]) == count_rows_by(expected, *expected[0])
    assert {row["vec_id"] for row in actual if row["kept"]} == {
        1,
        3,
        5,
        *range(100, 112),
    }
    assert_input_columns_preserved(actual)


def test_near_duplicate_vectors_matches_sql_spec(spark, small_dir, tmp_path):
    vectors = np.array(read_arrow_table(small_dir, EMBEDDINGS)["embedding"].to_pylist())
    near_duplicates = make_vectors_at_cosine(
        l2_normalize(vectors[:50].repeat(3, axis=0)), 0.97, np.random.default_rng(2)
    )
    rows = [
        {"embedding": vector}
        for vector in [*vectors.tolist(), *near_duplicates.tolist(), None]
    ]
    pq.write_table(make_arrow_table(EMBEDDINGS, rows), tmp_path / "embeddings.parquet")
    expected = run_sql_spec(str(tmp_path), "near_duplicate_vectors")
    assert any(row["n_links"] for row in expected)
    assert_same_rows(jobs.near_duplicate_vectors(spark, str(tmp_path)), expected)
