from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr

from pulseloom.llm import jobs
from pulseloom.llm.mixing import MixSettings, mix_sources, plan_mix, round_robin_weights
from pulseloom.llm.rounding import pivotal_sample
from tests.llm.corpus import (
    assert_input_columns_preserved,
    documents,
    make_edge_case_documents,
    random_text,
    count_rows_by,
    with_conflicting_columns,
)
from tests.support import records, values

WEIGHTING = round_robin_weights((3, 1, 2))


def reference_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (3, 1, 2)[index % 3] for index, source in enumerate(sources)}
    budget, targets = 1.5 * sum(source_sizes.values()), {}
    while True:
        allocations = {
            source: budget * w / sum(weights.values()) for source, w in weights.items()
        }
        capped_sources = [
            source
            for source, size in allocations.items()
            if size > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            budget -= targets[source]
            del weights[source]


def assert_meets_targets(plan, largest_unit=1):
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row["source"]].append(row)
    source_sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    for source, target in reference_targets(source_sizes).items():
        rows = rows_by_source[source]
        assert {row["source_size"] for row in rows} == {source_sizes[source]}
        assert all(row["target"] == pytest.approx(target) for row in rows)
        assert all(
            abs(row["copies"] - target / source_sizes[source]) < 1
            for row in rows
            if row["size"]
        )
        sampled_size = sum(row["size"] * row["copies"] for row in rows)
        assert (
            abs(sampled_size - target)
            <= largest_unit * max(row["size"] for row in rows) / 2 + 1e-6
        )


def test_targets_match_hand_computed_values(spark):
    rows = [
        {"source": s, "text": "w " * n} for s, n in [("B", 10), ("a", 100), (None, 90)]
    ]
    plan_df = plan_mix(documents(spark, rows), WEIGHTING)
    assert values(plan_df, "target", "copies", order="doc_id") == [
        (20, 2),
        (100, 1),
        (180, 2),
    ]


def test_job_meets_source_targets(spark, small_dir):
    plan = records(jobs.source_mix(spark, small_dir))
    assert_meets_targets(plan)
    assert all(
        row["taken"] == row["size"] * row["copies"] <= 2 * row["size"] for row in plan
    )


def test_deep_sampling_tree_meets_targets_regardless_of_partitioning(spark):
    rows = [
        {"source": f"s{n % 7 % 4}", "text": random_text(n, 1 + n % 40)}
        for n in range(700)
    ]
    plans = [
        records(
            plan_mix(
                documents(spark, rows, num_partitions), WEIGHTING, MixSettings(fan_in=6)
            )
        )
        for num_partitions in (1, 5)
    ]
    assert_meets_targets(plans[0])
    assert count_rows_by(plans[0], "doc_id", "copies") == count_rows_by(
        plans[1], "doc_id", "copies"
    )


def test_pivotal_sample_preserves_inclusion_probabilities_regardless_of_size(spark):
    units_df = spark.range(12_000).selectExpr(
        "id AS key",
        "0 AS group",
        "12000 AS peers",
        "1 + id % 2 * 9 AS size",
        "id % 3 AS kind",
    )
    units_df = units_df.withColumn("mass", expr("size * (0.1d + 0.3d * kind)"))
    sample_counts_df = (
        units_df.join(pivotal_sample(units_df), "key").groupBy("size", "kind").count()
    )
    for row in records(sample_counts_df):
        assert row["count"] / 2000 == pytest.approx(0.1 + 0.3 * row["kind"], abs=0.035)


def test_plans_and_replicates_edge_case_rows(spark):
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_documents()), "copy", "target"
    )
    plan = records(plan_mix(docs_df, WEIGHTING))
    mixed_rows = records(mix_sources(docs_df, WEIGHTING))
    assert count_rows_by(plan, "doc_id") == count_rows_by(
        make_edge_case_documents(), "doc_id"
    )
    assert_meets_targets(plan, largest_unit=2)
    assert all(row["copies"] == 0 for row in plan if row["size"] == 0)
    expected = Counter(
        (row["doc_id"], n + 1) for row in plan for n in range(row["copies"])
    )
    assert count_rows_by(mixed_rows, "doc_id", "copy") == expected
    assert_input_columns_preserved(mixed_rows)
