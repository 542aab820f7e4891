import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit, struct

from pulseloom.llm import jobs
from pulseloom.llm.quality import (
    fit_quality_model,
    drop_low_quality,
    score_quality,
    text_statistics,
)
from pulseloom.llm.rule_ensemble import fit_rule_ensemble, holds, lasso_logistic
from pulseloom.llm.tables import DOCUMENTS, LABELS
from tests.llm.corpus import (
    assert_input_columns_preserved,
    documents,
    make_documents,
    make_edge_case_documents,
    random_text,
    count_rows_by,
    with_conflicting_columns,
)
from tests.support import (
    index_by_key,
    append_table_file,
    make_df,
    records,
    read_arrow_table,
)


def test_text_statistics_match_hand_computed_values(spark):
    row = (
        spark.range(1)
        .select(text_statistics(lit("BUY BUY $5\nBUY BUY $5\nfine.")))
        .first()[0]
    )
    assert (row.words, row.words_per_line, row.repeated_line_share) == (7, 7 / 3, 1 / 3)
    assert (row.repeated_word_share, row.stutter_share) == (4 / 7, 2 / 7)
    assert (row.capital_runs_per_word, row.symbols_per_word) == (4 / 7, 2 / 7)


def test_lasso_converges_and_zeroes_noise_weights():
    rng = np.random.default_rng(0)
    features = rng.random((2000, 12)) < 0.4
    labels = (rng.random(2000) < 1 / (1 + np.exp(1 - 3 * features[:, 0]))).astype(float)
    intercept, *weights = lasso_logistic(features, labels, penalty=25)
    gradients = features.T @ (
        labels - 1 / (1 + np.exp(-intercept - features @ weights))
    )
    assert weights[0] > 2 and not any(weights[1:])
    assert gradients[0] == pytest.approx(25, abs=0.5) and max(abs(gradients[1:])) <= 25


def test_rule_ensemble_learns_conjunction_and_spark_scores_match_numpy(spark):
    rng = np.random.default_rng(1)
    features = dict(zip("abc", rng.random((3, 600)), strict=True))
    labels = ((features["a"] > 0.5) & (features["b"] <= 0.4)).astype(float)
    model = fit_rule_ensemble(features, labels)
    logits = model.intercept + sum(
        w * holds(rule, features) for rule, w in model.weights.items()
    )
    features_df = spark.createDataFrame(
        np.column_stack(list(features.values())).tolist(), list(features)
    )
    spark_scores = [
        row[0] for row in features_df.select(model.probability(struct("*"))).collect()
    ]
    assert spark_scores == pytest.approx(1 / (1 + np.exp(-logits)))
    assert np.mean((logits > 0) == labels) > 0.99 and len(model.weights) < 15
    assert " and " in str(model)


def test_predicts_held_out_labels_without_leakage(spark, small_dir, tmp_path):
    scores = index_by_key(jobs.quality_scores(spark, small_dir), "doc_id")
    labels = read_arrow_table(small_dir, LABELS).to_pylist()
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in scores.items()
    )
    held_out = [label for label in labels if scores[label["doc_id"]]["held_out"]]
    assert (
        np.mean([scores[x["doc_id"]]["predicted"] == x["quality"] for x in held_out])
        >= 0.95
    )

    for label in held_out:
        label["quality"] = 1 - label["quality"]
    append_table_file(tmp_path, LABELS, labels)
    append_table_file(tmp_path, DOCUMENTS, read_arrow_table(small_dir, DOCUMENTS))
    assert index_by_key(jobs.quality_scores(spark, str(tmp_path)), "doc_id") == scores


def test_handles_edge_case_documents_and_labels(spark):
    # Odd-numbered texts are synthetic low-quality examples.
    texts = [
        random_text(n, 50).replace(" ", "### " if n % 2 else " ") for n in range(40)
    ]
    input_rows = make_documents(texts) + make_edge_case_documents()
    labels = [{"doc_id": n, "quality": 1 - n % 2} for n in [*range(40), 0, 0, 777]]
    labels += [
        {"doc_id": None, "quality": 1},
        {"doc_id": 1},
        {"doc_id": 2, "quality": 5},
    ]
    docs_df = with_conflicting_columns(
        documents(spark, input_rows), "score", "quality", "stats"
    )
    model = fit_quality_model(
        docs_df, make_df(spark, LABELS, labels), max_training_rows=30
    )
    scored_rows = records(score_quality(docs_df, model))
    assert count_rows_by(scored_rows, "doc_id", "text") == count_rows_by(
        input_rows, "doc_id", "text"
    )
    assert all(0 < row["score"] < 1 for row in scored_rows)
    assert len({row["score"] for row in scored_rows if not row["text"]}) == 1
    assert_input_columns_preserved(scored_rows)
    retained_texts = {row["text"] for row in records(drop_low_quality(docs_df, model))}
    assert retained_texts & set(texts) == set(texts[::2])


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = documents(spark, make_edge_case_documents())
    model = fit_quality_model(docs_df, make_df(spark, LABELS))
    assert {row["score"] for row in records(score_quality(docs_df, model))} == {0.5}
