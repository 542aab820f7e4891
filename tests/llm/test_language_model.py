import base64
import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from pulseloom.llm import jobs
from pulseloom.llm.attention import CausalAttention, Windows, exponentiate, init_weights
from pulseloom.llm.language_model import (
    BOUNDARY,
    BYTE_BPE,
    LanguageModel,
    LanguageSettings,
    SubwordEncoder,
    score_language,
)
from pulseloom.llm.tables import DOCUMENTS
from pulseloom.llm.vocabulary import read_tokenizer_file
from tests.llm.corpus import (
    assert_input_columns_preserved,
    documents,
    make_documents,
    make_edge_case_documents,
    count_rows_by,
    with_conflicting_columns,
    split_words,
)
from tests.llm.gradients import assert_matches_finite_differences
from tests.support import index_by_key, records, read_arrow_table, values


def assert_base_equals_brute_force(rows, training_texts):
    counts = Counter(
        t for text in training_texts for t in [*split_words(text, lower=True), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for row in rows:
        token_counts = [
            counts[token] for token in [*split_words(row["text"], lower=True), None]
        ]
        expected = (len(token_counts), np.count_nonzero(token_counts), counts.total())
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == expected
        assert row["base_score"] == pytest.approx(
            sum(math.log10((c + 0.1) / smoothed_total) for c in token_counts)
        )
        assert -math.inf < row["score"] < 0


def test_subword_encoding_round_trips():
    rank_file = read_tokenizer_file(BYTE_BPE)
    subwords = {
        int(rank): base64.b64decode(token)
        for token, rank in map(str.split, rank_file.splitlines())
    }
    encoder = SubwordEncoder(rank_file)
    texts = [doc["text"] for doc in make_edge_case_documents()]
    for batch in ([""], texts[:3], texts, texts[::-1], [""]):
        for text, encoded in zip(
            batch, encoder(pa.array(batch))[0].to_pylist(), strict=True
        ):
            first, *token_ids, last = np.frombuffer(encoded, "<u2")
            assert first == last == BOUNDARY
            expected = "".join(f" {word}" for word in split_words(text, lower=True))
            assert b"".join(map(subwords.get, token_ids)).decode() == expected


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        k: rng.normal(0, 0.5, w.shape) for k, w in init_weights(7, 3, 5, 4, 0).items()
    }
    inputs, targets, loss_mask = rng.integers(0, [[[7]], [[4]], [[2]]], (3, 6, 5))
    network, loss_mask = CausalAttention(weights), loss_mask > 0
    assert_matches_finite_differences(
        weights,
        network.gradients(inputs, targets, loss_mask),
        lambda: -network.log_probabilities(inputs, targets)[loss_mask].mean(),
    )


def test_float32_exponentiate_approximates_exp_and_stays_finite():
    logits = np.linspace(-30, 30, 10_001, dtype=np.float32)
    ratios = exponentiate(logits.copy()) / np.exp(logits)
    assert 0.9999 < ratios.min() and ratios.max() < 1.062
    assert np.isfinite(np.log(exponentiate(np.array([-1e9, 1e9], np.float32)))).all()


def test_attention_matches_masked_matrix_reference():
    rng = np.random.default_rng(1)
    weights = {
        k: rng.normal(0, 0.5, w.shape) for k, w in init_weights(7, 3, 5, 4, 0).items()
    }
    inputs = rng.integers(0, 7, 5)
    targets = rng.integers(0, 4, 5)
    positions = np.arange(5)
    embeddings = weights["embedding"][inputs]
    scores = embeddings @ weights["query_key"] @ embeddings.T
    exp_scores = np.tril(
        np.exp(scores + weights["distance_bias"][positions[:, None] - positions])
    )
    attention_output = exp_scores / exp_scores.sum(axis=1, keepdims=True) @ embeddings
    logits = (
        np.column_stack([embeddings, attention_output, np.ones(5)])
        @ weights["output"].T
    )
    expected = logits[positions, targets] - np.log(np.exp(logits).sum(axis=1))
    actual = CausalAttention(weights).log_probabilities(inputs[None], targets[None])
    assert actual[0] == pytest.approx(expected)


def test_causal_attention_ignores_future_tokens():
    network = CausalAttention(init_weights(20, 4, 8, 3, 0))
    inputs = np.arange(8)[None]
    before, after = (
        network.log_probabilities(tokens, inputs % 3)[0]
        for tokens in (inputs, np.where(inputs == 5, 19, inputs))
    )
    assert (before == after).tolist() == [True] * 5 + [False] * 3


@pytest.mark.parametrize("overlap", [0, 4, 15])
def test_windows_predict_every_token_exactly_once(overlap):
    lengths = np.arange(2, 70)
    windows = Windows.over(lengths, 16, overlap)
    full_slice = slice(None)
    positions = windows.read(np.arange(lengths.sum() + 16), full_slice)[
        windows.counted(full_slice)
    ]
    assert positions.tolist() == sorted(
        set(range(lengths.sum())) - set(np.cumsum(lengths) - 1)
    )


def test_scores_match_chain_rule_over_normalized_probabilities():
    counts = np.zeros(BOUNDARY + 1)
    counts[[*range(40), BOUNDARY]] = 1000 / np.arange(1, 42)
    model = LanguageModel.from_counts(
        counts, LanguageSettings(window=6, overlap=2, classes=5)
    )
    vocabulary = np.flatnonzero(counts)
    token_ids = [BOUNDARY, *range(3, 20), BOUNDARY]
    network = CausalAttention(model.weights)
    expected_score = 0.0
    for position in range(len(token_ids) - 1):
        start = max(position - 2, 0) // 4 * 4
        context = (token_ids[start : position + 1] + [0] * 6)[:6]
        inputs, targets = np.broadcast_arrays(
            model.rows[context], model.classes[vocabulary, None]
        )
        log_probs = network.log_probabilities(inputs, targets)[:, position - start]
        next_token_probs = dict(
            zip(
                vocabulary,
                np.exp(log_probs + model.log_shares[vocabulary]),
                strict=True,
            )
        )
        assert sum(next_token_probs.values()) == pytest.approx(1, abs=1e-5)
        expected_score += math.log10(next_token_probs[token_ids[position + 1]])
    encoded = pa.array([np.array(token_ids, "<u2").tobytes()] * 2)
    assert model.score(encoded) == pytest.approx(
        [expected_score, expected_score], abs=1e-4
    )


def test_training_learns_word_order(spark):
    rng = random.Random(0)
    phrases = ["red fox runs", "old dog sleeps", "big cat eats"]
    texts = [" ".join(rng.choices(phrases, k=100)) for _ in range(1500)]
    shuffled = " ".join(rng.sample(texts[0].split(), 300))
    docs_df = documents(spark, make_documents([shuffled, *texts]), partitions=2)
    scored_df = score_language(docs_df, col("doc_id") > 1, LanguageSettings(rate=0.1))
    (shuffled_baseline, shuffled_score), (original_baseline, original_score) = values(
        scored_df.filter("doc_id <= 1"), "base_score", "score", order="doc_id"
    )
    assert shuffled_baseline == pytest.approx(original_baseline)
    assert shuffled_score < shuffled_baseline < 0.6 * shuffled_baseline < original_score


@pytest.mark.parametrize("trains", [True, False])
def test_scores_edge_case_rows_with_and_without_training_data(spark, trains):
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_documents()), "score", "phase", "ids"
    )
    rows = records(score_language(docs_df, lit(trains) & (col("doc_id") < 9005)))
    assert count_rows_by(rows, "doc_id", "text") == count_rows_by(
        make_edge_case_documents(), "doc_id", "text"
    )
    training_texts = [
        d["text"]
        for d in make_edge_case_documents()
        if trains and (d["doc_id"] or 9005) < 9005
    ]
    assert_base_equals_brute_force(rows, training_texts)
    assert_input_columns_preserved(rows)


@pytest.mark.parametrize("broadcast", [0, 500])
def test_base_scores_are_independent_of_broadcast_limit(spark, broadcast):
    settings = LanguageSettings(max_broadcast_words=broadcast)
    scored_df = score_language(
        documents(spark, make_edge_case_documents()), col("doc_id") > 0, settings
    )
    training_texts = [
        doc["text"] for doc in make_edge_case_documents() if (doc["doc_id"] or 0) > 0
    ]
    assert_base_equals_brute_force(records(scored_df), training_texts)


def test_job_holds_out_ten_percent_of_documents(spark, tiny_dir):
    report = index_by_key(jobs.language_scores(spark, tiny_dir), "doc_id")
    rows = [
        doc | report[doc["doc_id"]]
        for doc in read_arrow_table(tiny_dir, DOCUMENTS).to_pylist()
    ]
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 10 == 0) for row in rows
    )
    assert_base_equals_brute_force(
        rows, [row["text"] for row in rows if not row["held_out"]]
    )
