from collections import Counter

import pytest

from pulseloom.llm import jobs
from pulseloom.llm.substrings import SubstringDedupSettings, remove_repeated_substrings
from tests.llm.corpus import (
    assert_input_columns_preserved,
    documents,
    make_documents,
    make_edge_case_documents,
    random_text,
    count_rows_by,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, run_sql_spec, records, values


def assert_equals_brute_force(rows, window_size):
    def extract_ngrams(words):
        return [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]

    ngram_counts = Counter(
        ngram for row in rows for ngram in extract_ngrams(split_words(row["original"]))
    )
    for row in rows:
        words = split_words(row["original"])
        duplicate_starts = [
            i
            for i, ngram in enumerate(extract_ngrams(words))
            if ngram_counts[ngram] > 1
        ]
        removed_indices = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_size)
        }
        assert (row["n_words"], row["n_removed"]) == (len(words), len(removed_indices))
        assert row["kept_text"] == " ".join(
            w for i, w in enumerate(words) if i not in removed_indices
        )
        assert removed_indices == {
            i for span in row["repeats"] for i in range(span["start"], span["end"])
        }
        assert all(span["end"] not in removed_indices for span in row["repeats"])


def cut(docs_df, settings=SubstringDedupSettings()):
    return records(
        remove_repeated_substrings(
            docs_df.withColumn("original", docs_df["text"]), settings
        )
    )


def test_removes_window_length_repeats_at_any_offset_and_keeps_shorter_ones(spark):
    texts = [
        f"{'before ' * (offset * copy_index)}{copy_index} {random_text(length * 100 + offset, length, 10**9)} {copy_index}"
        for length in (34, 35)
        for offset in range(19)
        for copy_index in (0, 1)
    ]
    result_df = remove_repeated_substrings(documents(spark, make_documents(texts)))
    assert values(result_df, "n_removed", order="doc_id") == [0] * 38 + [35] * 38


@pytest.mark.parametrize("window", [1, 8, 9])
def test_removes_dense_repeats_across_packs_and_buckets(spark, window):
    texts = [
        random_text(seed, seed % 70, vocabulary=3 if window > 1 else 3000)
        for seed in range(150)
    ]
    settings = SubstringDedupSettings(window, pack_bytes=1000, bucket_words=700)
    assert_equals_brute_force(
        cut(documents(spark, make_documents(texts)), settings), window
    )


def test_handles_edge_case_rows_and_repeats_within_and_across_documents(spark):
    texts = ["a " * 35, "b " * 36, f"{random_text(1, 40)} x\n{random_text(1, 40)}"]
    texts += [
        f"{random_text(n, n % 23)} {random_text(0, 50)} {random_text(-n - 500, 5)}"
        for n in range(2, 200)
    ]
    input_rows = make_documents(texts) + make_edge_case_documents()
    rows = cut(
        with_conflicting_columns(
            documents(spark, input_rows), "n_words", "pack", "rows"
        )
    )
    assert count_rows_by(rows, "doc_id", "original") == count_rows_by(
        input_rows, "doc_id", "text"
    )
    assert_equals_brute_force(rows, 35)
    assert_input_columns_preserved(rows)


def test_handles_table_with_only_null_or_blank_text(spark):
    assert_equals_brute_force(cut(documents(spark, make_documents([None, " "]))), 35)


def test_job_matches_sql_spec(spark, tiny_dir):
    expected = run_sql_spec(tiny_dir, "repeated_passages")
    assert_same_rows(jobs.repeated_passages(spark, tiny_dir), expected)
