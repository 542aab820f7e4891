import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pulseloom.llm import jobs
from pulseloom.llm.tables import DOCUMENTS
from pulseloom.llm.token_counts import WORD_BPE, WordBpe, count_tokens
from pulseloom.llm.vocabulary import read_tokenizer_file
from tests.llm.corpus import (
    assert_input_columns_preserved,
    documents,
    make_edge_case_documents,
    count_rows_by,
    with_conflicting_columns,
)
from tests.support import index_by_key, records, read_arrow_table


@pytest.fixture(scope="module")
def encoded_length():
    tokenizer = Tokenizer.from_str(read_tokenizer_file(WORD_BPE))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_pre_token_subword_counts_sum_to_encoded_length_for_unicode_text(
    encoded_length,
):
    rng = random.Random(0)
    characters = [
        chr(code) for code in [*range(0x400), *range(0x2000, 0x2070), 0x3000, 0x1F600]
    ]
    fragments = [
        *"aS '.1 ",
        "'S",
        "'ll",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
        "ΟΣ",
    ]
    texts = [f"a{c}b {c} {c}{c}'s 1{c}!" for c in characters]
    texts += [
        "".join(rng.choices(fragments * 100 + characters, k=20)) for _ in range(2000)
    ]
    bpe = WordBpe(read_tokenizer_file(WORD_BPE))
    for text, terms, term_counts in zip(
        texts, *bpe.frequencies(pa.array(texts)), strict=True
    ):
        subword_counts = bpe.pieces(terms.values)[0].to_numpy()
        assert subword_counts @ term_counts.values.to_numpy() == encoded_length(
            text
        ), repr(text)


@pytest.mark.parametrize("broadcast_terms", [0, 300])
def test_handles_edge_case_rows_when_vocabulary_exceeds_broadcast_limit(
    spark, encoded_length, broadcast_terms
):
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_documents()), "n_tokens", "term"
    )
    rows = records(count_tokens(docs_df, max_broadcast_terms=broadcast_terms))
    assert count_rows_by(rows, "doc_id", "text") == count_rows_by(
        make_edge_case_documents(), "doc_id", "text"
    )
    assert all(row["n_tokens"] == encoded_length(row["text"]) for row in rows)
    assert_input_columns_preserved(rows)


def test_job_matches_reference_tokenizer(spark, tiny_dir, encoded_length):
    report = index_by_key(jobs.token_counts(spark, tiny_dir), "doc_id")
    for doc in read_arrow_table(tiny_dir, DOCUMENTS).to_pylist():
        token_count = encoded_length(doc["text"])
        expected = (
            doc["doc_id"],
            len(doc["text"].encode()),
            token_count,
            token_count > 2048,
        )
        assert tuple(report[doc["doc_id"]].values()) == expected


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="word ends"):
        count_tokens(documents(spark, []), "byte_bpe_50k.json")
