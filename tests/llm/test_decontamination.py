import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from pulseloom.llm import jobs
from pulseloom.llm.decontamination import (
    MAX_BROADCAST_BYTES,
    drop_contaminated,
    find_contamination,
    remove_contaminated_words,
)
from pulseloom.llm.tables import BENCHMARK
from tests.llm.corpus import (
    assert_input_columns_preserved,
    documents,
    make_documents,
    make_edge_case_documents,
    random_text,
    count_rows_by,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, run_sql_spec, make_df, records, values

BENCHMARK_ITEMS = [
    {"item_id": 2, "text": random_text(1, 30)},
    {"item_id": 2, "text": random_text(1, 30)},
    {"item_id": 10, "text": random_text(1, 12)},
    {"item_id": 3, "text": "Short, ÉCOLE item!"},
    {"item_id": 4, "text": "lonely"},
    {"item_id": 5, "text": random_text(9001, 15)},
    {"item_id": None, "text": "has no id"},
    {"item_id": 6, "text": None},
    {"item_id": 7, "text": "?!"},
]
DOCS = make_edge_case_documents() + make_documents(
    [
        f"{random_text(2, 20)} {random_text(1, 30).upper().replace(' ', ', ')} {random_text(3, 5)}",
        random_text(1, 9),
        f"{random_text(1, 10)} gap {random_text(1, 11)}",
        "a SHORT École item; short école item",
        "lonely, it has_no id",
    ]
)


def words(text):
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(text):
    doc_words = words(text)
    hit_positions = set()
    item_ids = set()
    for item in BENCHMARK_ITEMS:
        item_words = words(item["text"])
        n = min(len(item_words), 10)
        ngrams = [
            item_words[start : start + n]
            for start in range(len(item_words) - n + 1)
            if n
        ]
        for start in range(len(doc_words)):
            if doc_words[start : start + n] in ngrams:
                hit_positions.update(range(start, start + n))
                item_ids.add(item["item_id"])
    return len(doc_words), sorted(hit_positions), sorted(map(str, item_ids - {None}))


@pytest.mark.parametrize("broadcast_bytes", [MAX_BROADCAST_BYTES, 4000])
def test_contamination_matches_brute_force_with_one_or_multiple_broadcasts(
    spark, broadcast_bytes
):
    docs = with_conflicting_columns(
        documents(spark, DOCS), "n_words", "hit_words", "start"
    )
    rows = records(
        find_contamination(
            docs, make_df(spark, BENCHMARK, BENCHMARK_ITEMS), 10, broadcast_bytes
        )
    )
    assert count_rows_by(rows, "doc_id", "text") == count_rows_by(
        DOCS, "doc_id", "text"
    )
    for row in rows:
        assert (row["n_words"], row["hit_words"], row["item_ids"]) == brute_force(
            row["text"]
        )
    assert ["10", "2"] in [row["item_ids"] for row in rows]
    assert_input_columns_preserved(rows)


def test_only_contaminated_documents_are_dropped(spark):
    docs = with_conflicting_columns(documents(spark, DOCS))
    actual = records(
        drop_contaminated(docs, make_df(spark, BENCHMARK, BENCHMARK_ITEMS))
    )
    expected = Counter(
        (d["doc_id"], d["text"]) for d in DOCS if not brute_force(d["text"])[1]
    )
    assert count_rows_by(actual, "doc_id", "text") == expected
    assert_input_columns_preserved(actual)


def test_removes_contaminated_words(spark):
    docs = documents(
        spark, make_documents(['"Quite Lonely, they said.', "Clean text.", None])
    )
    annotated = find_contamination(docs, make_df(spark, BENCHMARK, BENCHMARK_ITEMS))
    cleaned = annotated.withColumn(
        "text", remove_contaminated_words(col("text"), col("hit_words"))
    )
    assert values(cleaned, "text", order="doc_id") == [
        '"Quite they said.',
        "Clean text.",
        None,
    ]


def test_empty_benchmark_drops_no_documents(spark):
    assert drop_contaminated(
        documents(spark, DOCS), make_df(spark, BENCHMARK)
    ).count() == len(DOCS)


def test_benchmark_overlap_matches_sql_spec(spark, small_dir):
    expected = run_sql_spec(small_dir, "benchmark_overlap")
    assert_same_rows(jobs.benchmark_overlap(spark, small_dir), expected)
