from collections import Counter

from corpus_pipeline import STAGES, run
from pulseloom.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from pulseloom.workspace import materialize
from tests.llm.corpus import (
    documents,
    make_documents,
    make_edge_case_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import append_table_file, records


def test_each_stage_applies_expected_changes_and_preserves_clean_documents(
    spark, tmp_path
):
    # The low-quality texts, benchmark excerpt and email address are synthetic.
    clean_texts = [random_text(n, 40 + 30 * n) for n in range(30)]
    low_quality_texts = [
        random_text(100 + n, 40 + 90 * n).replace(" ", "$$$ ") for n in range(10)
    ]
    overlapping_texts = [
        clean_texts[0],
        f"{clean_texts[29]} more",
        f"{random_text(200, 50)} {random_text(201, 12)}",
    ]
    pii_text = f"{random_text(202, 80)} mail kim@example.org"
    input_rows = (
        make_documents([*clean_texts, *low_quality_texts, *overlapping_texts, pii_text])
        + make_edge_case_documents()
    )
    labels = [
        {"doc_id": n, "quality": int(not 30 <= n < 40)}
        for n in [*range(40), 9003, 9006, -7]
    ]
    append_table_file(tmp_path, LABELS, labels)
    append_table_file(tmp_path, BENCHMARK, [{"text": random_text(201, 30)}])

    docs_df = with_conflicting_columns(
        documents(spark, input_rows), "original", "score"
    )
    stage_outputs = {}
    for name, stage in STAGES:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        assert docs_df.columns == [*DOCUMENTS.columns, *["copy"] * (name == "mixing")]
        stage_outputs[name] = records(docs_df)
    id_counts = [
        Counter(row["doc_id"] for row in rows)
        for rows in [input_rows, *stage_outputs.values()]
    ]

    assert id_counts[0] - id_counts[1] == Counter(range(30, 40))
    assert id_counts[1] - id_counts[2] == Counter([40, 41, None, 9001, 9004])
    assert id_counts[2] - id_counts[3] == Counter([42])
    changed_rows = [
        row
        for row in stage_outputs["personal_data"]
        if row not in stage_outputs["decontamination"]
    ]
    masked_text = pii_text.replace("kim@example.org", "[EMAIL]")
    assert id_counts[3] == id_counts[4]
    assert [(row["text"], row["n_chars"]) for row in changed_rows] == [
        (masked_text, len(masked_text))
    ]
    assert id_counts[5] <= id_counts[4] + id_counts[4] and {
        row["copy"] for row in stage_outputs["mixing"]
    } == {1, 2}


def test_pipeline_outputs_each_text_at_most_twice(spark, tiny_dir):
    text_counts = Counter(row["text"] for row in records(run(spark, tiny_dir)))
    assert len(text_counts) > 100 and set(text_counts.values()) == {1, 2}


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    for table in (DOCUMENTS, LABELS, BENCHMARK):
        append_table_file(tmp_path, table, [])
    assert records(run(spark, str(tmp_path))) == []
