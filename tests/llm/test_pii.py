"""All addresses and numbers in these tests are synthetic or published test values."""

import hashlib
import random
import re

from pulseloom.llm import jobs
from pulseloom.llm.pii import find_pii, mask_pii
from pulseloom.llm.tables import DOCUMENTS
from tests.llm.corpus import (
    assert_input_columns_preserved,
    documents,
    make_documents,
    make_edge_case_documents,
    count_rows_by,
    with_conflicting_columns,
)
from tests.support import (
    index_by_key,
    append_table_file,
    plan_text,
    records,
    read_arrow_table,
    values,
)


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_card(text):
    digits = extract_digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text):
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def found(spark, *texts):
    spans_per_doc = values(
        find_pii(documents(spark, make_documents(texts))), "spans", order="doc_id"
    )
    return [
        [(span["kind"], text[span["start"] : span["end"]]) for span in spans]
        for text, spans in zip(texts, spans_per_doc, strict=True)
    ]


def test_base_spans_match_reference_regexes(spark, small_dir, tmp_path):
    rng = random.Random(0)
    fragments = [
        *"@@...--+  ()_a1😀é",
        "25",
        "256",
        "007",
        "a@b.c",
        "4111111111111111",
        "+44 20 7946",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0000000000001.2.3.4",
        "99999999999.1.1.1",
        None,
    ]
    texts += read_arrow_table(small_dir, DOCUMENTS)["text"].to_pylist()
    append_table_file(tmp_path, DOCUMENTS, make_documents(texts))
    report = index_by_key(jobs.personal_data(spark, str(tmp_path)), "doc_id")
    for doc_id, text in enumerate(texts):
        spans, row = reference_spans(text), report[doc_id]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        ), text
        assert row["spans"].startswith(",".join(spans))
        assert all(
            row[f"n_{k}"] == sum(s.startswith(k) for s in spans)
            for k in REFERENCE_RULES
        )


def test_validates_iban_and_card_checksums(spark):
    assert found(
        spark,
        "pay GB82 WEST 1234 5698 7654 32 or GB83 WEST 1234 5698 7654 32",
        "4111-1111-1111-1111 and 4111-1111-1111-1112",
        "4111111111111111 5555555555554444",
    ) == [
        [("iban", "GB82 WEST 1234 5698 7654 32")],
        [("card", "4111-1111-1111-1111")],
        [("listed_card", "4111111111111111"), ("listed_card", "5555555555554444")],
    ]


def test_ambiguous_patterns_require_nearby_context_keyword(spark):
    assert found(
        spark,
        "SSN: 078-05-1120",
        "part 078-05-1120",
        f"SSN {'far ' * 20}078-05-1120",
        "SSN 000-05-1120",
        "(202) 555-0143 is my phone",
        "(202) 555-0143 is my hotel",
    ) == [[("ssn", "078-05-1120")], [], [], [], [("local_phone", "(202) 555-0143")], []]


def test_masking_replaces_spans_and_merges_overlaps(spark):
    texts = ["😀 to a@b.org, 10.0.0.1.", "me@10.0.0.1.example x", "clean 4.0", "", None]
    masked_df = mask_pii(documents(spark, make_documents(texts)))
    expected = ["😀 to [EMAIL], [IP].", "[EMAIL] x", "clean 4.0", "", None]
    assert values(masked_df, "text", order="doc_id") == expected


def test_adversarial_inputs_do_not_overflow_or_hang(spark):
    texts = ["1" * 200_000, "1 " * 100_000, "a" * 200_000 + "@", "a@b" + ".c" * 50_000]
    assert [len(spans) for spans in found(spark, *texts, "a@b.c " * 20_000)] == [
        0,
        0,
        0,
        1,
        20_000,
    ]


def test_preserves_edge_case_rows_and_input_columns(spark):
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_documents()), "spans"
    )
    rows = records(mask_pii(find_pii(docs_df)))
    assert count_rows_by(rows, "doc_id", "text") == count_rows_by(
        make_edge_case_documents(), "doc_id", "text"
    )
    assert all(row["spans"] == [] for row in rows)
    assert_input_columns_preserved(rows)


def test_job_plan_has_no_shuffles_or_python_udfs(spark, tiny_dir):
    assert not re.search(
        "Exchange|Python|Arrow", plan_text(jobs.personal_data(spark, tiny_dir))
    )
