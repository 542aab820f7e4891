"""Small synthetic corpora for the tests."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pulseloom.llm.tables import DOCUMENTS
from tests.support import Record, make_df, records

# Column names that the operators use internally.
_INTERNAL_COLUMN_NAMES = (
    "key",
    "_key",
    "found",
    "row",
    "rank",
    "words",
    "node",
    "group",
    "size",
    "copies",
)


def random_text(seed: int, num_words: int, vocabulary: int = 2000) -> str:
    rng = random.Random(seed)
    digit_to_letter = str.maketrans("0123456789", "aeiotnsrlm")
    return " ".join(
        str(rng.randrange(vocabulary)).translate(digit_to_letter)
        for _ in range(num_words)
    )


def make_edge_case_documents() -> list[Record]:
    """Return edge cases: nulls in every column, blank and very long texts, duplicate rows and IDs."""
    duplicate = {"doc_id": 9001, "text": random_text(9001, 60), "source": "a"}
    return [
        {"doc_id": None, "text": None},
        {"doc_id": None, "text": random_text(9000, 50)},
        duplicate,
        duplicate,
        {"doc_id": 9001, "text": random_text(9002, 40), "source": "a"},
        {"doc_id": 9003, "text": ""},
        {"doc_id": 9004, "text": " \t\r\n\x0b\x0c ", "source": ""},
        {"doc_id": 9005, "text": random_text(9005, 30_000), "source": "b"},
        {"doc_id": 9006, "text": "x" * 100_000, "source": "b"},
        {"doc_id": -7, "text": " ÉCOLE Straße 😀 İ \x00 ΟΔΟΣ ", "source": "é"},
    ]


def documents(
    spark: SparkSession, rows: Iterable[Record], partitions: int = 3
) -> DataFrame:
    return make_df(spark, DOCUMENTS, rows).repartition(partitions)


def make_documents(texts: Iterable[str | None]) -> list[Record]:
    return [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    return df.withColumns(
        dict.fromkeys((*_INTERNAL_COLUMN_NAMES, *output_columns), lit("mine"))
    )


def assert_input_columns_preserved(rows: list[Record]) -> None:
    assert {row[name] for row in rows for name in _INTERNAL_COLUMN_NAMES} == {"mine"}


def count_rows_by(rows: DataFrame | list[Record], *columns: str) -> Counter:
    rows = rows if isinstance(rows, list) else records(rows)
    return Counter(tuple(row.get(name) for name in columns) for row in rows)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    encoded = (text or "").encode()
    return [word.decode() for word in (encoded.lower() if lower else encoded).split()]


def find_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each node, indexed by node."""
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return components
