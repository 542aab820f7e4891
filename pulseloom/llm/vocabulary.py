"""Corpus term counts and per-document sums of vocabulary values.

Both take a *frequencies* DataFrame: one row per document with its ``key``, its distinct ``terms``
and their ``counts``. Rows with the same key are assumed to be duplicates.
"""

import os
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    floor,
    get,
    isnull,
    lit,
    log2,
    nvl,
    octet_length,
    posexplode_outer,
    when,
)

from pulseloom.llm.frames import MAX_BROADCAST_ROWS
from pulseloom.workspace import materialize

TERM_FREQUENCIES_SCHEMA = "terms array<string>, counts array<int>"
MAX_BROADCAST_TERM_BYTES = 48


def read_tokenizer_file(path: str) -> str:
    """Read a tokenizer file, resolving a bare file name against ``$TOKENIZER_DIR``."""
    base_dir = "" if os.path.dirname(path) else os.environ.get("TOKENIZER_DIR", "")
    return Path(base_dir, path).read_text(encoding="utf-8")


def _explode_term_counts(frequencies: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode to one row per document and term. A document without terms gets one null-term row."""
    exploded = frequencies.select(
        *keep_cols, "counts", posexplode_outer("terms").alias("at", "term")
    )
    count = get("counts", "at").cast("long")
    is_first = coalesce("at", lit(0)) == 0
    return exploded.select(
        *keep_cols, "term", count.alias("count"), is_first.alias("opens_row")
    )


def count_terms(frequencies: DataFrame) -> DataFrame:
    """Count the total ``occurrences`` of each distinct ``term``."""
    term_counts = _explode_term_counts(frequencies).filter("term IS NOT NULL")
    return term_counts.groupBy("term").agg(F.sum("count").alias("occurrences"))


def select_top_terms(vocabulary: DataFrame, limit: int) -> DataFrame:
    """Select up to ``limit`` of the most frequent short terms without a global sort."""
    short_terms = vocabulary.filter(octet_length("term") <= MAX_BROADCAST_TERM_BYTES)
    frequency_bin = floor(4 * log2("occurrences"))
    for bin_idx, num_terms in sorted(
        short_terms.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        limit -= num_terms
        if limit < 0:
            return short_terms.filter(frequency_bin > bin_idx)
    return short_terms


def sum_by_document(
    frequencies: DataFrame,
    vocabulary: DataFrame,
    defaults: Mapping[str, float],
    max_broadcast_terms: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return the total term ``count`` and the sum of each vocabulary value for each ``key``.

    ``vocabulary`` is a materialized table of ``term``, ``occurrences`` and the value columns.
    ``defaults`` maps each value column to the value used for out-of-vocabulary terms.

    Word frequencies are so skewed that a shuffle join on the term would send much of the corpus to
    a few tasks. Common terms are broadcast and summed map-side, so only rare terms are shuffled.
    """
    count = col("count")
    common_terms = broadcast(select_top_terms(vocabulary, max_broadcast_terms))
    term_counts = _explode_term_counts(frequencies, "key").join(
        common_terms, "term", "left"
    )
    rare_term = when(isnull("occurrences"), col("term")).alias("term")
    partials = term_counts.groupBy("key", rare_term).agg(
        count_if("opens_row").alias("copies"),
        F.sum(count).alias("count"),
        *(F.sum(count * col(name)).alias(name) for name in defaults),
    )
    partials = materialize(partials, "term-totals")

    rare_df = (
        partials.filter("term IS NOT NULL")
        .drop(*defaults)
        .join(vocabulary, "term", "left")
    )
    rare_df = rare_df.withColumns(
        {name: count * nvl(name, lit(v)) for name, v in defaults.items()}
    )
    partials = partials.filter("term IS NULL").unionByName(
        rare_df.select(*partials.columns)
    )

    def deduplicated_sum(name: str) -> Column:
        total = coalesce(F.sum(name), lit(0)) / F.sum("copies")
        return total.cast(partials.schema[name].dataType).alias(name)

    return partials.groupBy("key").agg(*map(deduplicated_sum, ["count", *defaults]))
