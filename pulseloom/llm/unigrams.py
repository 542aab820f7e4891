"""A smoothed word unigram model of a whole corpus, used as a baseline for other language models.

Tokens are ASCII-lowercased words plus one end-of-text token per text. Scoring has two steps.
``compute_word_stats`` looks up common words in a bounded table, within any pass that already
tokenizes the text, and ``UnigramModel.scores`` joins the rare words to the full vocabulary.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    inline,
    lit,
    log10,
    make_valid_utf8,
    when,
    zeroifnull,
)

from pulseloom.llm.arrays import (
    BATCH_BYTES,
    Words,
    rebatch_by_bytes,
    lengths_to_segment_ids,
)
from pulseloom.llm.vocabulary import TERM_FREQUENCIES_SCHEMA, select_top_terms
from pulseloom.sources.tables import union_all
from pulseloom.workspace import materialize

SMOOTHING = 0.1
WORD_STATS_SCHEMA = (
    f"n_words long, n_known long, log_counts double, {TERM_FREQUENCIES_SCHEMA}"
)

_COUNT_BUFFER_BYTES = 16 * BATCH_BYTES


def tokenize_lowercase(texts: pa.Array) -> Words:
    words = Words.of(pc.ascii_lower(texts))
    return Words(words.values.dictionary_encode(), words.counts)


def compute_word_stats(words: Words, common_words: pa.Table) -> list[pa.Array]:
    """Return per-text common-word sums and rare-word frequencies as ``WORD_STATS_SCHEMA``."""
    encoded = words.values.dictionary_encode()
    num_texts = len(words.counts)
    lookup_indices = pc.index_in(encoded.dictionary, common_words["term"])
    occurrences = (
        common_words["occurrences"].take(lookup_indices).fill_null(0).to_numpy()
    )
    log_counts = np.where(occurrences > 0, np.log10(occurrences + SMOOTHING), 0)
    codes = encoded.indices.to_numpy()
    text_ids = lengths_to_segment_ids(words.counts)
    is_rare = (occurrences == 0).take(codes)
    rare_words = Words(
        encoded.filter(is_rare), np.bincount(text_ids[is_rare], minlength=num_texts)
    )
    return [
        pa.array(words.counts),
        pa.array(words.counts - rare_words.counts),
        pa.array(
            np.bincount(text_ids, log_counts.take(codes), num_texts), pa.float64()
        ),
        *rare_words.frequencies(),
    ]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts, buffering batches so common words are emitted far less often."""

    def aggregate_buffer(buffer: list[pa.Array]) -> pa.RecordBatch:
        return pa.record_batch(
            pa.chunked_array(buffer).value_counts().flatten(), ["term", "count"]
        )

    buffer, buffer_bytes = [], 0
    for batch in rebatch_by_bytes(batches, "text"):
        buffer.append(Words.of(pc.ascii_lower(batch["text"])).values)
        buffer_bytes += buffer[-1].nbytes
        if buffer_bytes >= _COUNT_BUFFER_BYTES:
            yield aggregate_buffer(buffer)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield aggregate_buffer(buffer)


@dataclass(frozen=True)
class UnigramModel:
    """A unigram model backed by ``words``, a materialized table of ``term`` and ``occurrences``."""

    words: DataFrame
    ends: int
    tokens: int
    distinct_tokens: int

    @classmethod
    def fit(cls, train_df: DataFrame) -> "UnigramModel":
        texts = train_df.select(make_valid_utf8("text").alias("text"))
        partial_counts = texts.mapInArrow(_count_words, "term string, count long")
        words = partial_counts.groupBy("term").agg(F.sum("count").alias("occurrences"))
        words = materialize(words, "words")
        vocab_size, num_words = words.agg(F.count("*"), F.sum("occurrences")).first()
        num_texts = texts.count()
        return cls(
            words, num_texts, (num_words or 0) + num_texts, vocab_size + (num_texts > 0)
        )

    def common_words(self, limit: int) -> pa.Table:
        return select_top_terms(self.words, limit).toArrow().combine_chunks()

    def scores(self, word_stats: DataFrame) -> DataFrame:
        """Return ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` for each ``key``.

        Rows with the same key are assumed to be duplicates. The score is the log10 probability
        under additive smoothing, with one extra vocabulary entry for all out-of-vocabulary words.
        """
        term_counts = inline(arrays_zip("terms", "counts")).alias("term", "count")
        rare_words = word_stats.select("key", term_counts).join(
            self.words, "term", "left"
        )
        occurrences = zeroifnull("occurrences")
        count = col("count")
        rare_word_stats = rare_words.select(
            "key",
            when(occurrences > 0, count).alias("n_known"),
            (count * log10(occurrences + SMOOTHING)).alias("log_counts"),
        )
        sum_cols = ("n_words", "n_known", "log_counts")
        partials = union_all([word_stats.select("key", *sum_cols), rare_word_stats])
        rows_per_key = F.count("n_words")
        totals = partials.groupBy("key").agg(
            *((F.sum(name) / rows_per_key).alias(name) for name in sum_cols)
        )

        n_tokens = col("n_words").cast("long") + 1
        log_total = math.log10(self.tokens + SMOOTHING * (self.distinct_tokens + 1))
        score = (
            col("log_counts") + math.log10(self.ends + SMOOTHING) - n_tokens * log_total
        )
        return totals.select(
            "key",
            n_tokens.alias("n_tokens"),
            (col("n_known").cast("long") + int(self.ends > 0)).alias("n_known"),
            lit(self.tokens).cast("long").alias("train_tokens"),
            score.alias("base_score"),
        )
