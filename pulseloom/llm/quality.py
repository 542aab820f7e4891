"""Text quality classifier based on a few interpretable rules over document-level statistics.

Both the statistics and the fitted rules are column expressions, so scoring takes a single scan.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    broadcast,
    get,
    greatest,
    length,
    lit,
    octet_length,
    regexp_count,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from pulseloom.llm.columns import WORD, bind, matches, text_or_empty
from pulseloom.llm.rule_ensemble import (
    EnsembleSettings,
    RuleEnsemble,
    fit_rule_ensemble,
)
from pulseloom.workspace import materialize

MIN_QUALITY = 0.3
MAX_TRAINING_ROWS = 20_000


def _ratio(numerator: Column, denominator: Column) -> Column:
    return numerator / greatest(denominator, lit(1))


def _duplicate_ratio(items: Column) -> Column:
    return _ratio(size(items) - size(array_distinct(items)), size(items))


def text_statistics(text: Column) -> Column:
    """Return a struct of language-agnostic text features, all of which are 0 for empty text."""

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def compute_statistics(words: Column, lines: Column) -> Column:
        n_words = size(words)
        bigram_hashes = transform(
            words, lambda word, i: xxhash64(word, get(words, i + 1))
        )
        consecutive_repeats = F.filter(words, lambda word, i: word == get(words, i + 1))
        short_words = F.filter(words, lambda word: octet_length(word) <= 3)
        statistics = {
            "words": n_words,
            "characters_per_word": _ratio(length(text), n_words),
            "words_per_line": _ratio(n_words, size(lines)),
            "short_word_share": _ratio(size(short_words), n_words),
            "repeated_word_share": _duplicate_ratio(words),
            "repeated_pair_share": bind(bigram_hashes, _duplicate_ratio),
            "repeated_line_share": _duplicate_ratio(lines),
            "stutter_share": _ratio(size(consecutive_repeats), n_words),
            "capital_runs_per_word": _ratio(count_matches(r"\p{Lu}\p{Lu}++"), n_words),
            "stops_per_word": _ratio(count_matches(r"[.,;:?]"), n_words),
            "numbers_per_word": _ratio(count_matches(r"[0-9]++"), n_words),
            "symbols_per_word": _ratio(
                count_matches(r"[^\p{L}\s.,;:?\p{M}\p{N}]"), n_words
            ),
        }
        return struct(
            *(value.cast("double").alias(name) for name, value in statistics.items())
        )

    words_and_lines = array(matches(text, WORD), array_remove(split(text, "\n"), ""))
    return bind(words_and_lines, lambda pair: compute_statistics(pair[0], pair[1]))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    settings: EnsembleSettings = EnsembleSettings(),
) -> RuleEnsemble:
    """Train a model to predict ``labels.quality`` from at most ``max_training_rows`` texts.

    Sampling is hash-based, so it is deterministic. Labels other than 0 and 1, with a null id or
    with no matching document are ignored. Duplicate labels count once and conflicting labels are
    both kept. With no training data, the model scores every text 0.5.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").select(
        "doc_id", "quality"
    )
    matched_labels = valid_labels.distinct().join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    matched_labels = materialize(matched_labels, "labels")
    sort_keys = (xxhash64("doc_id"), "quality")
    # Downsample first so that the limit does not send every partition's top N rows to one task.
    sample_fraction = 4 * max_training_rows / max(matched_labels.count(), 1)
    downsampled = matched_labels.filter(sort_keys[0] / 2.0**64 + 0.5 <= sample_fraction)
    sample = broadcast(downsampled.orderBy(*sort_keys).limit(max_training_rows))
    examples = docs.select("doc_id", "text").join(sample, "doc_id")
    examples = examples.select(
        "doc_id", "quality", text_statistics(text_or_empty()).alias("stats")
    )
    examples = examples.distinct().orderBy(*sort_keys, "stats").limit(max_training_rows)
    table = examples.select("quality", "stats.*").toArrow()
    columns = {
        name: table[name].to_numpy().astype(np.float64) for name in table.column_names
    }
    return fit_rule_ensemble(columns, columns.pop("quality"), settings)


def quality_score(model: RuleEnsemble) -> Column:
    return bind(text_statistics(text_or_empty()), model.probability)


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add a ``score`` column with the predicted probability that ``text`` is of good quality.

    The score depends only on the text, and null is treated as empty. Each input row, including
    duplicates, produces one output row. An existing ``score`` column is replaced and other columns
    pass through.
    """
    return docs.withColumn("score", quality_score(model))


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, min_score: float = MIN_QUALITY
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``min_score``, unchanged."""
    return docs.filter(quality_score(model) >= min_score)
