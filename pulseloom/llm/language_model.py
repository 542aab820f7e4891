"""Score documents with a causal self-attention model trained on the full training set.

A softmax over 50,000 subwords for every token in a corpus is too expensive on CPUs, so the model
uses a class-factored softmax (Goodman, 2001): attention predicts the next token's frequency class,
and corpus counts distribute that probability within the class. The result is still normalised.

Training runs for one epoch, split into a few phases of increasing size. In each phase, every task
starts from the same weights and trains on its own partition, and Spark averages the results. Only
the weights, the subword counts and the most frequent words, all bounded in size, reach the driver.
"""

import base64
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, when, xxhash64

from pulseloom.llm.adam import Adam, Weights
from pulseloom.llm.arrays import BATCH_BYTES, Words, rebatch_by_bytes
from pulseloom.llm.attention import CausalAttention, Windows, init_weights
from pulseloom.llm.columns import document_key
from pulseloom.llm.frames import MAX_BROADCAST_ROWS, make_text_udf, join_lookup
from pulseloom.llm.unigrams import (
    SMOOTHING,
    WORD_STATS_SCHEMA,
    UnigramModel,
    tokenize_lowercase,
    compute_word_stats,
)
from pulseloom.llm.vocabulary import read_tokenizer_file
from pulseloom.workspace import new_scratch_path

BYTE_BPE = "byte_bpe_multi_50k.tiktoken"

# Token ids are stored as uint16. The highest id marks the start and end of a text.
_ID, BOUNDARY = np.dtype("<u2"), 0xFFFF
# Matches a run of letters, or one ASCII symbol or digit. The length cap keeps BPE fast on any text.
_PRETOKENIZE_PATTERN = r" ?[^\x00-\x40]{1,48}| ?[\x00-\x40]"
# Each training phase reads three times as many documents as all previous phases combined.
_PHASES = 4
# Averaged weights progress no further than one task's, so avoid over-partitioning small phases.
_MIN_TASK_TOKENS = 2_000_000
_BATCH_WINDOWS = 384
_SCORING_WINDOWS = 1536
_WORD_CACHE_SIZE = 150_000


@dataclass(frozen=True)
class LanguageSettings:
    """Model hyperparameters. If the vocabulary exceeds ``embeddings``, rarer subwords share rows.

    During scoring, consecutive windows of a text overlap by ``overlap`` tokens, so all but the
    first few tokens have more than ``overlap`` tokens of context.
    """

    tokenizer: str = BYTE_BPE
    width: int = 8
    window: int = 16
    overlap: int = 4
    classes: int = 32
    embeddings: int = 2048
    rate: float = 0.03
    seed: int = 0
    max_broadcast_words: int = MAX_BROADCAST_ROWS


class SubwordEncoder:
    """Encodes the words of each text as byte-level BPE ids, wrapped in boundary tokens.

    ASCII letters are lowercased. A batch's uncached words are encoded in one call, one per line.
    The first words seen, which include the frequent ones, are cached for later batches.
    """

    def __init__(self, ranks_text: str):
        entries = map(str.split, ranks_text.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._line_end = ranks[b"\n"]
        self._encoding = tiktoken.Encoding(
            "subwords",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._known = pa.array([], pa.string())
        self._known_ids = Words(pa.array(np.empty(0, _ID)), np.empty(0, np.int64))

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        return self.encode(tokenize_lowercase(texts))

    def encode(self, words: Words) -> list[pa.Array]:
        subwords = words.expanded(self._look_up)
        ids = subwords.values.to_numpy()
        boundary = np.array(BOUNDARY, _ID).tobytes()
        ids_by_text = np.split(ids, np.cumsum(subwords.counts)[:-1])
        return [
            pa.array(
                (boundary + text_ids.tobytes() + boundary for text_ids in ids_by_text),
                pa.binary(),
            )
        ]

    def _look_up(self, words: pa.Array) -> Words:
        indices = pc.index_in(words, self._known).fill_null(-1).to_numpy().copy()
        new_words = words.filter(indices < 0)
        indices[indices < 0] = len(self._known) + np.arange(len(new_words))
        cached_ids = self._known_ids
        new_ids = self._encode_words(new_words)
        ids = Words(
            pa.concat_arrays([cached_ids.values, new_ids.values]),
            np.append(cached_ids.counts, new_ids.counts),
        )
        if len(self._known) < _WORD_CACHE_SIZE and self._known.nbytes < BATCH_BYTES:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, new_words]),
                ids,
            )
        return ids.take(indices)

    def _encode_words(self, words: pa.Array) -> Words:
        lines = "".join(
            pc.binary_join_element_wise(" ", words, "\n", "").to_numpy(False)
        )
        ids = self._encoding.encode_to_numpy(lines, disallowed_special=()).astype(_ID)
        is_newline = ids == self._line_end
        return Words(
            pa.array(ids[~is_newline]),
            np.diff(np.flatnonzero(is_newline), prepend=-1) - 1,
        )


def _unpack_token_ids(packed_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the token count of each text."""
    ids = np.frombuffer(b"".join(packed_ids.to_pylist()), _ID)
    return ids, pc.binary_length(packed_ids).to_numpy() // _ID.itemsize


@dataclass(frozen=True)
class LanguageModel:
    """Attention weights, plus each subword's embedding row, class and in-class log probability."""

    settings: LanguageSettings
    rows: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray
    weights: Weights
    steps: int = 0

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, settings: LanguageSettings
    ) -> "LanguageModel":
        """Initialise a near-unigram model with classes of roughly equal probability mass.

        Unused ids must have a count of 0.
        """
        order = np.argsort(-counts, kind="stable")
        ranks = np.argsort(order)
        probs = counts[order] / counts.sum()
        bins = np.minimum(
            (np.cumsum(probs) - probs) * settings.classes, settings.classes - 1
        )
        bins = np.minimum(bins.astype(int), int(bins[probs > 0].max()))
        classes = np.unique_inverse(bins).inverse_indices[ranks]
        class_counts = np.bincount(classes, counts)
        in_class_log_probs = np.log(
            counts / class_counts[classes], where=counts > 0, out=0 * counts
        )

        n_dedicated = settings.embeddings // 2
        embedding_rows = np.where(
            ranks < n_dedicated, ranks, n_dedicated + ranks % n_dedicated
        )
        weights = init_weights(
            settings.embeddings,
            settings.width,
            settings.window,
            len(class_counts),
            settings.seed,
        )
        weights["output"][:, -1] = np.log(class_counts / counts.sum())
        return cls(
            settings,
            embedding_rows.astype(_ID),
            classes.astype(_ID),
            in_class_log_probs,
            weights,
        )

    def examples(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return input embedding rows and next-token classes, padded to fill the last window."""
        padded = np.pad(ids, (0, self.settings.window + 1), constant_values=BOUNDARY)
        return self.rows.take(padded), self.classes.take(padded[1:])

    def score(self, packed_ids: pa.Array) -> np.ndarray:
        """Return the log10 probability of each encoded text, including its end-of-text token."""
        ids, lengths = _unpack_token_ids(packed_ids)
        inputs, targets = self.examples(ids)
        windows = Windows.over(lengths, self.settings.window, self.settings.overlap)
        network = CausalAttention(self.weights)
        window_log_probs = np.empty(len(windows.starts))
        for first_position in np.unique(windows.first):
            window_indices = np.flatnonzero(windows.first == first_position)
            for batch_indices in np.array_split(
                window_indices, math.ceil(len(window_indices) / _SCORING_WINDOWS)
            ):
                examples = (
                    windows.read(values, batch_indices) for values in (inputs, targets)
                )
                log_probs = network.log_probabilities(*examples, first_position)
                window_log_probs[batch_indices] = (
                    log_probs * windows.counted(batch_indices)
                ).sum(axis=1)
        class_log_probs = np.bincount(windows.sequences, window_log_probs)
        in_class_log_probs = np.add.reduceat(
            self.log_shares.take(ids), np.cumsum(lengths) - lengths
        )
        return (
            class_log_probs + in_class_log_probs - self.log_shares[BOUNDARY]
        ) / math.log(10)


def _encode_and_count_words(
    encoder: SubwordEncoder, common: pa.Table, texts: pa.Array
) -> list[pa.Array]:
    words = tokenize_lowercase(texts)
    return [*encoder.encode(words), *compute_word_stats(words, common)]


def encode_documents(
    docs_df: DataFrame,
    is_training: Column,
    unigram_model: UnigramModel,
    settings: LanguageSettings,
) -> DataFrame:
    """Tokenize each document once and materialize the inputs for both models.

    The result has the ``key``, the subword ``ids``, the training ``phase`` (null for documents
    outside the training set) and the word statistics for ``unigram_model``.
    """
    spark = docs_df.sparkSession
    ranks_bc = spark.sparkContext.broadcast(read_tokenizer_file(settings.tokenizer))
    common_words_bc = spark.sparkContext.broadcast(
        unigram_model.common_words(settings.max_broadcast_words)
    )
    encode_udf = make_text_udf(
        spark,
        lambda: partial(
            _encode_and_count_words,
            SubwordEncoder(ranks_bc.value),
            common_words_bc.value,
        ),
        f"ids binary, {WORD_STATS_SCHEMA}",
    )
    bucket = pmod(xxhash64(document_key()), 4 ** (_PHASES - 1))
    phase = sum((bucket >= 4**power).cast("int") for power in range(_PHASES - 1))
    encoded_df = docs_df.select(
        document_key().alias("key"),
        encode_udf(col("text")).alias("found"),
        when(is_training, phase).alias("phase"),
    ).select("key", "found.*", "phase")
    scratch_path = new_scratch_path(spark, "subwords")
    encoded_df.write.parquet(scratch_path, partitionBy="phase")
    return spark.read.schema(encoded_df.schema).parquet(scratch_path)


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BOUNDARY + 1, np.int64)
    for batch in rebatch_by_bytes(batches, "ids"):
        counts += np.bincount(_unpack_token_ids(batch["ids"])[0], minlength=len(counts))
        counts[BOUNDARY] -= len(batch)
    yield pa.record_batch({"id": np.flatnonzero(counts), "count": counts[counts > 0]})


def _smoothed_counts(train_df: DataFrame, settings: LanguageSettings) -> np.ndarray:
    vocab_size = len(read_tokenizer_file(settings.tokenizer).splitlines())
    if vocab_size > BOUNDARY:
        raise ValueError(
            f"The tokenizer has {vocab_size} subwords; at most {BOUNDARY} fit."
        )
    counts = np.zeros(BOUNDARY + 1)
    counts[:vocab_size] = counts[BOUNDARY] = SMOOTHING
    partition_counts_df = train_df.select("ids").mapInArrow(
        _count_ids, "id long, count long"
    )
    ids, observed_counts = (
        partition_counts_df.groupBy("id").sum("count").toArrow().columns
    )
    counts[ids.to_numpy()] += observed_counts.to_numpy()
    return counts


def _train_partition(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Continue training on one partition and yield the flattened weights with the step count."""
    settings = model.settings
    weights = {name: w.copy() for name, w in model.weights.items()}
    network = CausalAttention(weights)
    optimiser = Adam(weights)
    steps = 0
    rng = np.random.default_rng(settings.seed)
    for batch in rebatch_by_bytes(batches, "ids"):
        ids, lengths = _unpack_token_ids(batch["ids"])
        examples, windows = model.examples(ids), Windows.over(
            lengths, settings.window, 0
        )
        order = rng.permutation(len(windows.starts))
        for batch_indices in np.array_split(
            order, math.ceil(len(order) / _BATCH_WINDOWS)
        ):
            inputs, targets = (
                windows.read(values, batch_indices) for values in examples
            )
            learning_rate = settings.rate / math.sqrt(1 + (model.steps + steps) / 50)
            optimiser.step(
                network.gradients(inputs, targets, windows.counted(batch_indices)),
                learning_rate,
            )
            steps += 1
    values = np.concatenate(
        [weight.ravel() for weight in weights.values()], dtype=np.float64
    )
    if steps:
        weight_indices = np.arange(len(values))
        yield pa.record_batch(
            {
                "slot": weight_indices,
                "value": values,
                "steps": np.full_like(weight_indices, steps),
            }
        )


def _train_phase(model: LanguageModel, encoded_df: DataFrame) -> LanguageModel:
    partition_weights_df = encoded_df.select("ids").mapInArrow(
        partial(_train_partition, model), "slot long, value double, steps long"
    )
    averages = partition_weights_df.groupBy("slot").agg(
        expr("sum(value * steps) / sum(steps) AS value"), F.max("steps").alias("steps")
    )
    averages = averages.toArrow().sort_by("slot")
    if not len(averages):
        return model
    end_offsets = np.cumsum([weight.size for weight in model.weights.values()])
    values = np.split(averages["value"].to_numpy().astype(np.float32), end_offsets[:-1])
    weight_pairs = zip(model.weights.items(), values, strict=True)
    weights = {
        name: value.reshape(old_weight.shape)
        for (name, old_weight), value in weight_pairs
    }
    return replace(
        model, weights=weights, steps=model.steps + averages["steps"][0].as_py()
    )


def train_language_model(
    encoded_df: DataFrame, settings: LanguageSettings
) -> LanguageModel:
    """Count tokens and then train on every token of the documents assigned to a training phase."""
    counts = _smoothed_counts(encoded_df.filter("phase IS NOT NULL"), settings)
    model = LanguageModel.from_counts(counts, settings)
    for phase in range(_PHASES):
        n_partitions = math.ceil(
            counts.sum() * 4.0 ** (phase + 1 - _PHASES) / _MIN_TASK_TOKENS
        )
        model = _train_phase(
            model, encoded_df.filter(col("phase") == phase).coalesce(n_partitions)
        )
    return model


def _score_partition(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "ids"):
        yield pa.record_batch({"key": batch["key"], "score": model.score(batch["ids"])})


def score_language(
    docs_df: DataFrame,
    is_training: Column,
    settings: LanguageSettings = LanguageSettings(),
) -> DataFrame:
    """Add each text's log10 probability as ``score``, along with the unigram baseline scores.

    Both models train on exactly the rows where ``is_training`` is true, including duplicates. With
    no training rows they are close to uniform. A null text is treated as empty and has only an
    end-of-text token. Each input row produces one output row, regardless of its id. Other columns
    pass through unless an added column overwrites them. The attention model depends slightly on
    how the corpus is partitioned; the baseline does not.
    """
    unigram_model = UnigramModel.fit(docs_df.filter(is_training))
    encoded_df = encode_documents(docs_df, is_training, unigram_model, settings)
    model = train_language_model(encoded_df, settings)
    schema = encoded_df.select("key", lit(0.0).alias("score")).schema
    row_scores_df = encoded_df.select("key", "ids").mapInArrow(
        partial(_score_partition, model), schema
    )
    scores_df = row_scores_df.groupBy("key").agg(F.max("score").alias("score"))
    combined_scores_df = unigram_model.scores(encoded_df).join(scores_df, "key")
    return join_lookup(docs_df, document_key(), combined_scores_df)
