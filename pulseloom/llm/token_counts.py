"""Exact token counts without encoding the corpus.

A subword model tokenizes each pre-token (roughly, each word) independently. The expensive step
therefore runs once per distinct pre-token in the corpus, and a document's token count is a sum
weighted by its pre-token frequencies. No token ids are ever stored or shuffled.
"""

import json
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from pulseloom.llm.arrays import Words
from pulseloom.llm.columns import document_key
from pulseloom.llm.frames import MAX_BROADCAST_ROWS, make_text_udf, join_lookup
from pulseloom.llm.vocabulary import (
    TERM_FREQUENCIES_SCHEMA,
    count_terms,
    read_tokenizer_file,
    sum_by_document,
)
from pulseloom.workspace import materialize

WORD_BPE = "word_bpe_49k.json"

# Outside Latin letters and common punctuation, Arrow's Unicode tables may differ from the
# tokenizer's, and normalisation involves more than lowercasing each character.
_UNUSUAL_CHARACTER = r"[^!-~\x{a1}-\x{12f}\x{131}-\x{17f}\x{2010}-\x{2027}]"
# Normalisers and pre-tokenizer pattern of lowercasing BPE models with an end-of-word suffix.
_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class WordBpe:
    """An end-of-word BPE tokenizer split into pre-tokenization and subword counting stages."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._special = {token.content for token in added_tokens}
        escaped = [
            re.escape(token) for token in sorted(self._special, key=len, reverse=True)
        ]
        self._special_split = re.compile(f"({'|'.join(escaped) or '(?!)'})")
        self._unusual = "|".join([_UNUSUAL_CHARACTER, *escaped])

    @staticmethod
    def check(tokenizer_json: str) -> None:
        """Raise ``ValueError`` if the normalisers or the pre-tokenizer pattern are unsupported."""
        config = json.loads(tokenizer_json)
        normalisers = (config["normalizer"] or {}).get("normalizers")
        pattern = (
            (config["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0].get("pattern")
        )
        if normalisers != _NORMALISERS or pattern != {"Regex": _PRE_TOKENIZER_PATTERN}:
            raise ValueError(
                "Only lower-casing BPE tokenizers with word ends are supported."
            )

    def frequencies(self, texts: pa.Array) -> list[pa.Array]:
        return Words.of(texts).expanded(self._pre_tokens).frequencies()

    def pieces(self, pre_tokens: pa.Array) -> list[pa.Array]:
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        model = self._tokenizer.model
        counts = [
            (
                1
                if word in self._special
                else sum(len(model.tokenize(s)) for s, _ in split(word))
            )
            for word in pre_tokens.to_pylist()
        ]
        return [pa.array(counts, pa.int64())]

    def _pre_tokens(self, words: pa.Array) -> Words:
        """Pre-tokenize each word independently, since pre-tokens never contain whitespace.

        Uses vectorized Arrow kernels, falling back to the tokenizer for words that contain unusual
        characters or special tokens.
        """
        delimited = pc.utf8_lower(words)
        is_mixed = pc.invert(pc.utf8_is_alpha(delimited))
        mixed = pc.replace_substring_regex(
            delimited.filter(is_mixed), _PRE_TOKENIZER_PATTERN, r"\0 "
        )
        delimited = pc.replace_with_mask(delimited, is_mixed, mixed)
        is_unusual = pc.match_substring_regex(words, self._unusual)
        fallback = [
            " ".join(self._split(word)) for word in words.filter(is_unusual).to_pylist()
        ]
        pre_tokens = Words.of(
            pc.replace_with_mask(
                delimited, is_unusual, pa.array(fallback, delimited.type)
            )
        )
        return Words(pre_tokens.values.dictionary_encode(), pre_tokens.counts)

    def _split(self, word: str) -> Iterator[str]:
        parts = self._special_split.split(word)
        yield from parts[1::2]
        for part in map(self._tokenizer.normalizer.normalize_str, parts[::2]):
            spans = self._tokenizer.pre_tokenizer.pre_tokenize_str(part)
            yield from (part[start:end] for _, (start, end) in spans)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str = WORD_BPE,
    max_broadcast_terms: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add ``n_tokens``, the untruncated token count of each ``text``, to ``docs``.

    No BOS or EOS token is added, and a special token inside a text counts as one token. Null and
    empty texts have 0 tokens. Every input row is preserved, including duplicates and rows with a
    null id. Other columns pass through, but an existing ``n_tokens`` column is overwritten.
    """
    tokenizer_json = read_tokenizer_file(tokenizer_path)
    WordBpe.check(tokenizer_json)
    spark = docs.sparkSession
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer_json)
    frequencies_udf = make_text_udf(
        spark, lambda: WordBpe(tokenizer_bc.value).frequencies, TERM_FREQUENCIES_SCHEMA
    )
    subword_count_udf = make_text_udf(
        spark, lambda: WordBpe(tokenizer_bc.value).pieces, "pieces long"
    )

    frequencies = docs.select(
        document_key().alias("key"), frequencies_udf(col("text")).alias("found")
    )
    frequencies = frequencies.select("key", "found.*")
    vocabulary = count_terms(frequencies).withColumn(
        "n_tokens", subword_count_udf(col("term"))["pieces"]
    )
    vocabulary = materialize(vocabulary, "pre-tokens")
    totals = sum_by_document(
        frequencies, vocabulary, {"n_tokens": 0}, max_broadcast_terms
    )
    return join_lookup(docs, document_key(), totals.select("key", "n_tokens"))
