"""Extract the main text of web pages by classifying blocks with a bidirectional LSTM.

Input pages are unlabelled. The labeller is trained on sampled pages, weakly labelled where their
markup is unambiguous, and on synthetic pages built from the sample's words, where it often is not.
Inference classifies each block using the whole page as context, in one scan without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from pulseloom.llm.adam import Weights
from pulseloom.llm.block_features import PageFeatures, build_block_vectors
from pulseloom.llm.frames import make_text_udf
from pulseloom.llm.html_blocks import Page
from pulseloom.llm.lstm import fit_lstm, predict_logits
from pulseloom.llm.page_layouts import PageComposer

_WORDS_PER_SAMPLED_PAGE = 50


@dataclass(frozen=True)
class LabellerSettings:
    """Training samples at most ``sample_pages`` pages, each within the byte and block limits."""

    sample_pages: int = 200
    sample_page_bytes: int = 200_000
    sample_page_blocks: int = 300
    composed_pages: int = 1000
    hidden: int = 16
    steps: int = 250
    seed: int = 0


def train_labeller(sample: Sequence[str], settings: LabellerSettings) -> Weights:
    pages = [PageFeatures(Page(markup)) for markup in sample]
    pages = [
        page for page in pages if 0 < len(page.blocks) <= settings.sample_page_blocks
    ]
    labels = [label for page in pages for label in page.marked_labels()]
    longest_texts = (
        max((block.text for block in page.blocks), key=len) for page in pages
    )
    words = [
        word[:30]
        for text in longest_texts
        for word in text.split()[:_WORDS_PER_SAMPLED_PAGE]
    ]
    composer = PageComposer(words, settings.seed)
    for _ in range(settings.composed_pages):
        markup, is_main = composer.page()
        pages.append(PageFeatures(Page(markup)))
        labels += is_main
    return fit_lstm(
        build_block_vectors(pages),
        np.array([len(page.blocks) for page in pages]),
        np.array(labels, np.float32),
        hidden=settings.hidden,
        steps=settings.steps,
        seed=settings.seed,
    )


def fit_block_labeller(
    pages: DataFrame, settings: LabellerSettings = LabellerSettings()
) -> Weights:
    """Train on a deterministic, content-hashed sample of ``pages``. The sample may be empty."""
    eligible = pages.filter(octet_length("html") <= settings.sample_page_bytes)
    hashed = eligible.selectExpr(
        "make_valid_utf8(html) AS html", "xxhash64(html) AS lot"
    )
    # Downsample first so that each task does not send a full top-N to a single task.
    modulus = max(pages.count() // (4 * settings.sample_pages), 1)
    sample = hashed.filter(col("lot") % modulus == 0).distinct().orderBy("lot")
    return train_labeller(
        [row.html for row in sample.take(settings.sample_pages)], settings
    )


def main_texts(labeller: Weights, markup: pa.Array) -> list[pa.Array]:
    pages = [PageFeatures(Page(html)) for html in markup.to_pylist()]
    lengths = np.array([len(page.blocks) for page in pages])
    logits = (
        predict_logits(labeller, build_block_vectors(pages), lengths)
        if lengths.any()
        else np.empty(0)
    )
    predictions = np.split(logits > 0, np.cumsum(lengths)[:-1])
    texts = [
        "\n\n".join(block.text for block in compress(page.blocks, is_main))
        for page, is_main in zip(pages, predictions, strict=True)
    ]
    return [pa.array(texts, pa.string())]


def extract_main_text(pages: DataFrame, labeller: Weights) -> DataFrame:
    """Add a ``text`` column with the article extracted from each full ``html`` document.

    Character references are decoded, whitespace within a block is collapsed to a single space, and
    blocks are joined in document order by a blank line. Null or empty pages and pages without an
    article yield an empty string. Each input row produces one output row, including duplicates, so
    empty input gives empty output. An existing ``text`` column is overwritten; all other columns
    pass through unchanged, including nulls.
    """
    spark = pages.sparkSession
    extract_udf = make_text_udf(
        spark, lambda: partial(main_texts, labeller), "text string"
    )
    return pages.withColumn("text", extract_udf(col("html"))["text"])
