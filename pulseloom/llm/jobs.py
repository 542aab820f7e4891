"""Jobs that run each corpus operator on its full table and report one row per input row.

Texts, span lists and item lists are reported as SHA-256 digests, which keeps the reports small
enough to store for every run and to compare between runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from pulseloom.llm.columns import is_held_out, text_or_empty
from pulseloom.llm.decontamination import find_contamination
from pulseloom.llm.embedding_dedup import EmbeddingSettings, link_embeddings
from pulseloom.llm.extraction import (
    LabellerSettings,
    extract_main_text,
    fit_block_labeller,
)
from pulseloom.llm.language_model import LanguageSettings, score_language
from pulseloom.llm.mixing import plan_mix, round_robin_weights
from pulseloom.llm.pii import BASE_RECOGNISERS, find_pii
from pulseloom.llm.quality import MIN_QUALITY, fit_quality_model, score_quality
from pulseloom.llm.simhash import SimHashSettings, group_near_duplicates
from pulseloom.llm.substrings import SubstringDedupSettings, remove_repeated_substrings
from pulseloom.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from pulseloom.llm.token_counts import WORD_BPE, count_tokens
from pulseloom.sources.schemas import Table
from pulseloom.sources.tables import DataDir, read_table, repartition_small_scan

SOURCE_WEIGHTS = (3, 1, 2)
QUALITY_FOLDS = 5
LANGUAGE_FOLDS = 10


def _digest(text: Column) -> Column:
    return sha2(text, 256)


def _count(array_col: Column | str) -> Column:
    return size(array_col).cast("long")


def _read_repartitioned(
    spark: SparkSession, data_dir: DataDir, table: Table
) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, table))


def read_training_labels(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read the quality model's training labels, holding out one fifth for evaluation."""
    return read_table(spark, data_dir, LABELS).filter(~is_held_out(QUALITY_FOLDS))


def main_text(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    labeller: LabellerSettings = LabellerSettings(),
) -> DataFrame:
    """Extract the main text of each web page, removing menus, ads, comments and markup."""
    pages_df = _read_repartitioned(spark, data_dir, PAGES)
    extracted_df = extract_main_text(pages_df, fit_block_labeller(pages_df, labeller))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars)


def personal_data(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count and locate the PII in each document.

    The counts and ``base_sha256`` cover email and IP addresses, card numbers and international
    phone numbers. ``spans`` lists matches of every kind, formatted as ``kind:start:end``.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    base_kinds = [recogniser.kind for recogniser in BASE_RECOGNISERS]
    return find_pii(read_table(spark, data_dir, DOCUMENTS)).select(
        "doc_id",
        *(_count(filter_spans(kind)).alias(f"n_{kind}") for kind in base_kinds),
        _digest(format_spans(filter_spans(*base_kinds))).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Plan a mix 1.5 times the corpus size, assigning source weights 3, 1 and 2 round-robin."""
    plan_df = plan_mix(
        read_table(spark, data_dir, DOCUMENTS), round_robin_weights(SOURCE_WEIGHTS)
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def quality_scores(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Train a quality model on the labelled documents and score every document."""
    docs_df = read_table(spark, data_dir, DOCUMENTS)
    model = fit_quality_model(docs_df, read_training_labels(spark, data_dir))
    return score_quality(repartition_small_scan(docs_df), model).select(
        "doc_id",
        is_held_out(QUALITY_FOLDS).alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def token_counts(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    tokenizer: str = WORD_BPE,
    max_tokens: int = 2048,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    docs_df = _read_repartitioned(spark, data_dir, DOCUMENTS)
    sized_df = docs_df.withColumn("n_bytes", octet_length(text_or_empty()).cast("long"))
    over_limit = (col("n_tokens") > max_tokens).alias("over_limit")
    return count_tokens(sized_df, tokenizer).select(
        "doc_id", "n_bytes", "n_tokens", over_limit
    )


def repeated_passages(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    repeats: SubstringDedupSettings = SubstringDedupSettings(),
) -> DataFrame:
    """Remove all occurrences of duplicated passages and report on the remaining text."""
    deduped_df = remove_repeated_substrings(
        _read_repartitioned(spark, data_dir, DOCUMENTS).select("doc_id", "text"),
        repeats,
    )
    digest = _digest(col("kept_text")).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_words", "n_removed", digest)


def near_duplicate_documents(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    simhash: SimHashSettings = SimHashSettings(),
) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate cluster."""
    clusters_df = group_near_duplicates(
        _read_repartitioned(spark, data_dir, DOCUMENTS), simhash
    )
    fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return clusters_df.select("doc_id", fingerprint, "component_id")


def language_scores(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    model: LanguageSettings = LanguageSettings(),
) -> DataFrame:
    """Train a language model on 90% of the documents and score every document."""
    held_out = is_held_out(LANGUAGE_FOLDS)
    scored_df = score_language(
        _read_repartitioned(spark, data_dir, DOCUMENTS), ~held_out, model
    )
    return scored_df.withColumn("held_out", held_out).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def near_duplicate_vectors(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    forest: EmbeddingSettings = EmbeddingSettings(),
) -> DataFrame:
    """Cluster embeddings with high cosine similarity and mark one per cluster to keep."""
    clusters_df = link_embeddings(read_table(spark, data_dir, EMBEDDINGS), forest)
    return clusters_df.select("vec_id", "n_links", "component_id", "kept")


def benchmark_overlap(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report benchmark contamination per document: the overlap size and the matching items."""
    docs_df, benchmark_df = (
        read_table(spark, data_dir, table) for table in (DOCUMENTS, BENCHMARK)
    )
    return find_contamination(docs_df, benchmark_df).select(
        "doc_id",
        "n_words",
        _count("hit_words").alias("n_hit"),
        _count("item_ids").alias("n_items"),
        _digest(array_join("item_ids", ",")).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )
