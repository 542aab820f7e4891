"""Training corpus pipeline: filter, deduplicate, decontaminate, mask PII and mix sources.

Each stage consumes the full output of the previous stage. Its result is materialized to Parquet,
so losing an executor recomputes at most part of one stage. Null ids, sources and texts, duplicate
rows and empty tables are handled as documented by each stage's operators. Columns outside the
``documents`` schema are dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, when

from pulseloom.llm.decontamination import drop_contaminated
from pulseloom.llm.jobs import SOURCE_WEIGHTS, read_training_labels
from pulseloom.llm.mixing import mix_sources, round_robin_weights
from pulseloom.llm.pii import mask_pii
from pulseloom.llm.quality import fit_quality_model, drop_low_quality
from pulseloom.llm.simhash import drop_near_duplicates
from pulseloom.llm.tables import BENCHMARK, DOCUMENTS
from pulseloom.sources.tables import read_table
from pulseloom.workspace import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the labelled documents and drop low-quality documents."""
    model = fit_quality_model(docs, read_training_labels(spark, sf_dir))
    return drop_low_quality(docs.select(*DOCUMENTS.columns), model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate to one document per SimHash group, keeping the smallest id."""
    return drop_near_duplicates(docs.select(*DOCUMENTS.columns))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain text from a benchmark item."""
    return drop_contaminated(
        docs.select(*DOCUMENTS.columns), read_table(spark, sf_dir, BENCHMARK)
    )


def mask_private_details(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with type placeholders and recompute ``n_chars`` where the text changed."""
    masked = mask_pii(docs.select(*DOCUMENTS.columns, col("text").alias("original")))
    new_length = when(col("text") != col("original"), length("text"))
    return masked.withColumn("n_chars", coalesce(new_length, "n_chars")).drop(
        "original"
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample sources to their target weights; ``copy`` indexes the repeats."""
    return mix_sources(
        docs.select(*DOCUMENTS.columns), round_robin_weights(SOURCE_WEIGHTS)
    )


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", mask_private_details),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
