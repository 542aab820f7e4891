"""Upsample and downsample documents to match target source weights, using Spark built-ins.

All documents in a source share one sampling rate. Its integer part gives the guaranteed copies, and
its fractional part uses dependent rounding across the source, so the sampled word count meets the
target rather than matching it only in expectation. Sources are never collected to the driver, so
their cardinality can be as high as one per web host.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    isnull,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from pulseloom.llm.columns import WORD, text_or_empty
from pulseloom.llm.frames import unique_column_name
from pulseloom.llm.rounding import FAN_IN, pivotal_sample
from pulseloom.operators.skew import salted_lookup_join
from pulseloom.workspace import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``volume`` times the corpus word count.

    Each source is capped at ``max_epochs`` times its own word count.
    """

    volume: float = 1.5
    max_epochs: int = 2
    seed: int = 0
    fan_in: int = FAN_IN


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Build a weighting that cycles ``weights`` over sources in code point order, nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        sort_order = col("source").asc_nulls_last()
        partitioned_df = sources_df.repartitionByRange(sort_order).withColumn(
            "range", spark_partition_id()
        )
        partitioned_df = materialize(partitioned_df, "sources")
        counts = dict(partitioned_df.groupBy("range").count().collect())
        partition_sizes = (
            counts.get(partition_id, 0)
            for partition_id in range(max(counts, default=0))
        )
        partition_offsets = lit(
            [total % len(weights) for total in accumulate(partition_sizes, initial=0)]
        )
        row_index = (
            row_number().over(Window.partitionBy("range").orderBy(sort_order)) - 1
        )
        weight_index = (partition_offsets[col("range")] + row_index) % len(weights)
        return partitioned_df.withColumn(
            "weight", lit([float(w) for w in weights])[weight_index]
        ).drop("range")

    return assign_weights


def _with_targets(sources_df: DataFrame, settings: MixSettings) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess over a source's cap.

    Targets are ``min(scale * weight, cap)``. Each water-filling iteration raises the scale to
    allocate the budget left over by capped sources, until no further source reaches its cap.
    """
    cap = col("source_size") * float(settings.max_epochs)
    scale, prev_n_capped = 0.0, None
    while True:
        is_capped = col("weight") * scale >= cap
        total_words, capped_words, uncapped_weight, n_capped = sources_df.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
            count_if(is_capped),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources_df.withColumn("target", least(col("weight") * scale, cap))
        scale = max(
            scale, (settings.volume * total_words - capped_words) / uncapped_weight
        )
        prev_n_capped = n_capped


def _unit_key() -> Column:
    content_hash = xxhash64("text", isnull("source"), "source")
    return struct("doc_id", content_hash.alias("content_hash"))


def plan_mix(
    docs_df: DataFrame, weighting: Weighting, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Compute the number of ``copies`` of each row of ``docs_df`` to include in the mix.

    The other output columns are ``key``, ``doc_id``, ``source``, ``size`` in words, and the
    source's ``source_size`` and ``target``. A null source forms its own group. Null and empty texts
    have size 0 and get no copies. Rows with the same id, source and text all count towards their
    source and get the same number of copies; ids may otherwise be null or duplicated. Other input
    columns are ignored, and an empty input produces an empty plan.
    """
    word_count = regexp_count(text_or_empty(), lit(WORD)).cast("long")
    # Wrap the source in a struct to make the join key null-safe.
    sized_df = docs_df.select(
        _unit_key().alias("key"),
        struct("source").alias("group"),
        word_count.alias("size"),
    )
    sized_df = materialize(sized_df, "sizes")
    sources_df = sized_df.groupBy("group.source").agg(
        F.sum("size").alias("source_size"), count("*").alias("peers")
    )
    targets_df = _with_targets(materialize(weighting(sources_df), "weights"), settings)
    targets_df = targets_df.select(
        struct("source").alias("group"), "source_size", "peers", "target"
    )
    sampling_rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(
        0.0
    )
    rates_df = salted_lookup_join(
        sized_df, targets_df, ["group"], spread_by="key"
    ).withColumn("rate", sampling_rate)

    fractional_df = rates_df.withColumn("fraction", col("rate") % 1).filter(
        "fraction > 0"
    )
    units_df = fractional_df.groupBy("key", "group", "peers", "fraction").agg(
        F.sum("size").alias("size")
    )
    units_df = units_df.withColumn("mass", col("size") * col("fraction"))
    rounded_up_df = pivotal_sample(units_df, settings.seed, settings.fan_in)
    copies = floor("rate") + coalesce("extra", lit(0))
    return rates_df.join(
        rounded_up_df.withColumn("extra", lit(1)), "key", "left"
    ).select(
        "key",
        "key.doc_id",
        "group.source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
    )


def mix_sources(
    docs_df: DataFrame, weighting: Weighting, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Resample the rows of ``docs_df`` according to ``plan_mix``, adding a 1-based ``copy`` index.

    An existing ``copy`` column is overwritten.
    """
    key_col = unique_column_name(docs_df, "key")
    copies_col = unique_column_name(docs_df, "copies")
    copies_df = (
        plan_mix(docs_df, weighting, settings)
        .filter("copies > 0")
        .select("key", "copies")
    )
    copies_df = materialize(copies_df.distinct().toDF(key_col, copies_col), "copies")
    sampled_df = docs_df.withColumn(key_col, _unit_key()).join(copies_df, key_col)
    return sampled_df.withColumn("copy", explode(sequence(lit(1), copies_col))).drop(
        key_col, copies_col
    )
