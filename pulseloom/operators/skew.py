"""Detect skewed keys and balance joins on them with salting.

A *slice* is the target number of rows of a single key per task. Skewed keys are detected from a
random sample, which affects only how the work is distributed and never the result.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
)

from pulseloom.workspace import cached

MIN_SLICE_ROWS_SETTING = "spark.pulseloom.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 200_000

# Slice size grows with the table to cap the slice count at roughly this value. That bounds the
# sample, and all skew statistics that are collected or broadcast, at any table size.
MAX_SLICES = 20_000
SAMPLES_PER_SLICE = 32

# Spark adds the partition index to the seed, so this must be far from the first sample's seed.
_DOWNSAMPLING_SEED = 1 << 40


def summarize_sample(
    df: DataFrame, columns: Sequence[str], summarize: Callable[[DataFrame], DataFrame]
) -> DataFrame | None:
    """Sample about ``SAMPLES_PER_SLICE`` rows per slice in one scan and materialize their summary.

    Returns None if the summary is empty or all of ``df`` fits in one slice.
    """
    min_slice_rows = int(
        df.sparkSession.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
    )
    sample_df = df.select(*columns).sample(
        min(1.0, SAMPLES_PER_SLICE / min_slice_rows), seed=0
    )
    with cached(sample_df):
        num_slices = sample_df.count() / SAMPLES_PER_SLICE
        if num_slices <= 1:
            return None
        return materialize_summary(
            summarize(
                sample_df.sample(
                    min(1.0, MAX_SLICES / num_slices), seed=_DOWNSAMPLING_SEED
                )
            )
        )


def materialize_summary(summary: DataFrame) -> DataFrame | None:
    """Materialize a bounded sample summary so that every use and retry sees the same rows.

    Returns None if the summary is empty.
    """
    table = summary.toArrow()
    return (
        summary.sparkSession.createDataFrame(table, summary.schema)
        if len(table)
        else None
    )


def broadcast_join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Broadcast join a summary that has at most one row per slice.

    The join is null-safe because null keys can be skewed too.
    """
    aliases = {key: f"_summary_{key}" for key in keys}
    join_condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    joined = df.join(
        broadcast(summary.withColumnsRenamed(aliases)), join_condition, how
    )
    return joined.drop(*aliases.values())


def salted_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Left or inner join ``df`` to a lookup table of any size that has few rows per key.

    Rows with a skewed key are salted by the hash of ``spread_by``, and only the lookup rows for
    those keys are replicated. Adaptive query execution cannot do this for us: it does not optimize
    a skewed join when one side is aggregated on the join key, such as the latest row per user.

    ``like`` is a cheaper DataFrame with the same key distribution, to sample instead of ``df``.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"A lookup join is 'left' or 'inner', not {how!r}.")
    salt_counts = _compute_salt_counts(df if like is None else like, keys)
    if salt_counts is None:
        return df.join(lookup, list(keys), how)

    num_salts = coalesce("_salts", lit(1))
    salted = broadcast_join_summary(df, salt_counts, keys).withColumn(
        "_salt", pmod(F.hash(spread_by), num_salts)
    )
    replicated_lookup = broadcast_join_summary(lookup, salt_counts, keys).withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt", "_salts")


def _compute_salt_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    num_salts = ceil(count("*") / SAMPLES_PER_SLICE).cast("int").alias("_salts")
    return summarize_sample(
        df, keys, lambda s: s.groupBy(*keys).agg(num_salts).filter("_salts > 1")
    )
