"""Feature standardisation and reward scaling for training, with incremental statistics."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, greatest, least, lit, struct

from pulseloom.agent.features import FEATURES, HorizonSettings, read_features
from pulseloom.agent.moments import Moments
from pulseloom.agent.rewards import STEP_KEY, read_rewards, with_discounted_sum
from pulseloom.defaults import TRAINING_CUTOFF
from pulseloom.functions.statistics import variance
from pulseloom.functions.times import timestamp_literal
from pulseloom.sources.schemas import Table
from pulseloom.sources.tables import (
    DataDir,
    read_table_or_empty,
    create_small_table,
    write_table,
)
from pulseloom.workspace import new_scratch_path, materialize

# Scaled values are clipped to this many standard deviations.
CLIP_LIMIT = 10.0

# Discount factor for the running return whose standard deviation is used to scale rewards.
REWARD_NORM_DISCOUNT = 0.99

FEATURE_STATS = Table(
    "feature_stats",
    {
        "feature": "string",
        "row_count": "bigint",
        "mean_value": "double",
        "variance": "double",
    },
)

FeatureStats = dict[str, Moments]


def compute_column_stats(
    df: DataFrame, columns: tuple[str, ...] = FEATURES
) -> FeatureStats:
    """Compute the count, mean and variance of each column in a single pass."""
    means = {
        c: expr(f"IF(min({c}) = max({c}), double(min({c})), avg({c}))") for c in columns
    }
    row = df.agg(
        *(struct(count(c), means[c], variance(c)).alias(c) for c in columns)
    ).first()
    return {
        name: Moments(*row[name]) if row[name][0] else Moments() for name in columns
    }


def save_stats(spark: SparkSession, stats: FeatureStats, output_dir: str) -> DataFrame:
    rows = [
        (name, m.count, m.mean, m.variance) if m.count else (name, 0, None, None)
        for name, m in stats.items()
    ]
    stats_df = create_small_table(spark, rows, FEATURE_STATS.schema)
    return write_table(stats_df.coalesce(1), output_dir, FEATURE_STATS.name)


def load_stats(spark: SparkSession, input_dir: str) -> FeatureStats:
    """Load statistics from ``input_dir``, defaulting to empty moments where none are saved."""
    rows = (
        read_table_or_empty(spark, input_dir, FEATURE_STATS)
        .filter("row_count > 0")
        .collect()
    )
    saved_stats = {name: Moments(*values) for name, *values in rows}
    return {name: saved_stats.get(name, Moments()) for name in FEATURES}


def update_stats(new_features: DataFrame, input_dir: str, output_dir: str) -> DataFrame:
    """Incrementally update saved statistics with new steps, without rereading earlier steps."""
    spark = new_features.sparkSession
    saved_stats = load_stats(spark, input_dir)
    new_stats = compute_column_stats(new_features)
    return save_stats(
        spark,
        {name: saved_stats[name] + new_stats[name] for name in FEATURES},
        output_dir,
    )


def clip_value(value: Column, limit: float) -> Column:
    return greatest(least(value, lit(limit)), lit(-limit))


def standardize(value: Column, moments: Moments, clip: float = CLIP_LIMIT) -> Column:
    """Return the clipped z-score of ``value``, or 0 for a zero-variance feature."""
    if not moments.variance:
        return lit(0.0)
    return clip_value((value - moments.mean) / moments.spread, clip)


def normalize_rewards(rewards: DataFrame) -> DataFrame:
    """Divide rewards by the standard deviation of discounted running returns, preserving sign."""
    running_returns = with_discounted_sum(
        rewards, "running_return", "reward", REWARD_NORM_DISCOUNT, looking_ahead=False
    )
    returns = materialize(
        running_returns.select(*STEP_KEY, "reward", "running_return"), "running-returns"
    )
    return_std = compute_column_stats(returns, ("running_return",))[
        "running_return"
    ].spread
    return returns.withColumn(
        "scaled_reward", clip_value(col("reward") / return_std, CLIP_LIMIT)
    )


def standardize_features(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    horizon: HorizonSettings = HorizonSettings(),
) -> DataFrame:
    """Compute and save ``feature_stats``, and return each step's features as clipped z-scores."""
    output_dir = output_dir or new_scratch_path(spark, "agent")
    steps = read_features(spark, data_dir, horizon).select(*STEP_KEY, *FEATURES)
    features = materialize(steps, "features")
    save_stats(spark, compute_column_stats(features), output_dir)
    stats = load_stats(spark, output_dir)
    z_scores = [
        standardize(col(name), stats[name]).alias(f"z_{name}") for name in FEATURES
    ]
    return features.select(*STEP_KEY, *z_scores)


def feature_stats_update(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    cutoff: datetime = TRAINING_CUTOFF,
    horizon: HorizonSettings = HorizonSettings(),
) -> DataFrame:
    """Save statistics for steps before ``cutoff``, then update them with the remaining steps.

    Each phase writes to its own directory, so reruns never double-count a step.
    """
    output_dir = output_dir or new_scratch_path(spark, "agent")
    steps = read_features(spark, data_dir, horizon).select("event_ts", *FEATURES)
    features = materialize(steps, "features")
    is_before_cutoff = (col("event_ts") < timestamp_literal(cutoff)).eqNullSafe(True)
    saved_stats = save_stats(
        spark,
        compute_column_stats(features.filter(is_before_cutoff)),
        f"{output_dir}/saved",
    )
    updated_stats = update_stats(
        features.filter(~is_before_cutoff),
        f"{output_dir}/saved",
        f"{output_dir}/updated",
    )

    def with_phase(stats: DataFrame, phase: str) -> DataFrame:
        return stats.select("feature", lit(phase).alias("phase"), *stats.columns[1:])

    return with_phase(saved_stats, "saved").unionByName(
        with_phase(updated_stats, "updated")
    )


def scale_rewards(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    horizon: HorizonSettings = HorizonSettings(),
) -> DataFrame:
    """Normalise the rewards of logged actions for training."""
    return normalize_rewards(read_rewards(spark, data_dir, horizon))
