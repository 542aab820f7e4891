"""Scoring the agent's logged actions: rewards, returns and advantages."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    broadcast,
    col,
    count,
    desc,
    hypot,
    lag,
    lead,
    lit,
    row_number,
)

from pulseloom.agent.features import HorizonSettings, episode_window, read_features
from pulseloom.operators.selection import latest_per_key
from pulseloom.sources.schemas import PLAN_UPDATES
from pulseloom.sources.tables import DataDir, read_table
from pulseloom.workspace import materialize

ACTION_COLUMNS = ("delta_intensity", "delta_duration")
STEP_KEY = ("user_id", "step")

# The reward is the weighted increase in these signals minus a penalty on the plan change magnitude.
REWARDED_SIGNALS = ("exertion", "sleep_quality")
IMPROVEMENT_WEIGHT = 0.2
CHANGE_PENALTY = 0.5

# Discount factor for future rewards, and the additional decay applied to TD residuals in GAE.
DISCOUNT = 0.995
GAE_LAMBDA = 0.98


def with_improvement(features: DataFrame) -> DataFrame:
    """Add the total change in rewarded signals from the episode's previous step (or from 0)."""
    deltas = [
        col(name) - lag(name, 1, 0.0).over(episode_window())
        for name in REWARDED_SIGNALS
    ]
    return features.withColumn("improvement", sum(deltas))


def reward() -> Column:
    return IMPROVEMENT_WEIGHT * col("improvement") - CHANGE_PENALTY * hypot(
        *ACTION_COLUMNS
    )


def cumulative_reward() -> Column:
    return F.sum("reward").over(
        episode_window().rowsBetween(Window.unboundedPreceding, 0)
    )


def score_actions(features: DataFrame, updates: DataFrame) -> DataFrame:
    """Inner join each step to its latest complete logged action and add the ``reward``."""
    valid_updates = updates.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in (*STEP_KEY, *ACTION_COLUMNS))
    )
    actions = latest_per_key(valid_updates, STEP_KEY, ["seq"]).drop("seq")
    return (
        with_improvement(features)
        .join(actions, list(STEP_KEY))
        .withColumn("reward", reward())
    )


def with_discounted_sum(
    df: DataFrame,
    output_col: str,
    value_col: str,
    discount: float,
    *,
    looking_ahead: bool,
) -> DataFrame:
    """Add the discounted cumulative sum of ``value_col`` within each episode as ``output_col``.

    Sums the current and following rows if ``looking_ahead``, else the current and preceding rows.
    Weighting row ``i`` by ``discount ** i`` turns the recurrence into a plain running sum.
    """
    order = desc("step") if looking_ahead else asc("step")
    window = Window.partitionBy("user_id", "episode").orderBy(order)
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        df.withColumn("_weight", F.pow(lit(discount), row_number().over(window) - 1))
        .withColumn(
            output_col,
            F.sum(col(value_col) / col("_weight")).over(running_window)
            * col("_weight"),
        )
        .drop("_weight")
    )


def with_discounted_return(rewards: DataFrame) -> DataFrame:
    return with_discounted_sum(
        rewards, "discounted_return", "reward", DISCOUNT, looking_ahead=True
    )


def compute_episode_returns(rewards: DataFrame) -> DataFrame:
    full_window = episode_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rewards.select(
        *STEP_KEY,
        "episode",
        "reward",
        cumulative_reward().alias("cumulative_reward"),
        F.sum("reward").over(full_window).alias("episode_return"),
        count("*").over(full_window).alias("rewarded_steps"),
    )


def estimate_advantages(rewards: DataFrame) -> DataFrame:
    """Compute generalised advantage estimates with the mean return per episode step as baseline."""
    step_cols = [*STEP_KEY, "episode", "episode_step"]
    returns = materialize(
        with_discounted_return(rewards.select(*step_cols, "reward")), "returns"
    )
    # One row per episode step, so the broadcast size is bounded by the episode length.
    baselines = returns.groupBy("episode_step").agg(
        avg("discounted_return").alias("baseline")
    )
    next_baseline = lead("baseline", 1, 0.0).over(episode_window())
    td_residuals = returns.join(broadcast(baselines), "episode_step").withColumn(
        "residual", col("reward") + DISCOUNT * next_baseline - col("baseline")
    )
    advantages = with_discounted_sum(
        td_residuals, "advantage", "residual", DISCOUNT * GAE_LAMBDA, looking_ahead=True
    )
    return advantages.select(*step_cols, "discounted_return", "baseline", "advantage")


def read_rewards(
    spark: SparkSession, data_dir: DataDir, horizon: HorizonSettings
) -> DataFrame:
    features = read_features(spark, data_dir, horizon)
    return score_actions(features, read_table(spark, data_dir, PLAN_UPDATES))


def action_reward(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    horizon: HorizonSettings = HorizonSettings(),
) -> DataFrame:
    """Score each logged coaching action by its magnitude and the change in the user's signals."""
    return read_rewards(spark, data_dir, horizon).select(
        *STEP_KEY, "episode", "episode_step", *ACTION_COLUMNS, "improvement", "reward"
    )


def episode_returns(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    horizon: HorizonSettings = HorizonSettings(),
) -> DataFrame:
    """Compute the cumulative and total reward of each episode under the logged policy."""
    return compute_episode_returns(read_rewards(spark, data_dir, horizon))


def discounted_advantages(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    horizon: HorizonSettings = HorizonSettings(),
) -> DataFrame:
    """Compute discounted returns and advantages of logged actions as policy training targets."""
    return estimate_advantages(read_rewards(spark, data_dir, horizon))
