"""Estimate state values and action values from logged episodes."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, when

from pulseloom.agent.features import (
    FEATURES,
    HorizonSettings,
    episode_window,
    read_features,
)
from pulseloom.agent.rewards import (
    DISCOUNT,
    read_rewards,
    score_actions,
    with_discounted_return,
)
from pulseloom.models.linear import LinearModel, fit_ridge
from pulseloom.sources.schemas import PLAN_UPDATES
from pulseloom.sources.tables import DataDir, read_table, create_small_table
from pulseloom.workspace import new_scratch_path

VALUE_FEATURES = (*FEATURES, "episode_step", "improvement")
VALUE_PENALTY = 0.01

NUM_STATES = 27
_TERMINAL_STATE = NUM_STATES


def fit_value_model(rewards: DataFrame) -> LinearModel | None:
    """Fit a ridge model of each step's discounted return, or return None if there are no steps."""
    returns = with_discounted_return(rewards)
    models = fit_ridge(returns, VALUE_FEATURES, ["discounted_return"], VALUE_PENALTY)
    return models.get("discounted_return")


def discretize_state() -> Column:
    """Bin heart rate, exertion and sleep quality into three levels each, encoded as state 0-26."""
    return expr(
        "9 * (int(avg_hr >= 95) + int(avg_hr >= 120))"
        " + 3 * (int(exertion > 0) + int(exertion > 5))"
        " + int(sleep_quality > 0) + int(sleep_quality >= 70)"
    )


def count_transitions(
    features: DataFrame, updates: DataFrame, episode_length: int
) -> DataFrame:
    """Count transitions and sum rewards by state, action and next state.

    The signs of the two deltas define four discrete actions, so there are at most 27 x 4 x 28 rows.
    """
    transitions = features.withColumns(
        {
            "state_no": lag(discretize_state(), 1, 0).over(episode_window()),
            "next_state": when(
                col("episode_step") < episode_length, discretize_state()
            ).otherwise(_TERMINAL_STATE),
        }
    )
    action = expr("2 * int(delta_intensity > 0) + int(delta_duration > 0) AS action_no")
    return (
        score_actions(transitions, updates)
        .groupBy("state_no", action, "next_state")
        .agg(count("*").alias("transitions"), F.sum("reward").alias("reward"))
    )


def solve_action_values(transitions: pd.DataFrame) -> pd.DataFrame:
    """Compute the optimal Q-value of each observed state-action pair using policy iteration.

    Each iteration evaluates the current policy exactly, then improves it greedily. This converges
    in a few iterations, whereas value iteration would need thousands at this discount factor.
    """
    grouped = transitions.groupby(["state_no", "action_no"], as_index=False)
    pairs = grouped[["transitions", "reward"]].sum()
    transition_probs = np.zeros((len(pairs), NUM_STATES + 1))
    transition_probs[grouped.ngroup(), transitions["next_state"]] = transitions[
        "transitions"
    ]
    transition_probs /= pairs[["transitions"]].to_numpy()
    mean_reward = pairs.pop("reward") / pairs["transitions"]

    policy = mean_reward.groupby(pairs["state_no"]).idxmax()
    while True:
        policy_transitions = np.zeros((len(pairs), len(pairs)))
        policy_transitions[:, policy] = transition_probs[:, policy.index]
        q_values = np.linalg.solve(
            np.eye(len(pairs)) - DISCOUNT * policy_transitions, mean_reward
        )
        greedy_policy = pd.Series(q_values).groupby(pairs["state_no"]).idxmax()
        if np.all(q_values[greedy_policy] <= q_values[policy] + 1e-11):
            return pairs.assign(q_value=q_values)
        policy = greedy_policy


def value_model(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    horizon: HorizonSettings = HorizonSettings(),
) -> DataFrame:
    """Fit and save a linear model of discounted returns; return its weights and fit metrics."""
    schema = (
        "term string, weight double, example_count bigint, explained_variance double"
    )
    model = fit_value_model(read_rewards(spark, data_dir, horizon))
    if model is None:
        return create_small_table(spark, [], schema)
    model.save(spark, f"{output_dir or new_scratch_path(spark, 'agent')}/value_model")
    terms = [
        ("intercept", model.intercept),
        *zip(model.inputs, model.weights, strict=True),
    ]
    rows = [(*term, model.example_count, model.explained_variance) for term in terms]
    return create_small_table(spark, rows, schema)


def action_values(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    horizon: HorizonSettings = HorizonSettings(),
) -> DataFrame:
    """Estimate the Q-value of each type of plan change in each discretized user state."""
    schema = "state_no bigint, action_no bigint, transitions bigint, q_value double"
    features = read_features(spark, data_dir, horizon)
    updates = read_table(spark, data_dir, PLAN_UPDATES)
    transitions = count_transitions(
        features, updates, horizon.episode_length
    ).toPandas()
    if transitions.empty:
        return create_small_table(spark, [], schema)
    q_values = solve_action_values(transitions)
    return create_small_table(spark, list(q_values.itertuples(index=False)), schema)
