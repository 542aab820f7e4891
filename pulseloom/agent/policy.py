"""The coaching policy: persistence, rollouts and imitation learning from logged actions.

Imitation learning here and reinforcement learning in ``training`` produce the same policy type, so
either can be rolled out, and training can warm-start from an imitation policy.
"""

from dataclasses import astuple, dataclass
from datetime import datetime
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lag

from pulseloom.agent.features import (
    FEATURES,
    HorizonSettings,
    episode_window,
    read_features,
)
from pulseloom.agent.moments import Moments
from pulseloom.agent.rewards import (
    ACTION_COLUMNS,
    STEP_KEY,
    cumulative_reward,
    reward,
    score_actions,
    with_improvement,
)
from pulseloom.agent.scaling import (
    FeatureStats,
    clip_value,
    compute_column_stats,
    standardize,
)
from pulseloom.defaults import TRAINING_CUTOFF
from pulseloom.functions.times import timestamp_literal
from pulseloom.models.linear import fit_ridge
from pulseloom.sources.documents import load_document, save_document
from pulseloom.sources.schemas import PLAN_UPDATES
from pulseloom.sources.tables import DataDir, read_table, write_table
from pulseloom.workspace import new_scratch_path, materialize

# A single step count outlier inflates the rolling mean for a whole window. Tight clipping stops
# such readings from distorting the least-squares fit.
IMITATION_CLIP = 2.0
IMITATION_PENALTY = 0.001
IMITATED_POLICY = "imitated_policy"


@dataclass(frozen=True)
class Policy:
    """Linear policy that maps standardised observations to actions clipped to [-1, 1].

    ``weights[i, j, k]`` is the coefficient for action ``k`` of feature ``j`` in the observation's
    ``i``-th vector (oldest first).
    """

    stats: FeatureStats
    clip: float
    weights: np.ndarray
    bias: np.ndarray

    def act(self, features: DataFrame) -> DataFrame:
        """Add action columns to each step, computing only lagged features with nonzero weights."""
        nonzero_indices = [
            (i, j)
            for i, j in np.ndindex(self.weights.shape[:2])
            if self.weights[i, j].any()
        ]
        inputs = {
            f"_seen_{i}_{j}": self._observed(i, FEATURES[j]) for i, j in nonzero_indices
        }
        actions = {}
        for k, name in enumerate(ACTION_COLUMNS):
            terms = [
                f"{self.weights[i, j, k]:.17e}D * _seen_{i}_{j}"
                for i, j in nonzero_indices
            ]
            actions[name] = clip_value(
                expr(" + ".join([f"{self.bias[k]:.17e}D", *terms])), 1.0
            )
        return features.withColumns(inputs).withColumns(actions).drop(*inputs)

    def _observed(self, position: int, feature: str) -> Column:
        lag_offset = len(self.weights) - 1 - position
        return _standardize_input(
            lag(feature, lag_offset, 0.0).over(episode_window()), feature, self
        )

    def save(self, spark: SparkSession, path: str) -> None:
        payload = {
            "stats": {name: astuple(moments) for name, moments in self.stats.items()},
            "clip": self.clip,
            "weights": self.weights.tolist(),
            "bias": self.bias.tolist(),
        }
        save_document(spark, path, payload)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        payload = load_document(spark, path)
        stats = {name: Moments(*values) for name, values in payload["stats"].items()}
        return cls(
            stats,
            payload["clip"],
            np.array(payload["weights"]),
            np.array(payload["bias"]),
        )


def _standardize_input(value: Column, feature: str, policy: Policy) -> Column:
    """Round a feature to single precision to match observations, then standardise it."""
    return standardize(
        value.cast("float").cast("double"), policy.stats[feature], policy.clip
    )


def fit_imitation_policy(logged_actions: DataFrame, window: int) -> Policy:
    """Fit a policy to ``logged_actions`` by ridge regression on each step's latest feature vector.

    Returns a no-op policy if there are no logged actions.
    """
    weights = np.zeros((window, len(FEATURES), len(ACTION_COLUMNS)))
    bias = np.zeros(len(ACTION_COLUMNS))
    policy = Policy(compute_column_stats(logged_actions), IMITATION_CLIP, weights, bias)
    examples = logged_actions.withColumns(
        {name: _standardize_input(col(name), name, policy) for name in FEATURES}
    )
    for k, model in enumerate(
        fit_ridge(examples, FEATURES, ACTION_COLUMNS, IMITATION_PENALTY).values()
    ):
        weights[-1, :, k] = model.slopes
        bias[k] = model.intercept - np.dot(model.slopes, model.means)
    return policy


def fit_imitation_policy_before(
    cutoff: datetime, features: DataFrame, updates: DataFrame, window: int
) -> Policy:
    """Fit an imitation policy on the logged ``updates`` for steps before ``cutoff``."""
    logged_actions = score_actions(
        features.filter(col("event_ts") < timestamp_literal(cutoff)), updates
    )
    return fit_imitation_policy(
        logged_actions.select(*FEATURES, *ACTION_COLUMNS), window
    )


def roll_out(policy: Policy, features: DataFrame, start: datetime) -> DataFrame:
    """Compute the policy's actions and rewards for steps at or after ``start``."""
    return (
        policy.act(with_improvement(features))
        .filter(col("event_ts") >= timestamp_literal(start))
        .withColumn("reward", reward())
        .withColumn("cumulative_reward", cumulative_reward())
        .select(
            "seq",
            *STEP_KEY,
            "episode",
            *ACTION_COLUMNS,
            "improvement",
            "reward",
            "cumulative_reward",
        )
    )


def policy_rollout(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    policy_path: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
    horizon: HorizonSettings = HorizonSettings(),
) -> DataFrame:
    """Roll out a saved policy from ``cutoff`` onward and write its actions and cumulative rewards.

    If ``policy_path`` is omitted, a policy is first fitted on the actions logged before ``cutoff``
    and saved as ``imitated_policy``. Actions are written to ``proposed_plan_updates``, which
    includes the ``plan_updates`` columns; each action takes its ``seq`` from its step's event.
    """
    output_dir = output_dir or new_scratch_path(spark, "agent")
    features = read_features(spark, data_dir, horizon)
    if policy_path is None:
        features = materialize(features, "features")
        policy_path = f"{output_dir}/{IMITATED_POLICY}"
        updates = read_table(spark, data_dir, PLAN_UPDATES)
        fit_imitation_policy_before(cutoff, features, updates, horizon.window).save(
            spark, policy_path
        )
    rollout = roll_out(Policy.load(spark, policy_path), features, cutoff)
    return write_table(rollout, output_dir, "proposed_plan_updates").drop("seq")
