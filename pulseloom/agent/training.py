"""Train the coaching policy with reinforcement learning on replayed episodes.

Observations come from logged steps, and the agent's own actions are scored with the standard reward
function. Training is data-parallel: in each pass every task replays its episodes, Spark sums the
gradients, and only the sum (a few hundred values) is collected to update the parameters.

A full pass over the episodes is expensive, so updates use the natural gradient (Kakade, 2001). The
observation features are highly correlated, so it converges in tens of passes where the vanilla
policy gradient would need thousands.
"""

from dataclasses import astuple, dataclass, field, replace
from functools import partial
from typing import NamedTuple, Self

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.agent import replay
from pulseloom.agent.features import (
    FEATURES,
    HorizonSettings,
    pack_episodes,
    read_features,
)
from pulseloom.agent.moments import Moments
from pulseloom.agent.policy import Policy
from pulseloom.agent.replay import (
    ACTIONS,
    BIAS_ROW,
    LOG_STD_ROW,
    VALUE,
    PolicyGradientAggregator,
    ReplaySettings,
)
from pulseloom.agent.rewards import (
    ACTION_COLUMNS,
    GAE_LAMBDA,
    CHANGE_PENALTY,
    DISCOUNT,
    IMPROVEMENT_WEIGHT,
    REWARDED_SIGNALS,
)
from pulseloom.agent.scaling import (
    CLIP_LIMIT,
    REWARD_NORM_DISCOUNT,
    FeatureStats,
    compute_column_stats,
)
from pulseloom.sources.documents import has_document, load_document, save_document
from pulseloom.sources.tables import DataDir, create_small_table
from pulseloom.workspace import new_scratch_path, materialize

cloudpickle.register_pickle_by_value(replay)

# One user in this many is held out for evaluation.
HOLDOUT_MODULUS = 5

# Limits the step size along low-variance directions of the observations.
DAMPING = 0.05

RolloutTotals = dict[str, float]


@dataclass(frozen=True)
class TrainingSchedule:
    """Hyperparameters for one training run.

    Each update performs one rollout and one gradient step. The step shifts the actions by
    ``learning_rate`` times their exploration noise, decaying linearly to zero at ``updates``, and
    corrects a ``value_rate`` fraction of the value estimate's error. Early stopping usually ends
    the run much sooner, once ``patience`` consecutive evaluations fail to improve on the previous
    best by ``min_gain``.

    A new policy has actions of magnitude about ``initial_action``, and noise with standard
    deviation ``exploration``.
    """

    updates: int = 500
    learning_rate: float = 0.4
    value_rate: float = 0.5
    entropy_weight: float = 0.0001
    evaluate_every: int = 3
    patience: int = 3
    min_gain: float = 0.05
    initial_action: float = 0.02
    exploration: float = 0.2
    seed: int = 0


class Evaluation(NamedTuple):
    """One row of the training log. Returns are averaged over episodes.

    ``idle_return`` is the baseline: the holdout return of a policy that never changes a plan.
    """

    update_no: int
    trained_steps: int
    train_return: float | None
    explained_variance: float | None
    eval_return: float | None
    idle_return: float | None
    is_best: bool


_LOG_SCHEMA = (
    "update_no bigint, trained_steps bigint, train_return double, explained_variance double,"
    " eval_return double, idle_return double, is_best boolean"
)


@dataclass
class TrainingState:
    """Checkpoint state needed to resume training, excluding the policy's scaling statistics."""

    parameters: np.ndarray
    updates: int = 0
    trained_steps: int = 0
    best_return: float | None = None
    returns: Moments = field(default_factory=Moments)

    @classmethod
    def starting_from(cls, policy: Policy, exploration: float) -> Self:
        weights = policy.weights.reshape(-1, len(ACTION_COLUMNS))
        parameters = np.zeros((len(weights) + 2, len(ACTION_COLUMNS) + 1))
        parameters[:LOG_STD_ROW, ACTIONS] = np.vstack([weights, policy.bias])
        parameters[LOG_STD_ROW, ACTIONS] = np.log(exploration)
        return cls(parameters)

    def rescale(self, old: ReplaySettings, new: ReplaySettings) -> None:
        """Adjust the parameters to new scaling statistics while preserving their outputs."""
        weights = self.parameters[:BIAS_ROW].reshape(old.window, len(old.centre), -1)
        self.parameters[BIAS_ROW] += (
            (new.centre - old.centre) * old.scale
        ) @ weights.sum(axis=0)
        weights *= np.divide(
            old.scale, new.scale, out=0 * old.scale, where=new.scale > 0
        )[:, None]

    def save(self, spark: SparkSession, path: str) -> None:
        serialized = {
            "parameters": self.parameters.tolist(),
            "returns": astuple(self.returns),
        }
        save_document(spark, path, vars(self) | serialized)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        doc = load_document(spark, path)
        parsed = {
            "parameters": np.array(doc["parameters"]),
            "returns": Moments(*doc["returns"]),
        }
        return cls(**doc | parsed)


class Trainer:
    """Train ``policy``, checkpointing the latest and best versions to ``output_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        policy: Policy,
        schedule: TrainingSchedule,
        output_dir: str,
    ) -> None:
        self._spark = spark
        self._start = policy
        self._schedule = schedule
        self._folder = output_dir
        self._rules = build_replay_settings(policy, schedule)
        self._progress_path = f"{output_dir}/training_progress"
        if has_document(spark, self._progress_path):
            self._progress = TrainingState.load(spark, self._progress_path)
        else:
            self._progress = TrainingState.starting_from(policy, schedule.exploration)
        self._idle_return: float | None = None

    def extend_scaling(self, new_stats: FeatureStats) -> None:
        """Merge this run's feature statistics into the scaling statistics from earlier runs."""
        merged_stats = {
            name: self._start.stats[name] + new_stats[name] for name in FEATURES
        }
        self._start = replace(self._start, stats=merged_stats)
        old_settings, self._rules = self._rules, build_replay_settings(
            self._start, self._schedule
        )
        self._progress.rescale(old_settings, self._rules)

    def train(self, train_df: DataFrame, holdout_df: DataFrame) -> list[Evaluation]:
        """Run the training loop and return its log. The first row evaluates the initial policy."""
        schedule = self._schedule
        baseline_params = np.zeros_like(self._progress.parameters)
        self._idle_return = _mean_return(
            self._replay(holdout_df, None, baseline_params)[1]
        )
        log = [self._evaluate(holdout_df)]
        curvature = self._curvature(train_df)
        if curvature is None:
            return log
        for iteration in range(schedule.updates):
            learning_rate = schedule.learning_rate * (1 - iteration / schedule.updates)
            totals = self._update(train_df, curvature, learning_rate)
            if (
                iteration + 1
            ) % schedule.evaluate_every == 0 or iteration + 1 == schedule.updates:
                log.append(self._evaluate(holdout_df, totals))
                if _should_stop_early(log, schedule):
                    break
        return log

    def _curvature(self, episodes: DataFrame) -> np.ndarray | None:
        """Return the observations' damped second-moment matrix, or None without episodes."""
        dim = len(self._progress.parameters) - 1
        products = _aggregate_episodes(
            episodes, self._rules.observation_products, dim * dim
        )
        steps = products[-1]
        return (
            products.reshape(dim, dim) / steps + DAMPING * np.eye(dim)
            if steps
            else None
        )

    def _update(
        self, episodes: DataFrame, curvature: np.ndarray, lr: float
    ) -> RolloutTotals:
        state = self._progress
        seed = (self._schedule.seed, state.updates)
        if not state.returns.count:
            state.returns = _moments(self._replay(episodes, seed)[1], "running")
        gradient, totals = self._replay(episodes, seed)
        state.parameters += self._natural_step(
            gradient / totals["steps"], curvature, lr
        )
        state.updates += 1
        state.trained_steps += int(totals["steps"])
        state.returns += _moments(totals, "running")
        return totals

    def _natural_step(
        self, gradient: np.ndarray, curvature: np.ndarray, lr: float
    ) -> np.ndarray:
        """Return a normalized natural gradient step, using a Gaussian policy's Fisher matrix."""
        entropy_bonus = self._schedule.entropy_weight / self._progress.returns.spread
        gradient[LOG_STD_ROW, ACTIONS] += entropy_bonus
        weight_step = np.linalg.solve(curvature, gradient[:LOG_STD_ROW])
        weight_step[:, ACTIONS] *= np.exp(
            2 * self._progress.parameters[LOG_STD_ROW, ACTIONS]
        )
        step = np.vstack([weight_step, gradient[LOG_STD_ROW] / 2])
        fisher_norm = np.sqrt(np.sum(step[:, ACTIONS] * gradient[:, ACTIONS]))
        step[:, ACTIONS] *= lr / max(fisher_norm, 1e-12)
        step[:, VALUE] *= self._schedule.value_rate
        return step

    def _evaluate(
        self, holdout_df: DataFrame, totals: RolloutTotals | None = None
    ) -> Evaluation:
        """Evaluate the policy's mean actions on the holdout set and save a checkpoint."""
        state = self._progress
        score = _mean_return(self._replay(holdout_df, noise_seed=None)[1])
        is_best = (
            score is None or state.best_return is None or score > state.best_return
        )
        policy = replace(
            self._start,
            weights=state.parameters[:BIAS_ROW, ACTIONS].reshape(
                self._start.weights.shape
            ),
            bias=state.parameters[BIAS_ROW, ACTIONS],
        )
        policy.save(self._spark, f"{self._folder}/policy")
        if is_best:
            state.best_return = score
            policy.save(self._spark, f"{self._folder}/best_policy")
        state.save(self._spark, self._progress_path)
        metrics = (
            (_mean_return(totals), _explained_variance(totals))
            if totals
            else (None, None)
        )
        counters = state.updates, state.trained_steps
        return Evaluation(*counters, *metrics, score, self._idle_return, is_best)

    def _replay(
        self,
        episodes: DataFrame,
        noise_seed: tuple[int, ...] | None,
        parameters: np.ndarray | None = None,
    ) -> tuple[np.ndarray, RolloutTotals]:
        parameters = self._progress.parameters if parameters is None else parameters
        agg = PolicyGradientAggregator(
            self._rules, parameters, self._progress.returns.spread, noise_seed
        )
        sums = _aggregate_episodes(
            episodes, agg, parameters.size + len(replay.ROLLOUT_METRICS)
        )
        totals = dict(
            zip(replay.ROLLOUT_METRICS, sums[parameters.size :].tolist(), strict=True)
        )
        return sums[: parameters.size].reshape(parameters.shape), totals


def _should_stop_early(log: list[Evaluation], schedule: TrainingSchedule) -> bool:
    """Check for a plateau in the holdout return, or the training return without a holdout set."""
    scores = [
        row.train_return if row.eval_return is None else row.eval_return for row in log
    ]
    scores = [score for score in scores if score is not None]
    earlier = scores[: -schedule.patience]
    recent = scores[-schedule.patience :]
    return bool(earlier) and max(recent) < max(earlier) + schedule.min_gain


def _aggregate_episodes(
    episodes: DataFrame, agg: replay.BatchAggregator, size: int
) -> np.ndarray:
    partials = episodes.mapInPandas(
        partial(replay.sum_tallies, agg), "position int, value double"
    )
    totals = partials.groupBy("position").agg(F.sum("value").alias("value")).toArrow()
    sums = np.zeros(size)
    sums[totals["position"].to_numpy()] = totals["value"].to_numpy()
    return sums


def _moments(totals: RolloutTotals, metric: str) -> Moments:
    steps = totals["steps"]
    mean = totals[metric] / steps
    return Moments(int(steps), mean, max(totals[f"{metric}_sq"] / steps - mean**2, 0.0))


def _mean_return(totals: RolloutTotals) -> float | None:
    return totals["reward"] / totals["episodes"] if totals["episodes"] else None


def _explained_variance(totals: RolloutTotals) -> float | None:
    variance = _moments(totals, "target").variance
    return 1 - _moments(totals, "error").variance / variance if variance else None


def build_replay_settings(policy: Policy, schedule: TrainingSchedule) -> ReplaySettings:
    stats = [policy.stats[name] for name in FEATURES]
    return ReplaySettings(
        window=len(policy.weights),
        centre=np.array([moments.mean for moments in stats]),
        scale=np.array(
            [1 / moments.spread if moments.variance else 0.0 for moments in stats]
        ),
        clip=policy.clip,
        rise_rewards=IMPROVEMENT_WEIGHT * np.isin(FEATURES, REWARDED_SIGNALS),
        change_penalty=CHANGE_PENALTY,
        discount=DISCOUNT,
        decay=GAE_LAMBDA,
        reward_memory=REWARD_NORM_DISCOUNT,
    )


def build_replay_episodes(features: DataFrame) -> DataFrame:
    """Return one row per episode with concatenated vectors and a user-level holdout flag."""
    return pack_episodes(features).selectExpr(
        "xxhash64(user_id, episode) AS episode_id",
        f"pmod(xxhash64(user_id), {HOLDOUT_MODULUS}) = 0 AS is_held_out",
        "vectors",
    )


def compute_step_stats(episodes: DataFrame) -> FeatureStats:
    num_features = len(FEATURES)
    steps = episodes.selectExpr(
        "vectors", f"explode(sequence(0, size(vectors) - 1, {num_features})) AS start"
    ).selectExpr(
        *(f"vectors[start + {index}] AS {name}" for index, name in enumerate(FEATURES))
    )
    return compute_column_stats(steps)


def init_random_policy(
    stats: FeatureStats, window: int, schedule: TrainingSchedule
) -> Policy:
    """Initialize a policy with small random weights, so it makes only small plan changes."""
    shape = (window, len(FEATURES), len(ACTION_COLUMNS))
    weight_std = schedule.initial_action / np.sqrt(window * len(FEATURES))
    weights = np.random.default_rng(schedule.seed).normal(0, weight_std, shape)
    return Policy(stats, CLIP_LIMIT, weights, np.zeros(len(ACTION_COLUMNS)))


def train_policy(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    start_from: str | None = None,
    schedule: TrainingSchedule = TrainingSchedule(),
    horizon: HorizonSettings = HorizonSettings(),
) -> DataFrame:
    """Train the coaching policy with periodic evaluation and early stopping; return the log.

    Each evaluation saves ``policy``, and ``best_policy`` if it is the best so far. Training resumes
    from the checkpoint in ``output_dir`` if there is one. Otherwise it starts from the policy at
    ``start_from``, if given, or from a random policy. A loaded policy's scaling statistics are
    updated with the new steps.
    """
    output_dir = output_dir or new_scratch_path(spark, "agent")
    episodes = materialize(
        build_replay_episodes(read_features(spark, data_dir, horizon)), "episodes"
    )
    train_df = episodes.where("NOT is_held_out")
    holdout_df = episodes.where("is_held_out")
    if has_document(spark, f"{output_dir}/policy"):
        start_from = f"{output_dir}/policy"
    stats = compute_step_stats(train_df)
    if start_from:
        trainer = Trainer(spark, Policy.load(spark, start_from), schedule, output_dir)
        trainer.extend_scaling(stats)
    else:
        policy = init_random_policy(stats, horizon.window, schedule)
        trainer = Trainer(spark, policy, schedule, output_dir)
    return create_small_table(spark, trainer.train(train_df, holdout_df), _LOG_SCHEMA)
