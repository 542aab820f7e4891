"""Per-partition episode replay and gradient accumulation.

Implements policy gradient with generalised advantage estimation (Schulman et al., 2016) for a
linear Gaussian policy and a linear value function. This module has no dependencies on the rest of
the library, so it can be shipped to executors with the tasks.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

# Parameter matrix layout: one row per observation element, followed by the bias and log standard
# deviation rows. The columns are the two actions, followed by the value estimate.
BIAS_ROW, LOG_STD_ROW = -2, -1
ACTIONS, VALUE = slice(0, 2), 2

# Metrics appended after the gradient in a replay's output. The last six are the sums and sums of
# squares of the running returns, value targets and value errors.
ROLLOUT_METRICS = (
    "episodes",
    "steps",
    "reward",
    "running",
    "running_sq",
    "target",
    "target_sq",
    "error",
    "error_sq",
)

_EPISODE_BATCH_SIZE = 128

BatchAggregator = Callable[[pd.DataFrame], np.ndarray]


def sum_tallies(
    tally: BatchAggregator, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Sum the output of ``tally`` over a partition's episodes and yield one row per element."""
    sums = None
    for batch in batches:
        # Batch episodes of similar length together to reduce padding.
        sorted_batch = batch.iloc[np.argsort(batch["vectors"].map(len))]
        for start in range(0, len(batch), _EPISODE_BATCH_SIZE):
            partial_sums = tally(sorted_batch.iloc[start : start + _EPISODE_BATCH_SIZE])
            sums = partial_sums if sums is None else sums + partial_sums
    if sums is not None:
        yield pd.DataFrame({"position": np.arange(len(sums)), "value": sums})


@dataclass(frozen=True)
class ReplaySettings:
    """Observation, reward and discounting settings for episode replay."""

    window: int
    centre: np.ndarray
    scale: np.ndarray
    clip: float
    rise_rewards: np.ndarray
    change_penalty: float
    discount: float
    decay: float
    reward_memory: float

    def unpack(self, episodes: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Return right-padded feature vectors by episode and step, and a mask of valid steps."""
        num_features = len(self.centre)
        lengths = episodes["vectors"].map(len).to_numpy() // num_features
        step_mask = np.arange(lengths.max()) < lengths[:, None]
        vectors = np.zeros((*step_mask.shape, num_features))
        vectors[step_mask] = np.concatenate(episodes["vectors"].tolist()).reshape(
            -1, num_features
        )
        return vectors, step_mask

    def observe(self, vectors: np.ndarray, step_mask: np.ndarray) -> np.ndarray:
        """Return one standardised observation per valid step, with a 1 appended for the bias."""
        padded = np.pad(vectors, [(0, 0), (self.window - 1, 0), (0, 0)])
        scaled = np.clip((padded - self.centre) * self.scale, -self.clip, self.clip)
        flat = scaled.reshape(len(vectors), -1)
        num_features = len(self.centre)
        windows = np.lib.stride_tricks.sliding_window_view(
            flat, self.window * num_features, axis=1
        )
        return np.pad(
            windows[:, ::num_features][step_mask], [(0, 0), (0, 1)], constant_values=1.0
        )

    def observation_products(self, episodes: pd.DataFrame) -> np.ndarray:
        obs = self.observe(*self.unpack(episodes))
        return (obs.T @ obs).ravel()


@dataclass(frozen=True)
class PolicyGradientAggregator:
    """Batch aggregator returning the gradient at ``parameters``, followed by ``ROLLOUT_METRICS``.

    Exploration noise depends only on ``noise_seed`` and the episode id, so rollouts are
    deterministic across task retries. Without a seed, the policy takes its mean action, as in
    evaluation.

    Most of the reward comes from signals the agent cannot influence. Antithetic sampling, which
    replays each episode with both the noise and its negation, cancels that part of the gradient.
    """

    rules: ReplaySettings
    parameters: np.ndarray
    reward_spread: float
    noise_seed: tuple[int, ...] | None

    def __call__(self, episodes: pd.DataFrame) -> np.ndarray:
        vectors, step_mask = self.rules.unpack(episodes)
        obs = self.rules.observe(vectors, step_mask)
        signal_rewards = (
            np.diff(vectors, axis=1, prepend=0.0) @ self.rules.rise_rewards
        )[step_mask]
        if self.noise_seed is None:
            return self._play(obs, signal_rewards, step_mask, np.zeros((len(obs), 2)))
        noise = np.concatenate(
            [
                np.random.default_rng(
                    [*self.noise_seed, abs(episode_id)]
                ).standard_normal((num_steps, 2))
                for episode_id, num_steps in zip(
                    episodes["episode_id"], step_mask.sum(axis=1), strict=True
                )
            ]
        )
        return (
            sum(
                self._play(obs, signal_rewards, step_mask, sign * noise)
                for sign in (1, -1)
            )
            / 2
        )

    def _play(
        self,
        obs: np.ndarray,
        signal_rewards: np.ndarray,
        step_mask: np.ndarray,
        noise: np.ndarray,
    ) -> np.ndarray:
        settings = self.rules
        action_std = np.exp(self.parameters[LOG_STD_ROW, ACTIONS])
        outputs = obs @ self.parameters[:LOG_STD_ROW]
        actions = np.clip(outputs[:, ACTIONS] + action_std * noise, -1, 1)

        rewards, values = np.zeros((2, *step_mask.shape))
        rewards[step_mask] = signal_rewards - settings.change_penalty * np.linalg.norm(
            actions, axis=1
        )
        values[step_mask] = outputs[:, VALUE]
        next_values = np.pad(values[:, 1:], [(0, 0), (0, 1)])
        td_residuals = (
            rewards / self.reward_spread + settings.discount * next_values - values
        )
        reversed_advantages = _discounted_sums(
            td_residuals[:, ::-1], settings.discount * settings.decay
        )
        advantages = reversed_advantages[:, ::-1][step_mask]

        # The value target is the estimate plus the advantage, so the value error is the advantage.
        output_grads = np.column_stack(
            [advantages[:, None] * noise / action_std, advantages]
        )
        log_std_grads = np.append(advantages @ (noise**2 - 1), 0.0)
        metrics = [len(step_mask), len(obs), rewards.sum()]
        running_returns = _discounted_sums(rewards, settings.reward_memory)[step_mask]
        for series in (running_returns, advantages + outputs[:, VALUE], advantages):
            metrics += [series.sum(), series @ series]
        return np.concatenate([(obs.T @ output_grads).ravel(), log_std_grads, metrics])


def _discounted_sums(values: np.ndarray, discount: float) -> np.ndarray:
    """Compute discounted cumulative sums per episode: ``s[t] = x[t] + discount * s[t - 1]``."""
    weights = discount ** np.arange(values.shape[1])
    return np.cumsum(values / weights, axis=1) * weights
