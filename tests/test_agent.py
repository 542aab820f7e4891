from collections import defaultdict
from dataclasses import replace
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from pulseloom.agent.features import (
    AGENT_FEATURES,
    FEATURES,
    HorizonSettings,
    agent_features,
    build_features,
    stack_observations,
)
from pulseloom.agent.moments import Moments
from pulseloom.agent.policy import Policy, policy_rollout
from pulseloom.agent.rewards import ACTION_COLUMNS, score_actions
from pulseloom.agent.scaling import update_stats, load_stats
from pulseloom.agent.training import (
    TrainingState,
    TrainingSchedule,
    build_replay_settings,
    train_policy,
)
from pulseloom.agent.values import VALUE_FEATURES, action_values, value_model
from pulseloom.defaults import TRAINING_CUTOFF
from pulseloom.sources.schemas import PLAN_UPDATES
from tests.support import (
    assert_same_rows,
    index_by_key,
    append_table_file,
    run_sql_spec,
    make_facts,
    make_df,
    records,
    read_arrow_table,
    utc,
    values,
)

NOON = utc("2026-01-05 12:00")
STEP_KEY_COLUMNS = ["user_id", "step"]


@pytest.fixture(scope="module")
def feature_dir(spark, small_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("features"))
    agent_features(spark, small_dir, output_dir)
    return output_dir


@pytest.fixture(scope="module")
def logged_steps(small_dir):
    """Return all steps, left-joined with their logged actions, rewards and discounted returns."""
    steps = pd.DataFrame(run_sql_spec(small_dir, "agent_features"))
    for spec in ("action_reward", "discounted_advantages"):
        steps = steps.merge(pd.DataFrame(run_sql_spec(small_dir, spec)), how="left")
    return steps.sort_values(STEP_KEY_COLUMNS, ignore_index=True)


def test_computes_features_observations_and_rewards_for_short_history(spark):
    def make_event(seq, heart_rate, event_ts):
        return {
            "seq": seq,
            "user_id": "u",
            "heart_rate_bpm": heart_rate,
            "event_ts": event_ts,
        }

    def make_feedback(exertion, event_ts, user_id="u"):
        return {
            "user_id": user_id,
            "perceived_exertion": exertion,
            "event_ts": event_ts,
        }

    before_noon = NOON - timedelta(microseconds=1)
    tables = make_facts(
        spark,
        fitness_events=[
            make_event(5, 100, before_noon),
            *[make_event(7, None, NOON)] * 2,
            make_event(9, 80, None),
        ],
        feedback_events=[
            *(make_feedback(exertion, NOON) for exertion in (9, 2, None)),
            make_feedback(8, None),
            make_feedback(7, before_noon, "v"),
        ],
        sleep_sessions=[{"user_id": "u", "quality": 0.5, "end_ts": NOON}],
    )
    features_df = build_features(tables, HorizonSettings(window=2, episode_length=2))
    columns = ("episode", "episode_step", "avg_hr", "exertion")
    steps = values(features_df, *columns, order="step")
    assert steps == [(0, 1, 100, 0), (0, 2, 50, 2), (1, 1, 40, 0)]
    assert values(
        stack_observations(features_df, window=2), "observation", order="step"
    ) == [
        [0, 0, 0, 0, 0, 100, 0, 0, 0, 0],
        [100, 0, 0, 0, 0, 50, 0, 2, 0.5, 0],
        [0, 0, 0, 0, 0, 40, 0, 0, 0, 0],
    ]

    actions = [(2, 1.0, 1.0), (2, 0.6, 0.8), (2, None, 0.1), (99, 0.1, 0.1)]
    updates = [
        dict(zip(("step", *ACTION_COLUMNS), action, strict=True), user_id="u")
        for action in actions
    ]
    [scored_row] = records(
        score_actions(features_df, make_df(spark, PLAN_UPDATES, updates))
    )
    assert (scored_row["improvement"], scored_row["reward"]) == (2.5, 0.0)


def test_incremental_stats_match_full_dataset_stats(spark, tmp_path):
    readings = 1e6 + np.random.default_rng(0).normal(size=50)
    for batch in (readings[:0], readings[:20], readings[20:]):
        rows = [dict.fromkeys(FEATURES, 0.1) | {"avg_hr": value} for value in batch]
        update_stats(make_df(spark, AGENT_FEATURES, rows), str(tmp_path), str(tmp_path))
    stats = load_stats(spark, str(tmp_path))
    mean = pytest.approx(readings.mean())
    variance = pytest.approx(readings.var())
    assert stats["avg_hr"] == Moments(50, mean, variance)
    assert stats["exertion"].variance == pytest.approx(0)


def test_value_model_matches_least_squares_solution(
    spark, small_dir, feature_dir, logged_steps
):
    examples = logged_steps.dropna(subset="reward")
    features = examples[list(VALUE_FEATURES)].to_numpy()
    target = examples["discounted_return"]
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    num_features = len(VALUE_FEATURES)
    penalty_rows = np.sqrt(0.01 * len(examples)) * np.eye(num_features)
    augmented_target = np.append(target - target.mean(), np.zeros(num_features))
    weights = np.linalg.lstsq(np.vstack([scaled, penalty_rows]), augmented_target)[0]

    fit_metrics = {
        "example_count": len(examples),
        "explained_variance": float(
            1 - np.var(target - scaled @ weights) / np.var(target)
        ),
    }
    terms = [("intercept", target.mean()), *zip(VALUE_FEATURES, weights, strict=True)]
    expected = [
        {"term": term, "weight": float(weight), **fit_metrics} for term, weight in terms
    ]
    assert_same_rows(value_model(spark, [small_dir, feature_dir]), expected)


def test_action_values_satisfy_bellman_equation(
    spark, small_dir, feature_dir, logged_steps
):
    q_table = index_by_key(
        action_values(spark, [small_dir, feature_dir]), "state_no", "action_no"
    )
    max_q_by_state = pd.DataFrame(q_table.values()).groupby("state_no")["q_value"].max()
    targets, state = defaultdict(list), 0
    for step in logged_steps.itertuples():
        prev_state = 0 if step.episode_step == 1 else state
        state = (
            9 * np.digitize(step.avg_hr, [95, 120])
            + 3 * np.digitize(step.exertion, [0, 5], right=True)
            + (0 if step.sleep_quality <= 0 else 1 if step.sleep_quality < 70 else 2)
        )
        if not np.isnan(step.reward):
            action = 2 * (step.delta_intensity > 0) + (step.delta_duration > 0)
            next_value = 0 if step.episode_step == 100 else max_q_by_state.get(state, 0)
            targets[prev_state, action].append(step.reward + 0.995 * next_value)

    assert q_table.keys() == targets.keys()
    for state_action, row in q_table.items():
        assert row["transitions"] == len(targets[state_action])
        assert row["q_value"] == pytest.approx(
            np.mean(targets[state_action]), rel=0, abs=5e-11
        )


def test_imitation_policy_beats_mean_baseline_and_ignores_actions_after_cutoff(
    spark, small_dir, feature_dir, logged_steps, tmp_path
):
    rollout = records(policy_rollout(spark, [small_dir, feature_dir]))
    holdout = logged_steps[logged_steps["event_ts"] >= TRAINING_CUTOFF].set_index(
        STEP_KEY_COLUMNS
    )[list(ACTION_COLUMNS)]
    baseline = logged_steps[logged_steps["event_ts"] < TRAINING_CUTOFF][
        list(ACTION_COLUMNS)
    ].mean()
    predicted = pd.DataFrame(rollout).set_index(STEP_KEY_COLUMNS).sort_index()
    assert predicted.index.equals(holdout.index)
    assert np.nanmean(
        (predicted[list(ACTION_COLUMNS)] - holdout) ** 2
    ) < 0.8 * np.nanmean((baseline - holdout) ** 2)
    rewards = 0.2 * predicted["improvement"] - 0.5 * np.hypot(
        *(predicted[name] for name in ACTION_COLUMNS)
    )
    cumulative_rewards = rewards.groupby(
        [predicted.index.get_level_values(0), predicted["episode"]]
    ).cumsum()
    assert np.allclose(predicted["cumulative_reward"], cumulative_rewards)

    modified_updates = [
        (
            row | {"delta_intensity": -1.0}
            if (row["user_id"], row["step"]) in holdout.index
            else row
        )
        for row in read_arrow_table(small_dir, PLAN_UPDATES).to_pylist()
    ]
    append_table_file(tmp_path, PLAN_UPDATES, modified_updates)
    assert_same_rows(policy_rollout(spark, [str(tmp_path), feature_dir]), rollout)


def test_policy_returns_zero_actions_without_logged_actions(
    spark, feature_dir, tmp_path
):
    append_table_file(tmp_path, PLAN_UPDATES, [])
    actions_df = (
        policy_rollout(spark, [str(tmp_path), feature_dir])
        .select(*ACTION_COLUMNS)
        .distinct()
    )
    assert records(actions_df) == [dict.fromkeys(ACTION_COLUMNS, 0.0)]


def test_training_improves_resumes_and_saves_policy_for_rollout(
    spark, small_dir, feature_dir, tmp_path
):
    schedule = TrainingSchedule(
        updates=4, evaluate_every=4, initial_action=0.5, exploration=1.0
    )
    first_log = records(
        train_policy(spark, feature_dir, str(tmp_path), schedule=schedule)
    )
    second_log = records(
        train_policy(spark, feature_dir, str(tmp_path), schedule=schedule)
    )
    assert [row["update_no"] for row in first_log + second_log] == [0, 4, 4, 8]
    initial_return, checkpoint_return, resumed_return, final_return = (
        row["eval_return"] for row in first_log + second_log
    )
    assert resumed_return == pytest.approx(checkpoint_return)
    assert initial_return + 1 < checkpoint_return < final_return - 1

    path = str(tmp_path / "best_policy")
    policy = Policy.load(spark, path)
    means, stddevs = np.array([(m.mean, m.spread) for m in policy.stats.values()]).T
    observations = index_by_key(
        run_sql_spec(small_dir, "observation_window"), *STEP_KEY_COLUMNS
    )
    for key, row in index_by_key(
        policy_rollout(spark, feature_dir, policy_path=path), *STEP_KEY_COLUMNS
    ).items():
        vectors = np.reshape(observations[key]["observation"], (30, 5))
        scaled = np.clip((vectors - means) / stddevs, -10, 10)
        action = np.clip(np.tensordot(scaled, policy.weights) + policy.bias, -1, 1)
        assert [row[name] for name in ACTION_COLUMNS] == pytest.approx(action)


def test_training_stops_early_when_evaluations_stop_improving(spark, feature_dir):
    negative_lr_schedule = TrainingSchedule(
        updates=50, learning_rate=-0.4, evaluate_every=1, patience=2
    )
    log_df = train_policy(spark, feature_dir, schedule=negative_lr_schedule)
    assert values(log_df, "is_best", order="update_no") == [True, False, False]


def test_default_schedule_stops_early_near_optimal_return(spark, feature_dir, tmp_path):
    def load_sample_count():
        return Policy.load(spark, str(tmp_path / "policy")).stats["avg_hr"].count

    log = records(train_policy(spark, feature_dir, str(tmp_path)))
    best_return = max(row["eval_return"] for row in log)
    assert log[-1]["update_no"] < TrainingSchedule.updates
    assert log[0]["eval_return"] < log[0]["idle_return"] - 0.5 < best_return

    first_run_count = load_sample_count()
    train_policy(
        spark, feature_dir, str(tmp_path), schedule=TrainingSchedule(updates=0)
    )
    assert load_sample_count() == 2 * first_run_count


def test_rescaling_to_new_stats_preserves_actions():
    rng = np.random.default_rng(0)
    stats_versions = [
        {name: Moments(9, *rng.uniform(1, 3, 2)) for name in FEATURES} for _ in range(2)
    ]
    policy = Policy(
        stats_versions[0], 10.0, rng.normal(size=(3, 5, 2)), rng.normal(size=2)
    )
    old_settings, new_settings = (
        build_replay_settings(replace(policy, stats=stats), TrainingSchedule())
        for stats in stats_versions
    )
    steps = rng.random((1, 6, 5)), np.ones((1, 6), bool)
    state = TrainingState.starting_from(policy, exploration=1.0)
    original_actions = old_settings.observe(*steps) @ state.parameters[:-1]
    state.rescale(old_settings, new_settings)
    assert new_settings.observe(*steps) @ state.parameters[:-1] == pytest.approx(
        original_actions
    )
