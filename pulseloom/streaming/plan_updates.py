"""Apply a saved coaching policy to a stream of workout events."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, desc, inline, lit, struct

from pulseloom.agent.features import (
    FEATURES,
    SIGNALS,
    VITALS,
    HorizonSettings,
    enrich_steps,
    read_features,
    extract_signal_readings,
    select_step_events,
    with_rolling_vitals,
)
from pulseloom.agent.policy import IMITATED_POLICY, Policy, fit_imitation_policy_before
from pulseloom.agent.rewards import ACTION_COLUMNS, reward, with_improvement
from pulseloom.defaults import TRAINING_CUTOFF
from pulseloom.operators.selection import top_n_per_key
from pulseloom.sources.documents import has_document
from pulseloom.sources.schemas import FITNESS_EVENTS, PLAN_UPDATES, ddl
from pulseloom.sources.sinks import AppendTable, KeyedTable
from pulseloom.sources.tables import DataDir, read_table, stream_table, union_all
from pulseloom.streaming.runner import StreamSettings, run_stream
from pulseloom.streaming.vitals import filter_new_events
from pulseloom.workspace import cached, new_scratch_path, materialize, materialized

_STEP_COLUMNS = {
    "step": "bigint",
    "seq": "bigint",
    "episode": "bigint",
} | dict.fromkeys(FEATURES, "double")
_OUTCOME_COLUMNS = dict.fromkeys([*ACTION_COLUMNS, "improvement", "reward"], "double")
_UPDATE_COLUMNS = {"user_id": "string"} | _STEP_COLUMNS | _OUTCOME_COLUMNS
_STATE_COLUMNS = _STEP_COLUMNS | dict.fromkeys(VITALS.values(), "bigint")


class LiveCoach:
    """Applies the policy to each micro-batch, keeping only each user's latest steps as state.

    That state is enough to compute the next step's rolling means, observation vectors and step
    number.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        policy: Policy,
        horizon: HorizonSettings,
        pace: StreamSettings,
    ) -> None:
        self._policy = policy
        self._horizon = horizon
        self._pace = pace
        self.updates = AppendTable(
            spark, f"{output_dir}/live_plan_updates", ddl(_UPDATE_COLUMNS)
        )
        self._state = KeyedTable(
            spark,
            f"{output_dir}/recent_steps",
            f"user_id string, steps array<struct<{ddl(_STATE_COLUMNS)}>>",
            key=["user_id"],
        )

    def advance(self, events: DataFrame, readings: DataFrame) -> None:
        """Append the batch's plan updates, then update the state. Both writes are idempotent."""
        users = events.select("user_id").distinct()
        with cached(self._state.read(keys=users)) as state:
            previous_steps = state.select("user_id", inline("steps"))
            with materialized(self._new_steps(events, state, previous_steps)) as steps:
                signals = readings.join(users, "user_id", "left_semi")
                with materialized(
                    enrich_steps(steps, signals, self._horizon)
                ) as features:
                    self._publish(features, previous_steps)
                    raw_vitals = steps.select("seq", *VITALS.values())
                    self._remember(
                        union_all([features.join(raw_vitals, "seq"), previous_steps])
                    )

    def _new_steps(
        self, events: DataFrame, state: DataFrame, previous_steps: DataFrame
    ) -> DataFrame:
        """Return the events after each user's last step, with continued numbering and rolling means."""
        progress = state.selectExpr(
            "user_id",
            "array_max(steps.seq) AS last_seq",
            "array_min(steps.step) - 1 AS forgotten",
        )
        new_events = filter_new_events(
            events, progress, self.updates, self._pace
        ).fillna(0, "forgotten")
        combined = union_all(
            [new_events, previous_steps.select("user_id", "seq", *VITALS.values())]
        )
        rolling_means = with_rolling_vitals(combined, self._horizon.window).filter(
            "forgotten IS NOT NULL"
        )
        return rolling_means.selectExpr(
            *events.columns, "step + forgotten AS step", *VITALS
        )

    def _publish(self, features: DataFrame, previous_steps: DataFrame) -> None:
        combined = union_all([features.withColumn("is_new", lit(True)), previous_steps])
        actions = self._policy.act(with_improvement(combined)).filter("is_new")
        with cached(
            actions.withColumn("reward", reward()).select(*_UPDATE_COLUMNS)
        ) as updates:
            self.updates.append(updates)

    def _remember(self, steps: DataFrame) -> None:
        history_size = max(self._horizon.window, len(self._policy.weights))
        latest_steps = top_n_per_key(
            steps, ["user_id"], [desc("step")], history_size, rank="age"
        )
        self._state.upsert(
            latest_steps.groupBy("user_id").agg(
                collect_list(struct(*_STATE_COLUMNS)).alias("steps")
            )
        )


def plan_updates_stream(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    policy_path: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
    horizon: HorizonSettings = HorizonSettings(),
    pace: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Append a saved policy's plan update to ``live_plan_updates`` for each incoming workout event.

    Without ``policy_path``, the first run trains and saves the same policy as ``policy_rollout``,
    and restarts reuse it. Signals are reloaded for each batch.
    """
    output_dir = output_dir or new_scratch_path(spark, "live")
    if policy_path is None:
        policy_path = f"{output_dir}/{IMITATED_POLICY}"
        if not has_document(spark, policy_path):
            features = materialize(read_features(spark, data_dir, horizon), "features")
            logged_updates = read_table(spark, data_dir, PLAN_UPDATES)
            fit_imitation_policy_before(
                cutoff, features, logged_updates, horizon.window
            ).save(spark, policy_path)
    coach = LiveCoach(spark, output_dir, Policy.load(spark, policy_path), horizon, pace)

    def process_batch(events: DataFrame) -> None:
        tables = {
            table: read_table(spark, data_dir, table) for table, _ in SIGNALS.values()
        }
        coach.advance(events, extract_signal_readings(tables))

    events = select_step_events(stream_table(spark, data_dir, FITNESS_EVENTS))
    run_stream(
        events, pace.in_seq_order(process_batch), output_dir, "plan_updates", pace
    )
    return coach.updates.read()
