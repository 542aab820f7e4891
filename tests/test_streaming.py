"""Test that streaming views are unaffected by micro-batch boundaries, crashes and restarts."""

import threading
import time

import pytest

from pulseloom.agent.features import FEATURES
from pulseloom.agent.policy import policy_rollout
from pulseloom.jobs import all_jobs
from pulseloom.sources.schemas import (
    FACTS,
    FEEDBACK_EVENTS,
    FITNESS_EVENTS,
    PLAN_UPDATES,
    USERS,
    WIRE_ENTRIES,
)
from pulseloom.sources.sinks import AppendTable, KeyedTable
from pulseloom.streaming.caps import build_slot_candidates, assign_slots
from pulseloom.streaming.matching import feedback_workout_stream
from pulseloom.streaming.plan_updates import plan_updates_stream
from pulseloom.streaming.progress import weekly_progress_stream
from pulseloom.streaming.runner import StreamSettings
from tests.support import (
    assert_same_rows,
    append_table_file,
    run_sql_spec,
    make_facts,
    failing_once,
    read_arrow_table,
    utc,
    values,
)

# Job name -> (SQL spec, whether it requires ordered input, final write of each micro-batch).
STREAMING_VIEWS = {
    "daily_cap_stream": ("daily_cap", True, (AppendTable, "append_unchecked")),
    "rolling_vitals_stream": ("rolling_vitals", True, (KeyedTable, "upsert")),
    "heart_rate_alert_stream": ("heart_rate_alerts", False, (AppendTable, "append")),
    "latest_signals_stream": ("signal_register", False, (KeyedTable, "upsert")),
    "weekly_progress_stream": ("weekly_progress", False, (KeyedTable, "_write")),
    "feedback_workout_stream": (
        "feedback_matches",
        False,
        (AppendTable, "append_unchecked"),
    ),
    "wire_profile_stream": ("wire_profile", False, (KeyedTable, "replace")),
}
ENTRIES_PER_BATCH = {"daily_cap_stream": 2000, "rolling_vitals_stream": 5000}


@pytest.mark.parametrize("job", STREAMING_VIEWS)
def test_stream_matches_sql_spec_across_batches_crashes_and_restarts(
    spark, small_dir, tmp_path, job
):
    spec, requires_order, last_write = STREAMING_VIEWS[job]
    input_dir = tmp_path / "in"
    append_table_file(input_dir, USERS, read_arrow_table(small_dir, USERS))

    def append_chunk(index):
        """Append one third of each table, adding duplicate rows to the fitness events."""
        for table in (*FACTS, WIRE_ENTRIES):
            rows = read_arrow_table(small_dir, table).sort_by("seq")
            chunk_range = range(len(rows) * index // 3, len(rows) * (index + 1) // 3)
            positions = list(
                chunk_range if requires_order else range(index, len(rows), 3)
            )
            if table is FITNESS_EVENTS:
                positions += range(0, chunk_range.start, 6)
            append_table_file(input_dir, table, rows.take(positions))

    def run_stream():
        settings = StreamSettings(
            files_per_batch=1, entries_per_batch=ENTRIES_PER_BATCH.get(job)
        )
        return all_jobs()[job](
            spark, str(input_dir), str(tmp_path / "out"), pace=settings
        )

    append_chunk(0)
    append_chunk(1)
    with failing_once(*last_write, at_call=2):
        run_stream()
    append_chunk(2)
    run_stream()
    assert_same_rows(run_stream(), run_sql_spec(small_dir, spec))


@pytest.mark.parametrize("rows_per_slice", [10**6, 1])
def test_feedback_matching_handles_nulls_duplicates_and_late_data(
    spark, tmp_path, slice_rows, rows_per_slice
):
    def make_event(seq, hour, user_id="u", **readings):
        event_ts = hour and utc(f"2026-01-05 {hour}:00")
        return {"seq": seq, "user_id": user_id, "event_ts": event_ts, **readings}

    def append_and_match(feedback, workouts):
        append_table_file(tmp_path, FEEDBACK_EVENTS, feedback)
        append_table_file(tmp_path, FITNESS_EVENTS, workouts)
        matches_df = feedback_workout_stream(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return values(
            matches_df, "seq", "workout_count", "training_s", "peak_hr", order="seq"
        )

    slice_rows(rows_per_slice)
    assert append_and_match([], []) == []
    feedback = [
        make_event(1, 12),
        make_event(2, 12, ""),
        make_event(3, 12, None),
        make_event(4, None),
    ]
    morning_workouts = [make_event(seq, 10, duration_s=1) for seq in range(1, 71)]
    invalid_workouts = [
        make_event(71, 10, None, duration_s=9),
        make_event(72, None, duration_s=9),
    ]
    assert append_and_match(feedback, morning_workouts * 2 + invalid_workouts) == [
        (1, 70, 70, None),
        (2, 0, 0, None),
    ]
    late_workouts = [
        make_event(73, 12, duration_s=-5, heart_rate_bpm=150),
        make_event(74, 13),
        make_event(75, 11, ""),
    ]
    assert append_and_match([], morning_workouts[:3] + late_workouts) == [
        (1, 71, 70, 150),
        (2, 1, 0, None),
    ]


def test_streaming_plan_updates_match_rollout_across_crash_and_restart(
    spark, tiny_dir, tmp_path
):
    def run_stream():
        output_dir = str(tmp_path / "out")
        settings = StreamSettings(entries_per_batch=500)
        return plan_updates_stream(
            spark, str(input_dir), output_dir, policy_path=policy_path, pace=settings
        )

    input_dir = tmp_path / "in"
    policy_path = str(tmp_path / "imitated_policy")
    rollout_df = policy_rollout(spark, tiny_dir, str(tmp_path)).drop(
        "cumulative_reward"
    )
    for table in (*FACTS[1:], PLAN_UPDATES):
        append_table_file(input_dir, table, read_arrow_table(tiny_dir, table))
    events = read_arrow_table(tiny_dir, FITNESS_EVENTS).sort_by("seq")
    append_table_file(input_dir, FITNESS_EVENTS, events[1:700:2])
    append_table_file(input_dir, FITNESS_EVENTS, events[:700:2])
    with failing_once(KeyedTable, "upsert", at_call=2):
        run_stream()
    append_table_file(
        input_dir,
        FITNESS_EVENTS,
        events.take([*range(0, 700, 7), *range(700, len(events))]),
    )
    updates_df = run_stream()

    columns = ["user_id", "step", "seq", "episode", *FEATURES]
    expected_steps = [
        {name: row[name] for name in columns}
        for row in run_sql_spec(tiny_dir, "agent_features")
    ]
    assert_same_rows(updates_df.select(columns), expected_steps)
    matched_df = updates_df.join(rollout_df, ["user_id", "step"], "left_semi")
    assert_same_rows(matched_df.select(rollout_df.columns), rollout_df)


def test_partially_written_batch_is_assigned_only_remaining_slots(spark):
    meals = [{"user_id": "u", "log_ts": utc("2026-01-05")}] * 5
    candidates_df = build_slot_candidates(make_facts(spark, nutrition_logs=meals))
    written_df = assign_slots(candidates_df).filter("slot = 2")
    assert values(
        assign_slots(candidates_df, written_df), "seq", "slot", order="seq"
    ) == [(1, 1), (3, 3)]


def test_live_stream_ingests_new_files_until_stopped(spark, tmp_path):
    def make_workout(seq):
        return {
            "seq": seq,
            "user_id": "u",
            "event_id": "e",
            "event_ts": utc("2026-01-05"),
        }

    def run_stream():
        settings = StreamSettings(live=True, interval="1 second")
        results.append(weekly_progress_stream(spark, str(tmp_path), pace=settings))

    results = []
    stream_thread = threading.Thread(target=run_stream, daemon=True)
    append_table_file(tmp_path, FITNESS_EVENTS, [make_workout(1)])
    stream_thread.start()
    while stream_thread.is_alive() and not spark.streams.active:
        time.sleep(0.1)
    [query] = spark.streams.active
    try:
        query.processAllAvailable()
        append_table_file(tmp_path, FITNESS_EVENTS, map(make_workout, (1, 2, 3)))
        query.processAllAvailable()
    finally:
        query.stop()
        stream_thread.join()
    assert values(results[0], "workout_count", "workouts_met", order="user_id") == [
        (3, True)
    ]
