"""Test that jobs expressible in SQL return the same rows as their SQL specs."""

import pytest

from pulseloom.jobs import all_jobs
from pulseloom.sql_specs import list_spec_names
from tests.support import assert_same_rows, run_sql_spec

SPEC_BY_JOB = {name: name for name in list_spec_names() if name in all_jobs()} | {
    "daily_cap_stream": "daily_cap",
    "feedback_workout_stream": "feedback_matches",
    "heart_rate_alert_stream": "heart_rate_alerts",
    "latest_signals_stream": "signal_register",
    "rolling_vitals_stream": "rolling_vitals",
    "weekly_progress_stream": "weekly_progress",
    "wire_profile_stream": "wire_profile",
}

SKEW_HANDLING_JOBS = [
    "agent_features",
    "context_at_request",
    "data_quality_audit",
    "feedback_workout_stream",
    "heart_rate_alert_stream",
    "meal_plan_days",
    "peer_benchmarks",
    "plan_adherence",
    "resolve_users",
    "rolling_vitals_stream",
    "sleep_after_training",
    "workout_sessions",
]


@pytest.mark.parametrize("job", SKEW_HANDLING_JOBS)
def test_splitting_hot_keys_preserves_results(spark, tiny_dir, slice_rows, job):
    slice_rows(1)
    assert_same_rows(
        all_jobs()[job](spark, tiny_dir), run_sql_spec(tiny_dir, SPEC_BY_JOB[job])
    )
