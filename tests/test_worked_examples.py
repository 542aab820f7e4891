"""Test jobs against small hand-computed examples covering ties, nulls and boundary values."""

import math
from datetime import date

import pytest
from pytest import approx

from pulseloom.agent.features import HorizonSettings
from pulseloom.jobs import all_jobs
from tests.support import make_data_folder, utc, values

MONDAY = date(2026, 1, 5)
NOON = utc("2026-01-05 12:00")
LAST_MOMENT = utc("2026-01-05 23:59:59.999999")
USER_AGED_TWENTY = {"user_id": "u", "date_of_birth": date(2006, 1, 1)}


@pytest.fixture
def run(spark, tmp_path):
    """``run(job, "a b", table=rows)`` runs the job and returns columns a and b, sorted by both."""

    def run_job(job_name, columns, options=None, **tables):
        result_df = all_jobs()[job_name](
            spark, make_data_folder(tmp_path, **tables), **options or {}
        )
        return values(result_df, *columns.split(), order=columns.split())

    return run_job


def at(event_ts=NOON, user="u", **columns):
    return {"user_id": user, "event_ts": event_ts, **columns}


def make_csv_line_rows(file_name, *lines):
    return [{"file_name": f"{file_name}.csv", "line_text": line} for line in lines]


def close(*rows):
    return [approx(row) for row in rows]


# Exertion is 2, 2, 5 and 5 across the four steps, and step 4 starts a new episode. The rewards for
# the steps with an action are therefore 0.4 - 0.25, 0.6 - 0 and 1.0 - 0.5.
COACHING_INPUTS = {
    "options": {"horizon": HorizonSettings(episode_length=3)},
    "fitness_events": [
        at(utc(f"2026-01-0{day}"), heart_rate_bpm=90) for day in (5, 6, 7, 8)
    ],
    "feedback_events": [
        at(utc("2026-01-05"), perceived_exertion=2),
        at(utc("2026-01-07"), perceived_exertion=5),
    ],
    "plan_updates": [
        {"user_id": "u", "step": step, "delta_intensity": x, "delta_duration": y}
        for step, x, y in [
            (1, 1.0, 1.0),
            (1, 0.3, -0.4),
            (2, 0.1, None),
            (3, 0, 0),
            (4, 0, 1.0),
        ]
    ],
}


def test_episode_returns_reset_for_each_episode(run):
    columns = "step reward cumulative_reward episode_return rewarded_steps"
    assert run("episode_returns", columns, **COACHING_INPUTS) == close(
        (1, 0.15, 0.15, 0.75, 2), (3, 0.6, 0.75, 0.75, 2), (4, 0.5, 0.5, 0.5, 1)
    )


def test_scale_rewards_skips_steps_without_an_action(run):
    return_stddev = math.sqrt((0.15**2 + 0.7485**2 + 0.5**2) / 3 - (1.3985 / 3) ** 2)
    assert run(
        "scale_rewards", "step running_return scaled_reward", **COACHING_INPUTS
    ) == close(
        (1, 0.15, 0.15 / return_stddev),
        (3, 0.7485, 0.6 / return_stddev),
        (4, 0.5, 0.5 / return_stddev),
    )


def test_advantage_baseline_is_mean_return_per_episode_position(run):
    columns = "step discounted_return baseline advantage"
    assert run("discounted_advantages", columns, **COACHING_INPUTS) == close(
        (1, 0.747, 0.6235, 0.1235), (3, 0.6, 0.6, 0), (4, 0.5, 0.6235, -0.1235)
    )


def test_constant_feature_standardizes_to_zero(run):
    assert run(
        "standardize_features", "step z_exertion z_avg_hr", **COACHING_INPUTS
    ) == close((1, -1, 0), (2, -1, 0), (3, 1, 0), (4, 1, 0))


def test_streamed_profile_overrides_file_profile_including_nulls(run):
    csv_rows = make_csv_line_rows(
        "users", "a,Old,,x,,,,,,,,,", "a,Ann,,y,,,,,,,,,DE", "b,Bo,,z,,f,,,,,,,"
    )
    stream_rows = [
        {"user_id": "b", "user_name": "Bob"},
        {"user_id": "b"},
        {"user_id": "c"},
        {},
    ]
    columns = "user_id origin user_name gender auth_provider"
    assert run("merge_file_users", columns, csv_lines=csv_rows, users=stream_rows) == [
        ("a", "file", "Ann", None, "y"),
        ("b", "both", None, None, "z"),
        ("c", "stream", None, None, None),
    ]


def test_file_feedback_is_unioned_with_streamed_feedback(run):
    valid_line = 'f,u,2026-01-05T13:00:00+01:00,gym,1,2,3,," a,""b"" "'
    csv_rows = make_csv_line_rows("feedback_events", valid_line, "f,u")
    columns = "origin event_ts energy perceived_exertion free_text"
    assert run(
        "conform_feedback_file",
        columns,
        csv_lines=csv_rows,
        feedback_events=[at(feedback_id="f")],
    ) == [("file", NOON, 2, 3, ' a,"b" '), ("stream", NOON, None, None, None)]


def test_conform_nutrition_file_keeps_last_line_per_meal(run):
    corrected_line = "m,l,u,2026-01-05 12:00:00,,,500,,,,4,5,"
    csv_rows = make_csv_line_rows("nutrition_logs", "m,l,u,,,,1,,,,,,", corrected_line)
    columns = "log_id log_ts calories sugar_g fibre_g water_ml"
    assert run("conform_nutrition_file", columns, csv_lines=csv_rows) == [
        ("l", NOON, 500, 4, 5, None)
    ]


def test_weekly_averages_combine_streamed_and_file_events(run):
    minute_event = {
        "event_id": "m",
        "user_id": "u",
        "event_ts": NOON.replace(tzinfo=None),
    }
    assert run(
        "weekly_summary_all_sources",
        "week_start workout_count step_increment avg_duration_s",
        minute_events=[
            minute_event | {"step_increment": 10, "activity_duration_min": 0.51}
        ]
        * 2,
        fitness_events=[at(event_id="m", step_increment=5, duration_s=90)],
    ) == [(MONDAY, 2, 15, 60.0)]


def test_step_metrics(run):
    step_event = {
        "event_id": "a",
        "step_increment": 7,
        "activity_type": "Rest",
        "distance_m": 99.0,
    }
    minute_events = [step_event, step_event, {"event_id": "b", "activity_type": "rest"}]
    columns = "event_id step_distance_m step_kcal cadence_spm sedentary_flag"
    assert run("step_metrics", columns, minute_events=minute_events) == [
        ("a", 5.46, 0.28, 7, False),
        ("b", None, None, None, True),
    ]


def test_sleep_stages_require_positive_session_duration(run):
    stage_pcts = {"light": 50.0, "deep": 20.0, "rem": 5.0}
    valid_session = {
        "start_ts": NOON,
        "end_ts": utc("2026-01-05 13:40"),
        "sleep_stage_breakdown": stage_pcts,
    }
    sessions = [valid_session, {"start_ts": NOON, "end_ts": NOON}]
    assert run(
        "sleep_metrics", "seq start_min end_min stage_pct", sleep_sessions=sessions
    ) == [
        *close((1, 0, 60, 50), (1, 60, 80, 20), (1, 80, 100, 30)),
        *[(2, None, None, None)] * 3,
    ]


def test_device_usage_counts_rows_not_matching_latest_owner(run):
    previous_owner_event = at(user="first", device_id="d", seq=9)
    assert run(
        "device_usage",
        "device_id is_registered owner_id event_count sleep_count foreign_rows missing_hr",
        devices=[
            {"device_id": "d", "user_id": "first"},
            {"device_id": "d", "user_id": "u"},
            {},
        ],
        fitness_events=[
            at(user=None, device_id="d", heart_rate_bpm=0),
            previous_owner_event,
            previous_owner_event,
        ],
        sleep_sessions=[{"device_id": "e", "user_id": "u"}, {"device_id": ""}],
    ) == [("d", True, "u", 2, 0, 1, 1), ("e", False, None, 0, 1, 0, 0)]


def test_heart_rate_zone_lower_bound_is_inclusive(run):
    readings = [(None, 10), (99, -5), (100, 20), (179, 30), (180, 40)]
    events = [at(heart_rate_bpm=bpm, duration_s=seconds) for bpm, seconds in readings]
    assert run(
        "heart_rate_zones",
        "hr_zone zone_s time_share",
        users=[USER_AGED_TWENTY],
        fitness_events=events,
    ) == [(-1, 10, 0.1), (0, 0, 0.0), (1, 20, 0.2), (4, 30, 0.3), (5, 40, 0.4)]


def test_macros_are_summed_over_calendar_days_not_rows(run):
    meals = [
        {
            "user_id": "u",
            "log_ts": utc(f"2026-01-0{day}"),
            "calories": 500,
            "protein_g": day,
        }
        for day in (4, 6, 7)
    ]
    assert run(
        "daily_energy_balance",
        "protein_3d net_calories target_gap",
        users=[{"user_id": "u", "calorie_target": 2000}],
        nutrition_logs=meals,
        fitness_events=[at(calories_burned=300)],
    ) == [(4, -300, None), (4, 500, -1500), (10, 500, -1500), (13, 500, -1500)]


def test_failure_rates_count_each_request_under_one_outcome(run):
    # The model responses are synthetic test data.
    base_request = {"user_id": "u", "received_ts": NOON, "route": "workout"}
    requests = [
        base_request | {"response": text}
        for text in (None, "", "{}", "[{}]", "Sure: []")
    ]
    requests += [
        base_request | {"route": "nutrition"},
        base_request | {"route": "feedback"},
    ]
    columns = (
        "week_label plan_type requests unanswered recovered parse_errors shape_errors"
    )
    rows = run("plan_failure_rates", f"{columns} valid_rate", api_requests=requests)
    assert rows[:3] == [
        ("2026-01-05", "all", 6, 2, 1, 1, 1, 0.25),
        ("2026-01-05", "nutrition", 1, 1, 0, 0, 0, None),
        ("2026-01-05", "workout", 5, 1, 1, 1, 1, 0.25),
    ]


def test_plan_history_filters_by_type_before_applying_limit(run):
    base_request = {"user_id": "u", "received_ts": NOON, "response": ""}
    requests = [
        base_request | {"route": route} for route in ("nutrition", "workout", "workout")
    ]
    requests.append(base_request | {"route": "workout", "response": None})
    assert run(
        "plan_history", "type_filter request_id", {"length": 1}, api_requests=requests
    ) == [
        ("all", 3),
        ("nutrition", 1),
        ("workout", 3),
    ]


def test_daily_dedup_keeps_first_feedback_by_arrival_order(run):
    feedback = [
        at(LAST_MOMENT),
        at(),
        at(utc("2026-01-06")),
        at(user="v"),
        at(None),
        at(user=None),
    ]
    assert run("daily_dedup", "seq dropped", feedback_events=feedback) == [
        (1, 1),
        (3, 0),
        (4, 0),
    ]


def test_last_events_are_ranked_by_arrival_order(run):
    events = [{"seq": seq} for seq in [*range(1, 41), 40, 40]] + [at(seq=0)]
    assert run("last_events", "recency seq", fitness_events=events) == list(
        enumerate(range(40, 10, -1), 1)
    )


def test_alert_requires_heart_rate_strictly_above_maximum(run):
    null_ts_event = at(None, heart_rate_bpm=201, seq=9)
    events = [
        at(heart_rate_bpm=200),
        at(user="v", heart_rate_bpm=255),
        at(),
        null_ts_event,
        null_ts_event,
    ]
    assert run(
        "heart_rate_alert_stream",
        "seq excess_bpm",
        users=[USER_AGED_TWENTY],
        fitness_events=events,
    ) == [(9, 1)]


def test_latest_signal_is_selected_by_event_time_then_arrival_order(run):
    reports = [(LAST_MOMENT, 9), (LAST_MOMENT, 4), (NOON, 7), (utc("2026-02-01"), None)]
    feedback = [
        at(event_ts, perceived_exertion=exertion) for event_ts, exertion in reports
    ]
    columns = "exertion exertion_ts sleep_quality sleep_ts"
    assert run("latest_signals_stream", columns, feedback_events=feedback) == [
        (4.0, LAST_MOMENT, 0.0, None)
    ]


def test_feedback_joins_same_day_workouts_at_or_before_its_timestamp(run):
    midnight_event = at(utc("2026-01-05"), duration_s=60, heart_rate_bpm=120, seq=9)
    events = [
        at(duration_s=-1),
        at(LAST_MOMENT, heart_rate_bpm=190),
        midnight_event,
        midnight_event,
    ]
    assert run(
        "feedback_workout_stream",
        "seq workout_count training_s peak_hr",
        feedback_events=[at(), at(utc("2026-01-06"))],
        fitness_events=events,
    ) == [(1, 2, 60, 120), (2, 0, 0, None)]


def test_wire_profile_counts_include_duplicate_deliveries(run):
    deliveries = [
        (1, {}),
        (2, {"a": "None"}),
        (2, {"a": "None"}),
        (3, {"a": "héllo", "A": ""}),
    ]
    entries = [
        {"seq": seq, "stream_name": "s", "entry_fields": fields}
        for seq, fields in deliveries
    ]
    columns = "field_name present_count absent_count blank_count max_chars first_seq"
    assert run("wire_profile_stream", columns, wire_entries=entries) == [
        ("A", 1, 3, 1, 0, 3),
        ("a", 3, 1, 2, 5, 2),
    ]
