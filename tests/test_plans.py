"""Test the plan pipeline from prompt to audit. All model responses in this file are synthetic."""

import io
import json
import urllib.request
import uuid
from collections import Counter
from datetime import date

import pytest

from pulseloom.plans.audit import plan_audit_log
from pulseloom.plans.generation import generate_plans
from pulseloom.plans.meals import aggregate_meal_days
from pulseloom.plans.model_client import HttpModel
from pulseloom.plans.recovery import extract_plan_json, recover_json
from pulseloom.plans.validation import validate_answers
from pulseloom.plans.workouts import (
    compare_with_training,
    find_frequent_exercises,
    frequent_exercises_approx,
)
from pulseloom.sources.schemas import API_REQUESTS, FITNESS_EVENTS, USERS
from pulseloom.sources.sinks import AppendTable
from pulseloom.sources.tables import read_output
from tests.support import (
    index_by_key,
    run_sql_spec,
    failing_once,
    make_df,
    records,
    utc,
    values,
)

MISSING = object()
WEDNESDAY = utc("2026-01-07 23:30")


def answers(spark, responses, route="workout"):
    rows = [
        dict(user_id="u", route=route, received_ts=WEDNESDAY, response=r)
        for r in responses
    ]
    return make_df(spark, API_REQUESTS, rows)


def plan(exercise=(), **day):
    def drop_missing(fields):
        return {name: value for name, value in fields.items() if value is not MISSING}

    squat = drop_missing({"name": "squat", "sets": 3, **dict(exercise)})
    defaults = {"day": 1, "type": "strength", "exercises": [squat], "total_time": 30}
    return json.dumps([drop_missing(defaults | day)])


def test_json_is_extracted_but_not_repaired(spark):
    cases = {
        " [1]\n": ("direct", " [1]\n"),
        "null": ("direct", "null"),
        '```json\n{"a": [1]}\n```': ("recovered", '{"a": [1]}'),
        "7 day plan: [1] enjoy": ("recovered", "[1]"),
        "an open { and then [2]": ("recovered", "[2]"),
        "```\n42\n```": ("recovered", "42"),
        "Draft [v2]: [1]": ("failed", None),
        "[1,]": ("failed", None),
        "": ("failed", None),
        "x" + "{[" * 200_000: ("failed", None),
    }
    recovered_df = recover_json(answers(spark, cases))
    assert values(recovered_df, "method", "json_text", order="request_id") == list(
        cases.values()
    )


def test_invalid_responses_are_classified_by_error_type(spark):
    cases = {
        "[]": None,
        plan(exercises=MISSING): None,
        plan({"duration_min": 1, "duration": True, "rest_sec": 1, "rest": []}): None,
        plan().replace('"sets": 3', '"sets": "x", "sets": 3'): None,
        plan(type=""): None,
        "I need more details.": "parse",
        plan()[:-3]: "parse",
        plan()[1:-1]: "shape",
        '"[]"': "shape",
        "[null]": "shape",
        "[[]]": "shape",
        **{plan(exercises=invalid): "shape" for invalid in (None, "", "[]", {})},
        **{plan(exercises=[invalid]): "shape" for invalid in (None, "squat", [])},
        '[{"type": 7}, {"exercises": 1}]': "shape",
        "[{}]": "validation",
        **{plan(day=invalid): "validation" for invalid in (1.5, True, None)},
        **{
            plan(total_time=invalid): "validation"
            for invalid in ("30 min", "", 2**63, "٣٠")
        },
        **{plan({"sets": invalid}): "validation" for invalid in ("3-4", MISSING, " 3")},
        plan({"name": 5}): "validation",
        plan({"reps": 8.5}): "validation",
        plan({"duration_min": None, "duration": {}}): "validation",
        plan({"rest_sec": "60s"}): "validation",
    }
    errors = values(
        validate_answers(answers(spark, cases)), "error", order="request_id"
    )
    assert dict(zip(cases, errors, strict=True)) == cases


def test_strings_in_numeric_fields_are_coerced(spark):
    days = {" Tuesday\t": 2, "Day 3": 3, "rest": 0, "": 0, 4.0: 4}
    exercises = [
        (
            {"sets": "3", "reps": "8-12", "duration": "2.5 minutes", "rest": "60s"},
            (3, 8, 2.5, 60),
        ),
        (
            {"reps": "8.5", "duration_min": "a while", "duration": 9, "rest": 5},
            (3, 8, None, 5),
        ),
        (
            {"reps": "max", "duration_min": None, "duration": 9, "rest_sec": "7"},
            (3, None, 9.0, 7),
        ),
    ]
    responses = [plan(day=day) for day in days] + [plan(raw) for raw, _ in exercises]
    plans = values(
        validate_answers(answers(spark, responses)), "days", order="request_id"
    )
    parsed_days = [day for [day] in plans]
    assert [day["day"] for day in parsed_days[: len(days)]] == list(days.values())
    assert [
        tuple(day["exercises"][0].values()) for day in parsed_days[len(days) :]
    ] == [("squat", *expected) for _, expected in exercises]


def test_meal_day_aggregation_tolerates_unexpected_json_structure(spark):
    item = {"calories": 500, "protein": 10.5, "fat": "9 g"}
    day = {
        "breakfast": [item, "toast", item],
        "lunch": item,
        "dinner": "soup",
        "snacks": [{}],
    }
    responses = [
        json.dumps({"day1": [day], "day2": day, "Day3": day}),
        json.dumps([{"day1": day}]),
    ]
    users_df = make_df(spark, USERS, [{"user_id": "u", "calorie_target": 2000}])
    totals_df = aggregate_meal_days(
        answers(spark, [*responses, "no plan"], "nutrition"), users_df
    )
    columns = ("item_count", "empty_meals", "calories", "protein", "fat", "target_gap")
    empty_day = (0, 3, 0, 0, 0, None)
    assert values(totals_df, *columns, order=["request_id", "plan_day"]) == [
        empty_day,
        (4, 1, 1500, 31.5, 0, -500),
        *[empty_day] * 4,
    ]


def test_plans_are_compared_with_the_seven_days_after_the_request(spark):
    days = [(3, 10), ("Wednesday", 10), (4, 0), (8, 5), (5, 2**62)]
    response = json.dumps(
        [{"day": day, "type": "", "total_time": time} for day, time in days]
    )
    event = {
        "seq": 1,
        "user_id": "u",
        "event_ts": utc("2026-01-14 06:00"),
        "duration_s": 1199,
    }
    events_df = make_df(
        spark, FITNESS_EVENTS, [event, event, event | {"seq": 2, "duration_s": -5}]
    )
    adherence_df = compare_with_training(answers(spark, [response]), events_df)
    columns = ("plan_date", "planned_min", "workout_count", "actual_s", "is_met")
    assert values(adherence_df, *columns, order="plan_day") == [
        (date(2026, 1, 14), 20, 2, 1199, False),
        (date(2026, 1, 8), 0, 0, 0, True),
        (date(2026, 1, 9), 2**62, 0, 0, False),
    ]


def test_resumed_generation_skips_completed_requests_and_retries_failures(
    spark, tiny_dir, tmp_path
):
    calls_dir = tmp_path / "calls"
    outage_flag = tmp_path / "outage"
    calls_dir.mkdir()

    def fake_model(prompt):
        if "time/day" not in prompt and outage_flag.read_text():
            raise ConnectionError("meal model is down")
        (calls_dir / uuid.uuid4().hex).touch()
        return prompt.upper()

    def generate():
        output_dir = str(tmp_path / "out")
        return records(
            generate_plans(spark, tiny_dir, output_dir, model=fake_model, group_size=20)
        )

    outage_flag.write_text("on")
    for row in generate():
        assert (row["route"] == "nutrition") == ("is down" in (row["failure"] or ""))

    outage_flag.write_text("")
    completed = generate()
    assert all(row["response"] == row["prompt"].upper() for row in completed)
    request_count = len(run_sql_spec(tiny_dir, "personal_prompt_lines"))
    assert len(completed) == len(list(calls_dir.iterdir())) == request_count

    audit_df = plan_audit_log(spark, [tiny_dir, str(tmp_path / "out")])
    expected = run_sql_spec(tiny_dir, "plan_audit_log") + completed
    logged_responses = dict(
        values(audit_df, "request_id", "response", order="request_id")
    )
    assert logged_responses == {row["request_id"]: row["response"] for row in expected}


def test_interrupted_generation_repeats_only_in_flight_calls_and_preserves_responses(
    spark, tiny_dir, tmp_path
):
    calls_dir = tmp_path / "calls"
    output_dir = str(tmp_path / "out")
    calls_dir.mkdir()

    def generate(max_calls):
        def fake_model(prompt):
            if len(list(calls_dir.iterdir())) >= max_calls:
                raise SystemExit("stopped")
            (calls_dir / uuid.uuid4().hex).touch()
            return "[]"

        return generate_plans(
            spark, tiny_dir, output_dir, model=fake_model, tasks=2, group_size=3
        )

    with pytest.raises(Exception, match="stopped"):
        generate(max_calls=30)
    before = index_by_key(run_sql_spec(tiny_dir, "extract_plan_json"), "request_id")
    after = index_by_key(extract_plan_json(spark, [tiny_dir, output_dir]), "request_id")
    assert before.keys() <= after.keys()
    assert len(list(calls_dir.iterdir())) >= 30
    request_count = generate(max_calls=1000).count()
    assert request_count <= len(list(calls_dir.iterdir())) <= request_count + 2 * 3


def test_handles_duplicate_json_keys_and_high_precision_decimals(spark):
    edge_cases = [
        '"sets": 3, "reps": {"a": 1, "a": 2}',
        '"sets": 3.00000000000000000001',
        '"sets": 3.00',
    ]
    validated_df = validate_answers(
        answers(spark, [plan().replace('"sets": 3', text) for text in edge_cases])
    )
    assert values(validated_df, "error", order="request_id") == [
        "validation",
        "validation",
        None,
    ]

    meal_json = '{"day1": {"lunch": [{"calories": 5, "fat": 1, "fat": 2}]}}'
    days_df = aggregate_meal_days(
        answers(spark, [meal_json], "nutrition"), make_df(spark, USERS)
    )
    assert values(days_df, "item_count", "calories", "fat", order="plan_day")[0] == (
        1,
        5.0,
        2.0,
    )


def test_http_model_posts_prompt_and_retries(monkeypatch):
    payloads = []

    def flaky_urlopen(request, timeout):
        payloads.append(json.loads(request.data))
        if len(payloads) < 3:
            raise ConnectionResetError
        return io.BytesIO(b'{"response": "[]"}')

    monkeypatch.setattr(urllib.request, "urlopen", flaky_urlopen)
    assert (
        HttpModel("http://model.invalid/generate", "coach", first_pause_s=0)("hello")
        == "[]"
    )
    assert payloads == [{"model": "coach", "prompt": "hello", "stream": False}] * 3


def test_restarted_audit_logs_and_stores_each_response_exactly_once(
    spark, tiny_dir, tmp_path
):
    with failing_once(AppendTable, "append_unchecked", at_call=3):
        plan_audit_log(spark, tiny_dir, str(tmp_path))
    plan_audit_log(spark, tiny_dir, str(tmp_path))
    log = index_by_key(plan_audit_log(spark, tiny_dir, str(tmp_path)), "request_id")
    assert log == index_by_key(run_sql_spec(tiny_dir, "plan_audit_log"), "request_id")

    def read_by_request_id(table):
        return index_by_key(read_output(spark, str(tmp_path), table), "request_id")

    workouts = read_by_request_id("workout_plans")
    meals = read_by_request_id("nutrition_plans")
    assert workouts.keys() | meals.keys() == {
        request_id for request_id in log if log[request_id]["valid"]
    }
    validation_results = index_by_key(
        run_sql_spec(tiny_dir, "validate_plans"), "request_id"
    )
    assert all(
        len(row["days"]) == validation_results[key]["day_count"]
        for key, row in workouts.items()
    )
    assert all(row["json_text"] in log[key]["response"] for key, row in meals.items())
    for row in read_by_request_id("plan_audit").values():
        assert (row["prompt"] or "").startswith(row["profile_line"] or "")


def assert_heavy_hitters(result_df, counts):
    total = sum(counts.values())
    estimates = dict(values(result_df, "exercise", "estimated_count", order="exercise"))
    assert {name for name in counts if counts[name] >= 0.01 * total} <= estimates.keys()
    for name, estimate in estimates.items():
        assert counts[name] >= 0.005 * total >= abs(estimate - counts[name])


def test_frequent_exercise_estimates_are_within_error_bounds(spark, small_dir):
    names = [row["exercise_name"] for row in run_sql_spec(small_dir, "normalize_plans")]
    counts = Counter(name.strip(" ").lower() for name in names if name is not None)
    assert_heavy_hitters(frequent_exercises_approx(spark, small_dir), counts)


def test_finds_frequent_exercises_when_cardinality_exceeds_sketch_size(spark):
    name_expr = (
        "coalesce(get(array(' Élan', 'élan', 'row'), int(id % 100)), string(id))"
    )
    exercises_df = spark.range(300_000).selectExpr(
        "1 AS exercise_pos", f"{name_expr} AS exercise_name"
    )
    counts = Counter({"élan": 6000, "row": 3000} | dict.fromkeys(range(291_000), 1))
    assert_heavy_hitters(find_frequent_exercises(exercises_df, 0.01), counts)
