"""Test the physical plan properties that jobs rely on to scale."""

import re

import pytest
from pulseloom.jobs import all_jobs
from pulseloom.sources.schemas import FEEDBACK_EVENTS, FITNESS_EVENTS
from pulseloom.sources.tables import read_table, write_table
from pulseloom.streaming.matching import match_feedback, union_feedback_and_workouts
from tests.support import plan_text


@pytest.fixture
def plan_of(spark, tiny_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    yield lambda job, condition="true": plan_text(
        all_jobs()[job](spark, tiny_dir).filter(condition)
    )
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_user_filter_is_pushed_down_to_all_scans_and_columns_are_pruned(plan_of):
    plan = plan_of("weekly_summary", "user_id = 'someone'")
    assert plan.count("FileScan") == plan.count("EqualTo(user_id,someone)") == 4
    assert "gps_lat" not in plan


def test_sliced_timeline_scans_source_once_in_final_plan(plan_of, slice_rows):
    slice_rows(40)
    plan = plan_of("workout_sessions")
    assert "_slice" in plan
    assert plan.count("fitness_events.parquet") == 1
    # One shuffle for the window functions and one to merge partial sessions.
    assert plan.count("Exchange hashpartitioning") == 2


def test_match_feedback_scans_and_shuffles_input_once(spark, tiny_dir, tmp_path):
    source_dfs = (
        read_table(spark, tiny_dir, table)
        for table in (FEEDBACK_EVENTS, FITNESS_EVENTS)
    )
    events_df = write_table(
        union_feedback_and_workouts(*source_dfs), str(tmp_path), "arrivals"
    )
    plan = plan_text(match_feedback(events_df))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_plan_history_does_not_repartition_for_parsing(plan_of):
    assert "RoundRobin" not in plan_of("plan_history")


@pytest.mark.parametrize("job", ["plan_history", "daily_cap", "workout_metrics"])
def test_limits_per_key_are_applied_before_the_shuffle(plan_of, job):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(job))


@pytest.mark.parametrize(
    ("job", "parser", "calls"),
    [
        ("conform_feedback_file", "from_csv(", 1),
        ("extract_plan_json", "from_json(", 2),
        ("meal_plan_days", "from_json(", 3),
        ("plan_adherence", "from_json(", 4),
        ("plan_failure_rates", "from_json(", 4),
    ],
)
def test_optimizer_does_not_duplicate_parse_expressions(plan_of, job, parser, calls):
    assert plan_of(job).count(parser) == calls
