"""Tests for jobs that chain ingestion and reporting. All requests and model responses are synthetic."""

import json
from datetime import date

import pyarrow.dataset as ds

from pulseloom.ingest.consolidate import consolidate_facts
from pulseloom.plans.audit import audit_history, plan_audit_log
from pulseloom.sources.tables import read_output
from tests.support import (
    assert_same_rows,
    make_data_folder,
    run_sql_spec,
    records,
    utc,
    values,
)

NOON = utc("2026-03-02 12:00")


def make_feedback_request(user_id="u", **payload):
    return dict(
        user_id=user_id, route="feedback", received_ts=NOON, payload=json.dumps(payload)
    )


def entry(seq, stream, **fields):
    return {"seq": seq, "stream_name": f"fitness:{stream}", "entry_fields": fields}


def test_audit_history_requires_only_audit_table(spark, tiny_dir, tmp_path):
    plan_audit_log(spark, tiny_dir, str(tmp_path))
    audit_path = str(tmp_path / "plan_audit")
    history_df = audit_history(spark, [], audit_table=audit_path)
    audit_columns = ("profile_line", "prompt", "valid", "error")
    assert_same_rows(
        history_df.drop(*audit_columns), run_sql_spec(tiny_dir, "plan_history")
    )

    audit_by_request_id = {
        row["request_id"]: row for row in run_sql_spec(tiny_dir, "plan_audit_log")
    }
    rows = records(history_df)
    assert all(
        audit_by_request_id[row["request_id"]].items() <= row.items() for row in rows
    )
    assert all(
        (row["prompt"] or "").startswith(row["profile_line"] or "") for row in rows
    )
    user_id = rows[0]["user_id"]
    plan_type = rows[0]["plan_type"]
    assert_same_rows(
        audit_history(
            spark, [], audit_table=audit_path, user_id=user_id, plan_type=plan_type
        ),
        [
            row
            for row in rows
            if (row["user_id"], row["type_filter"]) == (user_id, plan_type)
        ],
    )


def test_consolidation_keeps_latest_versions_and_is_idempotent(spark, tmp_path):
    base_event = {"seq": 1, "event_id": "e", "event_ts": NOON, "step_increment": 5}
    events = [
        base_event,
        base_event,
        base_event | {"seq": 2, "event_ts": None, "step_increment": 7},
    ]
    events += [
        base_event | {"seq": seq, "event_id": event_id}
        for seq, event_id in enumerate(["", "", None], 3)
    ]
    data_dir = make_data_folder(tmp_path / "in", fitness_events=events)
    output_dir = str(tmp_path / "out")

    def run_consolidation(source_dir, target_dir):
        summary_df = consolidate_facts(spark, source_dir, target_dir)
        return values(summary_df, *summary_df.columns[1:], order="day_label")

    assert run_consolidation(data_dir, output_dir) == [
        ("2026-03-02", 5, 1, 1, 3, 15),
        ("undated", 1, 0, 0, 1, 7),
    ]
    superseded_df = read_output(spark, output_dir, "superseded_fitness_events")
    assert values(superseded_df, "seq", order="seq") == [1]
    assert run_consolidation(output_dir, output_dir) == [
        ("2026-03-02", 3, 0, 0, 3, 15),
        ("undated", 1, 0, 0, 1, 7),
    ]
    assert len(ds.dataset(f"{output_dir}/fitness_events").files) == 2
