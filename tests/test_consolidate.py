"""Tests for fact table consolidation: output for edge-case rows and number of writes per row."""

from collections import Counter
from pathlib import Path
from unittest import mock

import pyarrow.dataset as ds
from pyspark.sql import DataFrameWriter

from pulseloom.ingest.consolidate import consolidate_facts
from pulseloom.sources.schemas import FACTS, FITNESS_EVENTS, SLEEP_SESSIONS
from pulseloom.sources.tables import read_output, read_table
from tests.support import assert_same_rows, make_data_folder, make_df, utc, values

MONDAY = utc("2026-03-02 23:59")
TUESDAY = utc("2026-03-03 00:00")


def collect_summary_rows(summary_df):
    return values(summary_df, *summary_df.columns, order=["table_name", "day_label"])


def test_deduplicated_rows_are_written_once(spark, tmp_path):
    def write_and_count(writer, path, **options):
        original_write(writer, path, **options)
        for file in Path(path).rglob("*.parquet"):
            dataset = ds.dataset(file)
            if "event_id" in dataset.schema.names:
                write_counts.update(dataset.to_table()["seq"].to_pylist())

    events = [{"event_id": event_id, "event_ts": MONDAY} for event_id in "aabc"]
    data_dir = make_data_folder(tmp_path / "in", fitness_events=events)
    original_write = DataFrameWriter.parquet
    write_counts = Counter()
    with (
        mock.patch.object(DataFrameWriter, "parquet", write_and_count),
        mock.patch(
            "pulseloom.workspace.shared_root", return_value=str(tmp_path / "shared")
        ),
    ):
        consolidate_facts(spark, data_dir, str(tmp_path / "out"))
    assert [write_counts[seq] for seq in (2, 3, 4)] == [1, 1, 1]


def test_summary_does_not_rescan_fact_tables(spark, tmp_path):
    data_dir = make_data_folder(
        tmp_path / "in", nutrition_logs=[{"log_ts": MONDAY, "calories": 500}]
    )
    summary_df = consolidate_facts(spark, data_dir, str(tmp_path / "out"))
    assert not [file for file in summary_df.inputFiles() if "nutrition_logs" in file]
    assert collect_summary_rows(summary_df) == [
        ("nutrition_logs", "2026-03-02", 1, 0, 0, 1, 500)
    ]


def test_output_and_summary_handle_nulls_duplicates_and_empty_tables(spark, tmp_path):
    superseded_events = [
        {"seq": 1, "event_id": "e", "event_ts": MONDAY, "step_increment": 1},
        {"seq": 2, "event_id": "e", "step_increment": 2},
    ]
    latest_events = [
        {"seq": 3, "event_id": "e", "event_ts": TUESDAY},
        {"seq": 4, "event_id": "E", "step_increment": 4},
        {"seq": 5, "event_id": "", "step_increment": 8},
        {"seq": 6, "event_id": ""},
        {"seq": 7},
        {"seq": 8},
    ]
    stages = {"light": 50.0, "deep": None, "rem": 20.0}
    sessions = [
        {"seq": seq, "session_id": "s", "sleep_stage_breakdown": stages}
        for seq in (1, 2)
    ]
    data_dir = make_data_folder(
        tmp_path / "in",
        fitness_events=(superseded_events + latest_events) * 2,
        sleep_sessions=sessions,
    )
    output_dir = str(tmp_path / "out")

    assert collect_summary_rows(consolidate_facts(spark, data_dir, output_dir)) == [
        ("fitness_events", "2026-03-02", 2, 1, 1, 0, 0),
        ("fitness_events", "2026-03-03", 2, 1, 0, 1, 0),
        ("fitness_events", "undated", 12, 6, 1, 5, 12),
        ("sleep_sessions", "undated", 2, 0, 1, 1, 0),
    ]
    expected_by_table = {
        FITNESS_EVENTS: (latest_events, superseded_events),
        SLEEP_SESSIONS: (sessions[1:], sessions[:1]),
    }
    for table in FACTS:
        expected_latest_df, expected_superseded_df = (
            make_df(spark, table, rows)
            for rows in expected_by_table.get(table, ([], []))
        )
        superseded_df = read_output(spark, output_dir, f"superseded_{table.name}")
        assert superseded_df.columns == list(table.columns)
        assert_same_rows(superseded_df, expected_superseded_df)
        assert_same_rows(read_table(spark, output_dir, table), expected_latest_df)
    assert {path.name for path in Path(output_dir, "fitness_events").glob("[!.]*")} == {
        "_JOB_OUTPUT",
        "_SUCCESS",
        "event_date=2026-03-03",
        "event_date=__HIVE_DEFAULT_PARTITION__",
    }
    assert len(list(Path(output_dir).iterdir())) == 2 * len(FACTS)
