"""Tests for ingestion and file I/O. All malformed entries, requests and CSV lines are synthetic."""

import csv
import io
import json
import random

import pytest

from pulseloom.ingest.conform import conform_minute_events, convert_sleep
from pulseloom.ingest.csv_import import import_lines
from pulseloom.ingest.export import export_table
from pulseloom.sources.csv_layout import FEEDBACK_CSV, SLEEP_CSV, load_records
from pulseloom.sources.schemas import (
    CSV_LINES,
    FITNESS_EVENTS,
    USERS,
)
from pulseloom.sources.tables import read_output, read_table
from tests.support import (
    index_by_key,
    make_df,
    records,
    utc,
    values,
)

# Synthetic test data: characters that CSV writers and parsers often mishandle.
SPECIAL_CHARACTERS = [*"\",\\ \t\n\r#'aé💪", "\r\n", '""']


def make_special_character_strings(count):
    rng = random.Random(0)
    lengths = (rng.randint(1, 6) for _ in range(count))
    return ["".join(rng.choices(SPECIAL_CHARACTERS, k=length)) for length in lengths]


def test_csv_export_round_trips_special_characters_in_spark_and_stdlib(spark, tmp_path):
    rows = [
        {
            "user_name": text,
            "goal": text[::-1],
            "height_cm": 1 / index,
            "signup_ts": signup_ts,
        }
        for index, text in enumerate(make_special_character_strings(400), 1)
        for signup_ts in [utc("2026-03-08 02:30:00.000001")]
    ]
    users_df = make_df(spark, USERS, [*rows, {}])
    previous_export_df = make_df(spark, USERS, [{"user_name": "to be replaced"}])
    export_table(previous_export_df, USERS, str(tmp_path))
    assert index_by_key(
        export_table(users_df, USERS, str(tmp_path)), "seq"
    ) == index_by_key(users_df, "seq")

    names_by_seq = {}
    for path in (tmp_path / "users").rglob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            names_by_seq |= {
                int(row["seq"]): row["user_name"] for row in csv.DictReader(file)
            }
    assert [names_by_seq[seq] for seq in sorted(names_by_seq)] == [
        *make_special_character_strings(400),
        "",
    ]


def test_parses_lines_from_stdlib_csv_writer(spark):
    def make_csv_line(index, text):
        buffer = io.StringIO()
        csv.writer(buffer).writerow([index, "u", "", text, "", "", "", "", text[::-1]])
        return {
            "file_name": FEEDBACK_CSV.file_name,
            "line_text": buffer.getvalue()[:-2],
        }

    texts = make_special_character_strings(400)
    lines_df = make_df(
        spark, CSV_LINES, [make_csv_line(*pair) for pair in enumerate(texts)]
    )
    parsed_df = load_records(lines_df, FEEDBACK_CSV)
    assert values(parsed_df, "context", "free_text", order="line_id") == [
        (t, t[::-1]) for t in texts
    ]


def test_csv_import_reports_status_per_line_and_quarantines_invalid_lines(
    spark, tmp_path
):
    cases = [
        ("f1,u,2026-01-05 10:00:00,,1,,,,first", "replaced"),
        (FEEDBACK_CSV.header, "skipped"),
        ("", "skipped"),
        (None, "skipped"),
        ("f1,u,2026-01-05T10:00:00+01:00,,2,,,,second", "loaded"),
        ("f1,u,2026-02-30 10:00:00,,3,,,,", "bad_value"),
        (",u,,, 3,,,,", "bad_value"),
        ("f2,u,,,,,,", "field_count"),
        ("f2,u,,,x,,,,,", "field_count"),
        ('f2,"",,,,,,,', "no_key"),
    ]
    rows = [
        {"file_name": FEEDBACK_CSV.file_name, "line_text": text} for text, _ in cases
    ]
    lines_df = make_df(
        spark, CSV_LINES, [*rows, {"file_name": "notes.csv", "line_text": "a,b"}]
    )
    import_lines(lines_df, str(tmp_path))
    statuses = values(import_lines(lines_df, str(tmp_path)), "status", order="line_id")

    assert statuses == [*(status for _, status in cases), "skipped"]
    [loaded_row] = records(read_output(spark, str(tmp_path), "file_feedback_events"))
    assert (loaded_row["mood_level"], loaded_row["event_ts"]) == (
        2,
        utc("2026-01-05 09:00"),
    )
    quarantine_df = read_output(spark, str(tmp_path), "quarantine")
    assert values(quarantine_df, "line_text", "reason", order="line_id") == cases[5:]


@pytest.mark.parametrize(
    ("segments", "shares"),
    [
        (
            '[{"stage": "light", "start": 0, "end": 30},'
            ' {"stage": "awake", "start": 20, "end": 30},'
            ' {"stage": "deep", "start": 5, "end": "9"},'
            ' {"stage": "rem", "start": 9, "end": 9}, 7]',
            (40.0, 75.0, 0.0, 0.0),
        ),
        ('[{"stage": "light", "start": 0, "end": 30}] and more', (None,) * 4),
        ('{"stage": "light", "start": 0, "end": 30}', (None,) * 4),
    ],
)
def test_sleep_stage_percentages_include_only_valid_segments(spark, segments, shares):
    converted_df = convert_sleep(
        make_df(spark, SLEEP_CSV, [{"sleep_stage_seq": segments}])
    )
    assert values(
        converted_df, "staged_min", "light", "deep", "rem", order="light"
    ) == [shares]


def test_conformed_minute_events_are_written_with_full_event_schema(
    spark, tiny_dir, tmp_path
):
    conform_minute_events(spark, tiny_dir, str(tmp_path))
    output_df = read_output(spark, str(tmp_path), "file_fitness_events")
    assert dict(output_df.dtypes) == {
        **FITNESS_EVENTS.columns,
        "step_calories": "double",
    }
