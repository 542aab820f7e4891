"""Streaming tests for old files, out-of-order files, late records and placeholder timestamps."""

import os
from datetime import date

import pytest
from pulseloom.sources.schemas import FEEDBACK_EVENTS, FITNESS_EVENTS
from pulseloom.sources.tables import read_table
from pulseloom.streaming.caps import daily_cap_stream
from pulseloom.streaming.runner import StreamSettings
from pulseloom.streaming.vitals import rolling_vitals_stream
from tests.support import make_data_folder, append_table_file, utc, values


def entry(
    seq, stream_name="fitness:feedback", event_ts="2026-01-05T10:00:00", **fields
):
    fields |= {"user_id": "u", "event_ts": event_ts}
    return {"seq": seq, "stream_name": stream_name, "entry_fields": fields}


def row(seq):
    return {"seq": seq, "user_id": "u", "event_ts": utc("2026-01-05")}


def make_step_event(seq):
    return entry(seq, "fitness:events", event_id="e", step_increment="100")


@pytest.mark.parametrize(
    ("job", "table", "make", "column", "wanted"),
    [
        (daily_cap_stream, FEEDBACK_EVENTS, row, "seq", [5]),
        (rolling_vitals_stream, FITNESS_EVENTS, row, "window_size", [1, 2, 3]),
    ],
)
def test_ignores_file_order_and_rejects_late_records(
    spark, tmp_path, job, table, make, column, wanted
):
    def run(**settings):
        result_df = job(
            spark,
            data_folder,
            str(tmp_path / "out"),
            pace=StreamSettings(files_per_batch=1, **settings),
        )
        return values(result_df, column, order="seq")

    data_folder = make_data_folder(tmp_path, **{table.name: [make(9)]})
    append_table_file(tmp_path, table, [make(5), make(11)])
    assert run() == wanted
    append_table_file(tmp_path, table, [make(2), make(9)])
    with pytest.raises(Exception, match="Entry 2 arrived after"):
        run()
    assert run(skip_stragglers=True) == wanted
