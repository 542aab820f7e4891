import re
from datetime import date
from pulseloom.reports.refresh import IncrementalWeeklySummary
from pulseloom.sources.schemas import WIRE_ENTRIES
from tests.support import make_facts, make_df, utc, values


def workout(timestamp, user_id="u", **columns):
    return {"user_id": user_id, "event_id": "e", "event_ts": utc(timestamp), **columns}


def make_sleep_session(end_time, user_id="u", **columns):
    return {"user_id": user_id, "session_id": "s", "end_ts": utc(end_time), **columns}


def meal(timestamp, user_id="u", **columns):
    return {"user_id": user_id, "log_id": "m", "log_ts": utc(timestamp), **columns}


def split_evenly(total, count):
    return [total // count + (index < total % count) for index in range(count)]


def test_incremental_refresh_writes_only_changed_weeks_and_deduplicates_entries(
    spark, tmp_path
):
    def make_entry(seq, timestamp, heart_rate):
        fields = {
            "user_id": "u",
            "event_id": "e",
            "event_ts": timestamp,
            "heart_rate_bpm": heart_rate,
        }
        return {"seq": seq, "stream_name": "fitness:events", "entry_fields": fields}

    existing_facts = make_facts(
        spark,
        fitness_events=[
            workout("2026-01-05", heart_rate_bpm=100),
            workout("2026-01-12"),
        ],
        nutrition_logs=[meal("2026-01-05", "other")],
    )
    summary = IncrementalWeeklySummary(spark, str(tmp_path / "weeks"), existing_facts)
    summary.build_if_absent()
    duplicate_entry = make_entry(1, "2026-01-05T10:00:00", "999")
    late_entry = make_entry(7, "2026-01-06T10:00:00", "130")
    summary.merge(
        make_df(spark, WIRE_ENTRIES, [duplicate_entry, late_entry, late_entry])
    )
    second_batch_df = make_df(
        spark, WIRE_ENTRIES, [late_entry, make_entry(8, "2026-01-26T10:00:00", "nan")]
    )
    summary.merge(second_batch_df)
    summary.build_if_absent()
    summary.merge(second_batch_df)

    user_weeks_df = summary.read().filter("user_id = 'u'")
    assert values(
        user_weeks_df,
        "workout_count",
        "avg_hr",
        "is_new",
        "new_rows",
        order="week_start",
    ) == [
        (2, 115.0, False, 1),
        (1, 0.0, False, 0),
        (0, 0.0, True, 0),
        (1, 0.0, True, 1),
    ]
    revision_counts_df = (
        spark.read.parquet(str(tmp_path / "weeks")).groupBy("revision").count()
    )
    assert values(revision_counts_df, "count", order="revision") == [3, 1, 2]
