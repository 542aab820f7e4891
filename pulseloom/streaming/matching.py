"""Match streaming feedback to same-day workouts, regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_micros

from pulseloom.functions.body import training_seconds
from pulseloom.functions.times import utc_date
from pulseloom.operators.as_of import as_of_join
from pulseloom.operators.selection import deduplicate_by_id
from pulseloom.operators.skew import salted_lookup_join
from pulseloom.operators.timeline import running_max, running_sum
from pulseloom.sources.schemas import FEEDBACK_EVENTS, FITNESS_EVENTS, ddl
from pulseloom.sources.sinks import AppendTable, KeyedTable
from pulseloom.sources.tables import DataDir, stream_table, union_all
from pulseloom.streaming.runner import StreamSettings, run_stream
from pulseloom.workspace import new_scratch_path

_USER_DAY_KEY = ["user_id", "event_date"]
_FEEDBACK_COLUMNS = {
    "seq": "bigint",
    "user_id": "string",
    "event_date": "date",
    "perceived_exertion": "bigint",
    "soreness_level": "bigint",
}
_ARRIVAL_COLUMNS = {
    **_FEEDBACK_COLUMNS,
    "at": "bigint",
    "is_feedback": "boolean",
    "duration_s": "bigint",
    "heart_rate_bpm": "bigint",
}
_MATCH_COLUMNS = {
    **_FEEDBACK_COLUMNS,
    "workout_count": "bigint",
    "training_s": "bigint",
    "peak_hr": "bigint",
}


def union_feedback_and_workouts(feedback: DataFrame, workouts: DataFrame) -> DataFrame:
    """Union feedback and workouts into a narrow DataFrame. Supports streaming.

    Rows with a null user ID or event time are dropped.
    """
    common_columns = ("seq", "user_id", "event_ts")
    combined = union_all(
        [
            feedback.selectExpr(
                *common_columns,
                "true AS is_feedback",
                "perceived_exertion",
                "soreness_level",
            ),
            workouts.selectExpr(
                *common_columns, "false AS is_feedback", "duration_s", "heart_rate_bpm"
            ),
        ]
    )
    return (
        combined.dropna(subset=["user_id", "event_ts"])
        .withColumns(
            {"event_date": utc_date("event_ts"), "at": unix_micros("event_ts")}
        )
        .select(*_ARRIVAL_COLUMNS)
    )


def match_feedback(events: DataFrame) -> DataFrame:
    """Join feedback to the user's daily workout totals as of its time. Duplicates count once."""
    totals = {
        "workout_count": running_sum(lit(1)),
        "training_s": running_sum(training_seconds()),
        "peak_hr": running_max(col("heart_rate_bpm")),
    }
    matches = as_of_join(
        col("is_feedback"), events, _USER_DAY_KEY, totals, drop_copies=True
    )
    return matches.fillna(0, ["workout_count", "training_s"]).select(*_MATCH_COLUMNS)


class FeedbackMatcher:
    """Maintains ``feedback_matches`` by recomputing the user-days affected by each batch.

    A stream-stream join would pair every feedback event with every workout of its day and keep both
    in state indefinitely, as lateness is unbounded. History is stored in date-partitioned Parquet
    instead.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.matches = KeyedTable(
            spark, f"{output_dir}/feedback_matches", ddl(_MATCH_COLUMNS), ["seq"]
        )
        self._past = AppendTable(
            spark,
            f"{output_dir}/arrivals",
            ddl(_ARRIVAL_COLUMNS),
            key=["seq", "is_feedback"],
            partition_by="event_date",
            copies_are_equal=True,
        )

    def add(self, batch: DataFrame) -> None:
        self.matches.upsert(
            match_feedback(union_all([batch, *self._same_days_as(batch)]))
        )
        self._past.append_unchecked(
            deduplicate_by_id(self._past.missing(batch), *self._past.key)
        )

    def _same_days_as(self, batch: DataFrame) -> list[DataFrame]:
        if not self._past.exists():
            return []
        history = self._past.read_partitions_of(batch)
        affected_keys = batch.select(*_USER_DAY_KEY).distinct()
        return [
            salted_lookup_join(
                history, affected_keys, _USER_DAY_KEY, spread_by="seq", how="inner"
            )
        ]


def feedback_workout_stream(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    pace: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Run a stream that matches each feedback event to the user's earlier workouts that day."""
    output_dir = output_dir or new_scratch_path(spark, "live")
    matcher = FeedbackMatcher(spark, output_dir)
    feedback = stream_table(spark, data_dir, FEEDBACK_EVENTS, pace.files_per_batch)
    workouts = stream_table(spark, data_dir, FITNESS_EVENTS, pace.files_per_batch)
    run_stream(
        union_feedback_and_workouts(feedback, workouts),
        matcher.add,
        output_dir,
        "feedback_matches",
        pace,
    )
    return matcher.matches.read()
