"""Streaming aggregation of progress towards the weekly workout and step goals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, zeroifnull

from pulseloom.operators.selection import deduplicate_by_id
from pulseloom.reports.advice import WeeklyGoals
from pulseloom.reports.weekly import WEEK_KEY, compute_contributions
from pulseloom.sources.schemas import FITNESS_EVENTS, ddl
from pulseloom.sources.sinks import KeyedTable
from pulseloom.sources.tables import DataDir, stream_table, union_all
from pulseloom.streaming.runner import StreamSettings, run_stream
from pulseloom.workspace import new_scratch_path, materialized

_TOTALS = ("workout_count", "step_increment", "avg_hr_sum", "avg_hr_n")
_COLUMNS = {
    "user_id": "string",
    "week_start": "date",
    "workout_count": "bigint",
    "step_increment": "bigint",
    "avg_hr": "double",
    "workouts_met": "boolean",
    "steps_met": "boolean",
    "avg_hr_sum": "double",
    "avg_hr_n": "bigint",
}


class WeeklyProgress:
    """Maintains weekly totals, counting each entry once despite late arrivals and duplicates.

    No watermark can bound the lateness, so streaming deduplication would keep every entry ID in
    state indefinitely. The IDs are stored in Parquet instead, and each batch reads only those in
    its own range.
    """

    def __init__(self, spark: SparkSession, path: str, goals: WeeklyGoals) -> None:
        self._goals = goals
        self._weeks = KeyedTable(
            spark, path, ddl(_COLUMNS), key=["week_start", "user_id"]
        )

    def add(self, entries: DataFrame) -> None:
        """Upsert the weekly totals affected by a batch of ``compute_contributions`` rows."""
        with materialized(
            deduplicate_by_id(self._weeks.uncounted(entries, ["seq"]), "seq")
        ) as new_entries:
            self._count(new_entries)

    def _count(self, new_entries: DataFrame) -> None:
        existing_totals = self._weeks.read(keys=new_entries.select(*WEEK_KEY))
        updated_totals = (
            union_all([existing_totals, new_entries])
            .groupBy(*WEEK_KEY)
            .agg(*(zeroifnull(F.sum(column)).alias(column) for column in _TOTALS))
            .withColumn("avg_hr", try_divide("avg_hr_sum", "avg_hr_n"))
            .withColumn("workouts_met", col("workout_count") >= self._goals.workouts)
            .withColumn("steps_met", col("step_increment") >= self._goals.steps)
        )
        self._weeks.upsert(
            updated_totals.select(*_COLUMNS), counting=new_entries.select("seq")
        )

    def read(self) -> DataFrame:
        return self._weeks.read().drop("avg_hr_sum", "avg_hr_n")


def weekly_progress_stream(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    goals: WeeklyGoals = WeeklyGoals(),
    pace: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Incrementally update each user's weekly workout and step totals, and flag the goals met."""
    output_dir = output_dir or new_scratch_path(spark, "live")
    progress = WeeklyProgress(spark, f"{output_dir}/weekly_progress", goals)
    events = stream_table(spark, data_dir, FITNESS_EVENTS, pace.files_per_batch)
    entries = compute_contributions({FITNESS_EVENTS: events}).select(
        "seq", *WEEK_KEY, *_TOTALS
    )
    run_stream(entries, progress.add, output_dir, "weekly_progress", pace)
    return progress.read()
