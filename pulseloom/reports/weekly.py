"""The weekly summary: ten measures of workouts, sleep, meals and feedback per user and week.

Every measure is derived from additive totals. This lets the four fact tables share one partial
aggregation with no join, and allows stored weeks to be updated incrementally.
"""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from pulseloom.functions.times import week_start
from pulseloom.ingest.conform import facts_from_files
from pulseloom.operators.resample import add_idle_weeks, resample_by_week
from pulseloom.operators.selection import latest_per_key
from pulseloom.sources.schemas import (
    CSV_LINES,
    FACTS,
    FEEDBACK_EVENTS,
    FITNESS_EVENTS,
    MINUTE_EVENTS,
    NUTRITION_LOGS,
    SLEEP_SESSIONS,
    StreamedTable,
)
from pulseloom.sources.tables import (
    DataDir,
    Facts,
    read_feedback,
    read_reported_facts,
    read_table,
    union_all,
)

WEEK_KEY = ("user_id", "week_start")


@dataclass(frozen=True)
class Measure:
    """One column of the weekly summary: the sum, mean or non-null count of a fact column."""

    name: str
    how: Literal["sum", "mean", "count"]
    table: StreamedTable
    column: str

    @property
    def totals(self) -> dict[str, str]:
        """The measure's additive totals, each mapped to the SQL for one row's contribution."""
        non_null = f"CAST({self.column} IS NOT NULL AS BIGINT)"
        if self.how == "mean":
            return {
                f"{self.name}_sum": f"CAST({self.column} AS DOUBLE)",
                f"{self.name}_n": non_null,
            }
        return {self.name: self.column if self.how == "sum" else non_null}

    @property
    def value(self) -> Column:
        """The measure computed from its totals, with null replaced by 0."""
        ratio = f"try_divide({self.name}_sum, {self.name}_n)"
        return expr(f"coalesce({ratio if self.how == 'mean' else self.name}, 0)")


MEASURES = (
    Measure("step_increment", "sum", FITNESS_EVENTS, "step_increment"),
    Measure("avg_duration_s", "mean", FITNESS_EVENTS, "duration_s"),
    Measure("avg_hr", "mean", FITNESS_EVENTS, "heart_rate_bpm"),
    Measure("workout_count", "count", FITNESS_EVENTS, "event_id"),
    Measure("avg_sleep_quality", "mean", SLEEP_SESSIONS, "quality"),
    Measure("sleep_sessions", "count", SLEEP_SESSIONS, "session_id"),
    Measure("calories", "sum", NUTRITION_LOGS, "calories"),
    Measure("meals_logged", "count", NUTRITION_LOGS, "log_id"),
    Measure("avg_energy", "mean", FEEDBACK_EVENTS, "energy"),
    Measure("avg_exertion", "mean", FEEDBACK_EVENTS, "perceived_exertion"),
)

SUMMARY_COLUMNS = (*WEEK_KEY, *(measure.name for measure in MEASURES))
ROW_COUNTS = {table: f"{table.name}_rows" for table in FACTS}
TOTALS = (
    *(total for measure in MEASURES for total in measure.totals),
    *ROW_COUNTS.values(),
)


def get_table_measures(table: StreamedTable) -> list[Measure]:
    return [measure for measure in MEASURES if measure.table is table]


def compute_contributions(facts: Facts) -> DataFrame:
    """Map each fact with a user and timestamp to its week and its contribution to the totals."""
    return union_all(
        [_compute_table_contributions(table, df) for table, df in facts.items()]
    )


def _compute_table_contributions(table: StreamedTable, df: DataFrame) -> DataFrame:
    exprs = [
        f"{sql} AS {name}"
        for m in get_table_measures(table)
        for name, sql in m.totals.items()
    ]
    return (
        df.filter(f"user_id IS NOT NULL AND {table.time} IS NOT NULL")
        .withColumn("week_start", week_start(table.time))
        .selectExpr(
            "seq",
            f"'{table.name}' AS source",
            *WEEK_KEY,
            f"1L AS {ROW_COUNTS[table]}",
            *exprs,
        )
    )


def sum_by_user_week(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum contributions or pre-aggregated totals by user and week."""
    return df.groupBy(*WEEK_KEY).agg(
        *(expr(f"sum({t}) AS {t}") for t in TOTALS), *extra_aggs
    )


def with_measures(totals: DataFrame) -> DataFrame:
    return totals.withColumns({measure.name: measure.value for measure in MEASURES})


def fill_idle_weeks(totals: DataFrame) -> DataFrame:
    """Add the measures and zero-fill idle weeks within any one fact table's date range.

    Weeks between the end of one table's range and the start of another's are not filled.
    """
    source_flags = [col(count_col) > 0 for count_col in ROW_COUNTS.values()]
    return with_measures(add_idle_weeks(totals, ["user_id"], source_flags))


def summarize_weeks(facts: Facts) -> DataFrame:
    """Build the weekly summary from the four fact tables. Rows are not deduplicated."""
    return fill_idle_weeks(sum_by_user_week(compute_contributions(facts))).selectExpr(
        *SUMMARY_COLUMNS
    )


def summarize_latest_week(facts: Facts) -> DataFrame:
    """Summarize each user's latest week. That week is never idle, so gap filling is skipped."""
    weeks = with_measures(sum_by_user_week(compute_contributions(facts))).selectExpr(
        *SUMMARY_COLUMNS
    )
    return latest_per_key(weeks, ["user_id"], ["week_start"])


def resample_facts(df: DataFrame, table: StreamedTable) -> DataFrame:
    """Resample one fact table by week. In idle weeks, sums and counts are 0 and means are null."""
    measures = get_table_measures(table)
    return resample_by_week(
        df,
        table.time,
        {
            measure.name: expr(f"{measure.how}({measure.column})")
            for measure in measures
        },
        fill={measure.name: 0 for measure in measures if measure.how != "mean"},
    )


def weekly_summary(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarize workouts, sleep, meals and feedback per user and week. Missing measures are 0."""
    return summarize_weeks(read_reported_facts(spark, data_dir))


def weekly_summary_all_sources(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build the weekly summary from the union of the streamed facts and the file export."""
    exported = facts_from_files(
        read_table(spark, data_dir, MINUTE_EVENTS),
        read_table(spark, data_dir, CSV_LINES),
    )
    streamed = read_reported_facts(spark, data_dir)
    return summarize_weeks({t: union_all([streamed[t], exported[t]]) for t in FACTS})


def latest_week(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each user's most recent week with any data, even if it is stale or incomplete."""
    return summarize_latest_week(read_reported_facts(spark, data_dir))


def weekly_activity(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return steps, workouts, mean duration and mean heart rate by week, including idle weeks."""
    return resample_facts(read_table(spark, data_dir, FITNESS_EVENTS), FITNESS_EVENTS)


def weekly_sleep(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return sleep session counts and mean quality by session end week, including idle weeks."""
    return resample_facts(read_table(spark, data_dir, SLEEP_SESSIONS), SLEEP_SESSIONS)


def weekly_nutrition(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return calories and logged meals by week, including idle weeks."""
    return resample_facts(read_table(spark, data_dir, NUTRITION_LOGS), NUTRITION_LOGS)


def weekly_feedback(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return mean reported energy and exertion by week, including idle weeks."""
    return resample_facts(read_feedback(spark, data_dir), FEEDBACK_EVENTS)
