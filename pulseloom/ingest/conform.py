"""Conform file records to the stream schemas used by reports and coaching.

Both sources describe the same entities with different column names and units. File records have no
entry id, so their ``seq`` is null.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, transform

from pulseloom.functions.json_values import array_elements, as_number, as_string, member
from pulseloom.functions.times import zoneless_as_utc
from pulseloom.operators.selection import deduplicate_by_id
from pulseloom.profiles.profile import current_profiles
from pulseloom.sources.csv_layout import (
    FEEDBACK_CSV,
    NUTRITION_CSV,
    SLEEP_CSV,
    USERS_CSV,
    load_records,
)
from pulseloom.sources.schemas import (
    CSV_LINES,
    FEEDBACK_EVENTS,
    FITNESS_EVENTS,
    MINUTE_EVENTS,
    NUTRITION_LOGS,
    SLEEP_SESSIONS,
    SLEEP_STAGES,
    USERS,
    Table,
)
from pulseloom.sources.tables import DataDir, Facts, read_table, union_all, write_table
from pulseloom.sources.wire import wire_fields
from pulseloom.workspace import new_scratch_path

# Maps file column names to stream column names.
STREAM_COLUMN_MAPPING = {
    "sleep_quality_score": "quality",
    "calories_kcal": "calories",
    "mood_level": "mood",
    "energy_level": "energy",
    "rpe_score": "perceived_exertion",
}

SHARED_PROFILE_COLUMNS = (
    "user_name",
    "email",
    "date_of_birth",
    "gender",
    "height_cm",
    "weight_kg_start",
    "resting_hr_baseline",
    "goal_type",
    "signup_ts",
)
FILE_ONLY_PROFILE_COLUMNS = ("auth_provider", "timezone", "country_code")


def conform_to_schema(df: DataFrame, table: Table, *extra_columns: str) -> DataFrame:
    """Cast ``df`` to the schema of ``table``, plus ``extra_columns``. Missing columns are null."""
    source_columns = set(df.columns)
    cast_exprs = [
        f"CAST({name if name in source_columns else 'NULL'} AS {data_type}) AS {name}"
        for name, data_type in table.columns.items()
    ]
    return df.selectExpr(*cast_exprs, *extra_columns)


def convert_minutes(minute_events: DataFrame) -> DataFrame:
    """Convert per-minute rows to fitness events, deduplicating rows from overlapping exports."""
    return deduplicate_by_id(minute_events, "event_id").select(
        "event_id",
        "user_id",
        "device_id",
        "activity_type",
        (col("activity_duration_min") * 60).try_cast("bigint").alias("duration_s"),
        "distance_m",
        "heart_rate_bpm",
        col("calories_burned").alias("step_calories"),
        "gps_lat",
        "gps_lon",
        "step_increment",
        zoneless_as_utc(col("event_ts")).alias("event_ts"),
    )


def convert_sleep(sessions: DataFrame) -> DataFrame:
    """Aggregate each session's segments into the percentage of time spent in each sleep stage.

    Only segments with a positive duration count. If there are none, the percentages are null.
    """

    def parse_segment(value: Column) -> Column:
        minutes = as_number(member(value, "end")) - as_number(member(value, "start"))
        return struct(
            as_string(member(value, "stage")).alias("stage"), minutes.alias("minutes")
        )

    def sum_if(condition: str) -> str:
        return f"aggregate(segments, 0D, (total, s) -> total + IF({condition}, s.minutes, 0))"

    segments = transform(array_elements(col("sleep_stage_seq")), parse_segment)
    return (
        sessions.withColumnsRenamed(STREAM_COLUMN_MAPPING)
        .withColumn("segments", F.filter(segments, lambda s: s["minutes"] > 0))
        .withColumn(
            "staged_min", expr(f"IF(size(segments) > 0, {sum_if('true')}, NULL)")
        )
        .selectExpr(
            "session_id",
            "user_id",
            "device_id",
            "start_ts",
            "end_ts",
            "CAST(quality AS DOUBLE) AS quality",
            "staged_min",
            *(
                f"100 * {sum_if(f's.stage = {s!r}')} / staged_min AS {s}"
                for s in SLEEP_STAGES
            ),
            "avg_hr_bpm",
            "efficiency_pct",
        )
    )


def facts_from_files(minute_events: DataFrame, lines: DataFrame) -> Facts:
    """Conform the file records to the schemas of the four fact tables."""
    sleep = convert_sleep(load_records(lines, SLEEP_CSV))
    converted = {
        FITNESS_EVENTS: convert_minutes(minute_events),
        SLEEP_SESSIONS: sleep.withColumn(
            "sleep_stage_breakdown", struct(*SLEEP_STAGES)
        ),
        NUTRITION_LOGS: load_records(lines, NUTRITION_CSV).withColumnsRenamed(
            STREAM_COLUMN_MAPPING
        ),
        FEEDBACK_EVENTS: load_records(lines, FEEDBACK_CSV).withColumnsRenamed(
            STREAM_COLUMN_MAPPING
        ),
    }
    return {table: conform_to_schema(df, table) for table, df in converted.items()}


def combine_feedback(file_df: DataFrame, stream_df: DataFrame) -> DataFrame:
    """Union file and stream feedback under the stream column names, tagging each row's source."""
    columns = list(wire_fields(FEEDBACK_EVENTS))
    return union_all(
        [
            file_df.withColumnsRenamed(STREAM_COLUMN_MAPPING).selectExpr(
                "'file' AS origin",
                "line_id AS origin_id",
                *columns,
                "context",
                "free_text",
            ),
            stream_df.selectExpr("'stream' AS origin", "seq AS origin_id", *columns),
        ]
    )


def merge_users(file_df: DataFrame, stream_df: DataFrame) -> DataFrame:
    """Merge both sources into one row per user. Stream values take precedence, including nulls."""
    profile_struct = struct(*SHARED_PROFILE_COLUMNS)
    stream_profiles = current_profiles(stream_df, *SHARED_PROFILE_COLUMNS)
    return (
        stream_profiles.select("user_id", profile_struct.alias("streamed"))
        .join(file_df.withColumn("exported", profile_struct), "user_id", "full")
        .selectExpr(
            "user_id",
            "CASE WHEN exported IS NULL THEN 'stream' WHEN streamed IS NULL THEN 'file'"
            " ELSE 'both' END AS origin",
            *(
                f"coalesce(streamed, exported).{name} AS {name}"
                for name in SHARED_PROFILE_COLUMNS
            ),
            *FILE_ONLY_PROFILE_COLUMNS,
        )
    )


def conform_minute_events(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Convert the per-minute rows to fitness events and write them with that table's full schema.

    Returns only the columns populated from the file source.
    """
    output_dir = output_dir or new_scratch_path(spark, "conformed")
    events = convert_minutes(read_table(spark, data_dir, MINUTE_EVENTS))
    conformed_df = conform_to_schema(events, FITNESS_EVENTS, "step_calories")
    return write_table(conformed_df, output_dir, "file_fitness_events").selectExpr(
        *events.columns
    )


def conform_sleep_file(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Map the sleep CSV to stream column names, replacing stage sequences with percentages."""
    return convert_sleep(
        load_records(read_table(spark, data_dir, CSV_LINES), SLEEP_CSV)
    )


def conform_nutrition_file(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Conform the meal CSV to the stream schema, keeping the file-only sugar and fibre columns."""
    meals = load_records(read_table(spark, data_dir, CSV_LINES), NUTRITION_CSV)
    renamed_df = meals.withColumnsRenamed(STREAM_COLUMN_MAPPING)
    return conform_to_schema(renamed_df, NUTRITION_LOGS, "sugar_g", "fibre_g").drop(
        "seq"
    )


def conform_feedback_file(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Union file and stream feedback into one table with the stream column names."""
    file_df = load_records(read_table(spark, data_dir, CSV_LINES), FEEDBACK_CSV)
    return combine_feedback(file_df, read_table(spark, data_dir, FEEDBACK_EVENTS))


def merge_file_users(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Merge the users of the CSV export with the streamed profiles into ``merged_users``."""
    output_dir = output_dir or new_scratch_path(spark, "conformed")
    file_df = load_records(read_table(spark, data_dir, CSV_LINES), USERS_CSV)
    merged_df = merge_users(file_df, read_table(spark, data_dir, USERS))
    return write_table(merged_df, output_dir, "merged_users")
