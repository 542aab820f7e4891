"""Schemas for the file layout's five CSV files, and parsing of raw lines into typed records."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_csv,
    isnotnull,
    lit,
    struct,
    when,
)

from pulseloom.functions.evaluation import with_pushdown_barrier
from pulseloom.functions.parsing import parse_as
from pulseloom.operators.selection import latest_per_key
from pulseloom.sources.schemas import Table, ddl

SKIPPED = "skipped"
WELL_FORMED = "well_formed"
ERROR_STATUSES = FIELD_COUNT, BAD_VALUE, NO_KEY = "field_count", "bad_value", "no_key"


@dataclass(frozen=True, eq=False)
class CsvFile(Table):
    """A CSV file's ordered columns and record key. JSON fields are typed as strings."""

    record_id: str

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def header(self) -> str:
        return ",".join(self.columns)


USERS_CSV = CsvFile(
    name="users",
    record_id="user_id",
    columns={
        "user_id": "string",
        "user_name": "string",
        "email": "string",
        "auth_provider": "string",
        "date_of_birth": "date",
        "gender": "string",
        "height_cm": "double",
        "weight_kg_start": "double",
        "resting_hr_baseline": "bigint",
        "timezone": "string",
        "goal_type": "string",
        "signup_ts": "timestamp",
        "country_code": "string",
    },
)

DEVICES_CSV = CsvFile(
    name="devices",
    record_id="device_id",
    columns={
        "device_id": "string",
        "user_id": "string",
        "device_type": "string",
        "model": "string",
        "firmware_version": "string",
        "battery_pct": "bigint",
        "first_seen_ts": "timestamp",
        "last_seen_ts": "timestamp",
        "last_sync_ts": "timestamp",
    },
)

SLEEP_CSV = CsvFile(
    name="sleep_sessions",
    record_id="session_id",
    columns={
        "session_id": "string",
        "user_id": "string",
        "device_id": "string",
        "start_ts": "timestamp",
        "end_ts": "timestamp",
        "sleep_quality_score": "bigint",
        "sleep_stage_seq": "string",
        "avg_hr_bpm": "bigint",
        "efficiency_pct": "double",
    },
)

NUTRITION_CSV = CsvFile(
    name="nutrition_logs",
    record_id="log_id",
    columns={
        "meal_id": "string",
        "log_id": "string",
        "user_id": "string",
        "log_ts": "timestamp",
        "meal_type": "string",
        "food_items": "string",
        "calories_kcal": "bigint",
        "protein_g": "bigint",
        "carbs_g": "bigint",
        "fat_g": "bigint",
        "sugar_g": "bigint",
        "fibre_g": "bigint",
        "water_ml": "bigint",
    },
)

FEEDBACK_CSV = CsvFile(
    name="feedback_events",
    record_id="feedback_id",
    columns={
        "feedback_id": "string",
        "user_id": "string",
        "event_ts": "timestamp",
        "context": "string",
        "mood_level": "bigint",
        "energy_level": "bigint",
        "rpe_score": "bigint",
        "soreness_level": "bigint",
        "free_text": "string",
    },
)

CSV_FILES = (USERS_CSV, DEVICES_CSV, SLEEP_CSV, NUTRITION_CSV, FEEDBACK_CSV)

# Quotes inside a quoted field are escaped by doubling, and backslashes are literal. All fields are
# read as strings, so a line is marked corrupt only if its field count is wrong.
_CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "_miscounted"}


def validate_lines(lines: DataFrame, file: CsvFile) -> DataFrame:
    """Parse one file's lines into ``line_id``, a ``status`` and a typed ``record`` struct.

    The status is ``SKIPPED`` (blank or header line), one of ``ERROR_STATUSES``, or ``WELL_FORMED``.
    """
    raw_schema = ddl(dict.fromkeys([*file.columns, "_miscounted"], "string"))
    parsed = lines.filter(col("file_name") == file.file_name).withColumn(
        "fields", from_csv("line_text", raw_schema, _CSV_OPTIONS)
    )
    raw_cols = {name: col(f"fields.{name}") for name in file.columns}
    typed = parsed.withColumn(
        "record",
        struct(
            *(
                parse_as(raw_cols[n], dtype).alias(n)
                for n, dtype in file.columns.items()
            )
        ),
    )
    parse_failures = [
        expr(f"fields.{name} IS NOT NULL AND record.{name} IS NULL")
        for name, dtype in file.columns.items()
        if dtype != "string"
    ]
    status = (
        when(coalesce("line_text", lit("")).isin("", file.header), SKIPPED)
        .when(isnotnull("fields._miscounted"), FIELD_COUNT)
        .when(reduce(or_, parse_failures), BAD_VALUE)
        .when(raw_cols[file.record_id].isNull() | raw_cols["user_id"].isNull(), NO_KEY)
        .otherwise(WELL_FORMED)
    )
    return typed.select(
        "line_id", with_pushdown_barrier(status).alias("status"), "record"
    )


def get_latest_records(validated: DataFrame, file: CsvFile, *columns: str) -> DataFrame:
    """Return the latest record per id that passed ``validate_lines``, with its ``line_id``."""
    output_cols = ["line_id", *(columns or file.columns)]
    records = validated.filter(col("status") == WELL_FORMED).select(
        "line_id", "record.*"
    )
    projected = records.select(*dict.fromkeys([file.record_id, *output_cols]))
    return latest_per_key(projected, [file.record_id], ["line_id"]).select(*output_cols)


def load_records(lines: DataFrame, file: CsvFile, *columns: str) -> DataFrame:
    """Parse, validate and deduplicate a file's lines. Pass ``columns`` to shuffle only those."""
    return get_latest_records(validate_lines(lines, file), file, *columns)
