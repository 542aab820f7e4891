"""Explicit schemas for all input tables. Schemas are never inferred from the files.

``seq`` is an entry's position in its stream. It reflects arrival order, not event-time order.
Rows in the same table that share a ``seq`` are duplicates.
"""

from collections.abc import Mapping
from dataclasses import dataclass


def ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from column names and their SQL types."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: a name and an ordered mapping of columns to SQL types."""

    name: str
    columns: Mapping[str, str]

    @property
    def schema(self) -> str:
        return ddl(self.columns)


@dataclass(frozen=True, eq=False)
class StreamedTable(Table):
    """A table populated from one wire stream, with its record ID and event-time columns.

    ``seq`` is unique unless ``has_copies`` is set, in which case replays after a restart can
    leave duplicates.
    """

    stream: str
    record_id: str
    time: str
    has_copies: bool = False


SLEEP_STAGES = ("light", "deep", "rem")
STAGE_SHARES_TYPE = "struct<light:double,deep:double,rem:double>"

USERS = StreamedTable(
    name="users",
    stream="fitness:users",
    record_id="user_id",
    time="signup_ts",
    columns={
        "seq": "bigint",
        "user_id": "string",
        "user_name": "string",
        "email": "string",
        "date_of_birth": "date",
        "height_cm": "double",
        "weight_kg_start": "double",
        "resting_hr_baseline": "bigint",
        "goal_type": "string",
        "dietary_preference": "string",
        "signup_ts": "timestamp",
        "gender": "string",
        "fitness_level": "string",
        "goal": "string",
        "time_available_minutes": "bigint",
        "calorie_target": "bigint",
    },
)

DEVICES = StreamedTable(
    name="devices",
    stream="fitness:devices",
    record_id="device_id",
    time="last_seen_ts",
    columns={
        "seq": "bigint",
        "device_id": "string",
        "user_id": "string",
        "device_type": "string",
        "model": "string",
        "first_seen_ts": "timestamp",
        "last_seen_ts": "timestamp",
    },
)

FITNESS_EVENTS = StreamedTable(
    name="fitness_events",
    stream="fitness:events",
    record_id="event_id",
    time="event_ts",
    has_copies=True,
    columns={
        "seq": "bigint",
        "event_id": "string",
        "user_id": "string",
        "device_id": "string",
        "activity_type": "string",
        "duration_s": "bigint",
        "distance_m": "double",
        "heart_rate_bpm": "bigint",
        "hr_variability": "double",
        "spo2_pct": "double",
        "respiration_rate": "bigint",
        "skin_temp_c": "double",
        "gsr_us": "double",
        "calories_burned": "bigint",
        "indoor": "boolean",
        "gps_lat": "double",
        "gps_lon": "double",
        "step_increment": "bigint",
        "event_ts": "timestamp",
    },
)

SLEEP_SESSIONS = StreamedTable(
    name="sleep_sessions",
    stream="fitness:sleep",
    record_id="session_id",
    time="end_ts",
    columns={
        "seq": "bigint",
        "session_id": "string",
        "user_id": "string",
        "device_id": "string",
        "start_ts": "timestamp",
        "end_ts": "timestamp",
        "quality": "double",
        "sleep_stage_breakdown": STAGE_SHARES_TYPE,
        "awakenings": "bigint",
    },
)

NUTRITION_LOGS = StreamedTable(
    name="nutrition_logs",
    stream="fitness:nutrition",
    record_id="log_id",
    time="log_ts",
    columns={
        "seq": "bigint",
        "log_id": "string",
        "user_id": "string",
        "meal_type": "string",
        "calories": "bigint",
        "protein_g": "bigint",
        "carbs_g": "bigint",
        "fat_g": "bigint",
        "water_ml": "bigint",
        "nutrition_score": "double",
        "log_ts": "timestamp",
    },
)

FEEDBACK_EVENTS = StreamedTable(
    name="feedback_events",
    stream="fitness:feedback",
    record_id="feedback_id",
    time="event_ts",
    columns={
        "seq": "bigint",
        "feedback_id": "string",
        "user_id": "string",
        "event_ts": "timestamp",
        "mood": "bigint",
        "energy": "bigint",
        "perceived_exertion": "bigint",
        "soreness_level": "bigint",
    },
)

WIRE_ENTRIES = Table(
    "wire_entries",
    {"seq": "bigint", "stream_name": "string", "entry_fields": "map<string,string>"},
)

PLAN_UPDATES = Table(
    "plan_updates",
    {
        "seq": "bigint",
        "user_id": "string",
        "step": "bigint",
        "delta_intensity": "double",
        "delta_duration": "double",
    },
)

API_REQUESTS = Table(
    "api_requests",
    {
        "request_id": "bigint",
        "user_id": "string",
        "route": "string",
        "received_ts": "timestamp",
        "payload": "string",
        "response": "string",
    },
)

MINUTE_EVENTS = Table(
    "minute_events",
    {
        "event_id": "string",
        "user_id": "string",
        "device_id": "string",
        "event_ts": "timestamp_ntz",
        "step_increment": "bigint",
        "distance_m": "double",
        "gps_lat": "double",
        "gps_lon": "double",
        "altitude_m": "double",
        "heart_rate_bpm": "bigint",
        "calories_burned": "double",
        "activity_type": "string",
        "activity_duration_min": "double",
        "elevation_gain_m": "double",
        "temperature_c": "double",
        "weather_code": "string",
    },
)

CSV_LINES = Table(
    "csv_lines", {"line_id": "bigint", "file_name": "string", "line_text": "string"}
)

NUTRIENTS = (
    "calories",
    "protein_g",
    "carbs_g",
    "fat_g",
    "sugar_g",
    "fibre_g",
    "water_ml",
)
RATINGS = ("mood", "energy", "perceived_exertion", "soreness_level")

# Appended to by ``ingest_feedback``. Reports and contexts read it from any data folder that has it.
POSTED_FEEDBACK = Table(
    "posted_feedback",
    {
        "request_id": "bigint",
        "user_id": "string",
        "event_ts": "timestamp",
        **dict.fromkeys(RATINGS, "bigint"),
        "extra": "map<string,string>",
    },
)

FOODS = Table("foods", {"food_name": "string", **dict.fromkeys(NUTRIENTS, "bigint")})

DIMENSIONS = (USERS, DEVICES)
FACTS = (FITNESS_EVENTS, SLEEP_SESSIONS, NUTRITION_LOGS, FEEDBACK_EVENTS)
STREAMED_TABLES = DIMENSIONS + FACTS
TABLES = (
    *STREAMED_TABLES,
    WIRE_ENTRIES,
    PLAN_UPDATES,
    API_REQUESTS,
    MINUTE_EVENTS,
    CSV_LINES,
    FOODS,
)


def get_table_by_name(name: str, tables: tuple[Table, ...] = TABLES) -> Table:
    """Look up a table by name, for jobs that take the table as a parameter."""
    for table in tables:
        if table.name == name:
            return table
    raise ValueError(
        f"Unknown table {name!r}; choose from {', '.join(t.name for t in tables)}."
    )
