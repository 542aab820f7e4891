"""Ad hoc queries on tables and wire entries: value and time filters, latest rows and sampling."""

from collections.abc import Mapping
from datetime import datetime
from types import MappingProxyType
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct

from pulseloom.defaults import AS_OF
from pulseloom.operators.selection import (
    lookback_start_date,
    filter_rows,
    since,
    top_n_distinct,
    uniform_sample,
    deduplicate_by_id,
)
from pulseloom.sources.schemas import (
    FITNESS_EVENTS,
    NUTRITION_LOGS,
    STREAMED_TABLES,
    USERS,
    WIRE_ENTRIES,
    get_table_by_name,
)
from pulseloom.sources.tables import DataDir, read_table
from pulseloom.sources.wire import decode_entries

RUNS = MappingProxyType({"activity_type": "running"})
OUTDOOR_RUNS = MappingProxyType({**RUNS, "indoor": False})

_EVENT_DIMENSION_COLUMNS = ("event_id", "user_id", "activity_type")
_EVENT_READING_COLUMNS = ("heart_rate_bpm", "step_increment", "event_ts")


def get_latest_entries(df: DataFrame, count: int) -> DataFrame:
    """Return the last ``count`` entries by arrival order, with ``recency`` 1 for the latest."""
    value_cols = [name for name in df.columns if name != "seq"]
    newest_first = sort_array(collect_list(struct("seq", *value_cols)), asc=False)
    return (
        top_n_distinct(df, col("seq"), count)
        .agg(newest_first.alias("entries"))
        .select(posexplode("entries").alias("position", "entry"))
        .selectExpr(
            "entry.seq",
            "position + 1L AS recency",
            *(f"entry.{name}" for name in value_cols),
        )
    )


def filter_match(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    table: str = FITNESS_EVENTS.name,
    equalities: Mapping[str, Any] = OUTDOOR_RUNS,
) -> DataFrame:
    """Return a table's records that match all ``equalities``, without the ``seq`` column."""
    return filter_rows(
        read_table(spark, data_dir, get_table_by_name(table)), equalities
    ).drop("seq")


def trailing_range(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    table: str = NUTRITION_LOGS.name,
    days: int = 3,
    as_of: datetime = AS_OF,
    stop_at_as_of: bool = False,
) -> DataFrame:
    """Return a table's records in the lookback window. Defaults to the meals used for coaching."""
    table_spec = get_table_by_name(table, STREAMED_TABLES)
    df = read_table(spark, data_dir, table_spec, lookback_start_date(as_of, days))
    return since(df, table_spec.time, as_of, days, stop_at_as_of=stop_at_as_of)


def decode_wire(
    spark: SparkSession, data_dir: DataDir, *, table: str = USERS.name
) -> DataFrame:
    """Dry-run ingestion: decode one stream's pending entries and list their unparseable fields."""
    entries = read_table(spark, data_dir, WIRE_ENTRIES)
    df = decode_entries(
        entries, get_table_by_name(table, STREAMED_TABLES), list_unreadable=True
    )
    return deduplicate_by_id(df.drop("entry_fields"), "seq")


def sample_n(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    size: int = 500,
    seed: int = 0,
    equalities: Mapping[str, Any] = RUNS,
) -> DataFrame:
    """Return a uniform, reproducible sample of exactly ``size`` matching workout events."""
    events = filter_rows(read_table(spark, data_dir, FITNESS_EVENTS), equalities)
    candidates = events.select(
        "seq", *_EVENT_DIMENSION_COLUMNS, "duration_s", *_EVENT_READING_COLUMNS
    )
    return uniform_sample(candidates, "seq", size, seed)


def last_events(
    spark: SparkSession, data_dir: DataDir, *, count: int = 30
) -> DataFrame:
    """Return the latest workout stream entries across all users, by arrival order."""
    events = read_table(spark, data_dir, FITNESS_EVENTS)
    return get_latest_entries(
        events.select("seq", *_EVENT_DIMENSION_COLUMNS, *_EVENT_READING_COLUMNS), count
    )
