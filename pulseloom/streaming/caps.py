"""Enforce per-user daily limits on live streams and stored tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    min_by,
    struct,
    try_element_at,
)

from pulseloom.functions.times import utc_date
from pulseloom.operators.selection import top_n_per_key, deduplicate_by_id
from pulseloom.sources.schemas import FEEDBACK_EVENTS, NUTRITION_LOGS, SLEEP_SESSIONS
from pulseloom.sources.sinks import AppendTable
from pulseloom.sources.tables import DataDir, Facts, read_table, stream_table, union_all
from pulseloom.streaming.runner import StreamSettings, run_stream
from pulseloom.workspace import new_scratch_path


class Cap(NamedTuple):
    kind: str
    per_day: int


DAILY_CAPS = {
    SLEEP_SESSIONS: Cap("sleep", 1),
    NUTRITION_LOGS: Cap("nutrition", 3),
    FEEDBACK_EVENTS: Cap("feedback", 1),
}

_COUNTER_KEY = ["kind", "user_id", "event_date"]
_ADMITTED_SCHEMA = (
    "kind string, seq bigint, user_id string, event_date date, slot bigint"
)


def build_slot_candidates(facts: Facts) -> DataFrame:
    """Return the rows eligible for a slot, each with its kind's ``cap``. Supports streaming."""
    return union_all(
        [
            facts[table]
            .dropna(subset=["user_id", table.time])
            .withColumn("event_date", utc_date(table.time))
            .selectExpr(
                f"'{kind}' AS kind",
                "seq",
                "user_id",
                "event_date",
                f"{per_day}L AS cap",
            )
            for table, (kind, per_day) in DAILY_CAPS.items()
        ]
    )


def assign_slots(candidates: DataFrame, admitted: DataFrame | None = None) -> DataFrame:
    """Assign the lowest free slots per kind, user and day to candidates in arrival order.

    Slots and rows already in ``admitted`` are skipped, so retrying a partially or fully written
    batch assigns only the remaining slots.
    """
    used_slots = expr("CAST(array() AS array<bigint>)")
    max_cap = max(cap.per_day for cap in DAILY_CAPS.values())
    if admitted is not None:
        candidates = candidates.join(admitted, ["kind", "seq"], "left_anti")
    ranked = top_n_per_key(candidates, _COUNTER_KEY, ["seq"], max_cap, rank="place")
    if admitted is not None:
        slots_by_key = admitted.groupBy(*_COUNTER_KEY).agg(
            collect_list("slot").alias("taken")
        )
        ranked = ranked.join(slots_by_key, _COUNTER_KEY, "left")
        used_slots = coalesce("taken", used_slots)
    free_slots = array_except(expr("sequence(1L, cap)"), used_slots)
    slot = try_element_at(free_slots, col("place").cast("int")).alias("slot")
    return ranked.select("kind", "seq", "user_id", "event_date", slot).filter(
        "slot IS NOT NULL"
    )


def find_late_arrivals(candidates: DataFrame, admitted: DataFrame) -> DataFrame:
    """Return out-of-order candidates whose slot already went to an entry with a higher ``seq``."""
    max_cap = max(cap.per_day for cap in DAILY_CAPS.values())
    pending = candidates.join(admitted, ["kind", "seq"], "left_anti")
    # A partially written batch may have left lower slots free for the pending candidates.
    slot_stats = admitted.groupBy(*_COUNTER_KEY).agg(
        F.max("seq").alias("last_seq"), expr("max(slot) - count(*) AS left_free")
    )
    ranked = top_n_per_key(pending, _COUNTER_KEY, ["seq"], max_cap, rank="place").join(
        slot_stats, _COUNTER_KEY
    )
    return ranked.filter("seq < last_seq AND place > left_free")


def get_first_daily_feedback(feedback: DataFrame) -> DataFrame:
    value_columns = [name for name in feedback.columns if name != "user_id"]
    return (
        feedback.dropna(subset=["user_id", "event_ts"])
        .groupBy("user_id", utc_date("event_ts").alias("event_date"))
        .agg(
            min_by(struct(*value_columns), "seq").alias("first"),
            (count("*") - 1).alias("dropped"),
        )
        .select("user_id", "event_date", "first.*", "dropped")
    )


def daily_cap_stream(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    pace: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Limit the streams to one sleep session, three meals and one feedback event per user and day.

    The ``admitted`` table also tracks slot usage. Each batch reads only its own date partitions, so
    arbitrarily late rows count against their own day and no state accumulates in memory.
    """
    output_dir = output_dir or new_scratch_path(spark, "live")
    path = f"{output_dir}/admitted"
    admitted = AppendTable(
        spark, path, _ADMITTED_SCHEMA, key=["seq", "kind"], partition_by="event_date"
    )

    def process_batch(batch: DataFrame) -> None:
        candidates = deduplicate_by_id(batch, "kind", "seq")
        existing = None
        if admitted.exists():
            existing = admitted.read_partitions_of(batch)
            pace.refuse(find_late_arrivals(candidates, existing))
        admitted.append_unchecked(assign_slots(candidates, existing))

    streams = {table: stream_table(spark, data_dir, table) for table in DAILY_CAPS}
    run_stream(
        build_slot_candidates(streams),
        pace.in_seq_order(process_batch),
        output_dir,
        "daily_caps",
        pace,
    )
    return admitted.read()


def daily_cap(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the stored sleep sessions, meals and feedback that fall within the daily limits."""
    return assign_slots(
        build_slot_candidates({t: read_table(spark, data_dir, t) for t in DAILY_CAPS})
    )


def daily_dedup(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Deduplicate stored feedback to the first arrival per user and day, counting dropped rows."""
    return get_first_daily_feedback(read_table(spark, data_dir, FEEDBACK_EVENTS))
