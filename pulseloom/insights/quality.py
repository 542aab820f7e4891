"""Data quality checks for the fact tables and the device registry."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    unix_micros,
    zeroifnull,
)

from pulseloom.defaults import AS_OF
from pulseloom.functions.times import HOUR, timestamp_literal
from pulseloom.operators.selection import deduplicate_by_id
from pulseloom.operators.timeline import Timeline, running_max
from pulseloom.profiles.profile import current_devices
from pulseloom.sources.schemas import DEVICES, FITNESS_EVENTS, SLEEP_SESSIONS, USERS
from pulseloom.sources.tables import (
    DataDir,
    Facts,
    read_facts,
    read_table,
    create_small_table,
    union_all,
)

# An entry is late if it lags the user's maximum event time so far by more than this threshold.
LATENESS_THRESHOLD = 48 * HOUR


def audit_facts(facts: Facts, users_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row of data quality issue counts per fact table, including empty tables."""
    df = union_all(
        [
            table_df.selectExpr(
                f"'{table.name}' AS table_name",
                "seq",
                "user_id",
                f"unix_micros({table.time}) AS at",
                f"{table.record_id} AS record_id",
            )
            for table, table_df in facts.items()
        ]
    )
    record_counts_df = df.groupBy("table_name").agg(
        count("*").alias("row_count"), count_distinct("record_id").alias("records")
    )
    tables_df = create_small_table(
        df.sparkSession, [(table.name,) for table in facts], "table_name string"
    )
    return (
        tables_df.join(record_counts_df, "table_name", "left")
        .join(_count_entries(df, users_df, as_of), "table_name", "left")
        .fillna(0)
        .selectExpr(
            "table_name",
            "row_count",
            "row_count - entries AS replayed",
            "with_id - records AS resent",
            "no_user",
            "no_time",
            "unknown_user",
            "in_future",
            "late",
        )
    )


def _count_entries(df: DataFrame, users_df: DataFrame, as_of: datetime) -> DataFrame:
    """Count entries and issues per table, deduplicated by ``seq``.

    Counts are pre-aggregated by user before the join with the users table.
    """
    group_keys = ["user_id", "table_name"]
    entries_df = df.select(
        *group_keys, "seq", "at", isnotnull("record_id").alias("has_id")
    )
    arrival_timeline = Timeline.of(entries_df, group_keys, ["seq"], drop_copies=True)
    conditions = {
        "entries": lit(True),
        "with_id": col("has_id"),
        "no_user": isnull("user_id"),
        "no_time": isnull("at"),
        "in_future": col("at") > unix_micros(timestamp_literal(as_of)),
        "late": isnotnull("user_id")
        & (col("furthest") - col("at") > LATENESS_THRESHOLD),
    }
    known_users_df = users_df.selectExpr("user_id", "true AS is_known").distinct()
    unknown_expr = (
        "sum(IF(user_id IS NOT NULL AND is_known IS NULL, entries, 0)) AS unknown_user"
    )
    return (
        arrival_timeline.running(furthest=running_max(col("at")))
        .to_frame()
        .groupBy(*group_keys)
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
        .join(known_users_df, "user_id", "left")
        .groupBy("table_name")
        .agg(expr(unknown_expr), *(F.sum(name).alias(name) for name in conditions))
    )


def reconcile_devices(
    devices_df: DataFrame, events_df: DataFrame, sleep_df: DataFrame
) -> DataFrame:
    """Reconcile each device's registration with its recorded usage.

    The registry is unioned and aggregated with the facts. This matches owners to their rows
    without a join and avoids shuffling all rows of a widely shared device to a single task.
    """
    registry_df = current_devices(devices_df, "user_id", "model").withColumn(
        "is_owner", lit(True)
    )
    workout_usage_df = deduplicate_by_id(events_df, "seq").selectExpr(
        "device_id",
        "user_id",
        "event_ts AS last_used_ts",
        "1 AS event_count",
        "int(heart_rate_bpm IS NULL) AS missing_hr",
    )
    sleep_usage_df = sleep_df.selectExpr(
        "device_id", "user_id", "end_ts AS last_used_ts", "1 AS sleep_count"
    )
    agg_exprs = [
        *(
            zeroifnull(F.sum(n)).alias(n)
            for n in ("event_count", "sleep_count", "missing_hr")
        ),
        *(F.max(name).alias(name) for name in ("last_used_ts", "model", "is_owner")),
    ]
    non_owner_count = (
        "IF(user_id IS NOT NULL AND is_owner IS NULL, event_count + sleep_count, 0)"
    )
    return (
        union_all([registry_df, workout_usage_df, sleep_usage_df])
        .filter("device_id != ''")
        .groupBy("device_id", "user_id")
        .agg(*agg_exprs)
        .groupBy("device_id")
        .agg(
            expr("max(IF(is_owner, user_id, NULL)) AS owner_id"),
            expr(f"sum({non_owner_count}) AS by_others"),
            *agg_exprs,
        )
        .selectExpr(
            "device_id",
            "is_owner IS NOT NULL AS is_registered",
            "owner_id",
            "model",
            "event_count",
            "sleep_count",
            "IF(owner_id IS NULL, 0, by_others) AS foreign_rows",
            "missing_hr",
            "last_used_ts",
        )
    )


def data_quality_audit(
    spark: SparkSession, data_dir: DataDir, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Count replays, resends, missing keys, unknown users, future timestamps and late arrivals."""
    return audit_facts(
        read_facts(spark, data_dir), read_table(spark, data_dir, USERS), as_of
    )


def device_usage(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarize usage to identify idle, unregistered or shared devices and missing heart rates."""
    tables = (DEVICES, FITNESS_EVENTS, SLEEP_SESSIONS)
    return reconcile_devices(*(read_table(spark, data_dir, table) for table in tables))
