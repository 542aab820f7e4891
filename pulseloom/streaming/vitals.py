"""Streaming heart rate alerts, and rolling means of heart rate and steps for the agent."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, inline, lit, struct

from pulseloom.agent.features import VITALS, HorizonSettings, with_rolling_vitals
from pulseloom.defaults import AS_OF
from pulseloom.operators.selection import top_n_per_key
from pulseloom.operators.skew import salted_lookup_join
from pulseloom.profiles.profile import heart_rate_limits
from pulseloom.sources.schemas import FITNESS_EVENTS, USERS, ddl
from pulseloom.sources.sinks import AppendTable, KeyedTable
from pulseloom.sources.tables import DataDir, read_table, stream_table, union_all
from pulseloom.streaming.runner import StreamSettings, run_stream
from pulseloom.workspace import cached, new_scratch_path, materialized

_READING_COLUMNS = {"seq": "bigint", **dict.fromkeys(VITALS.values(), "bigint")}
_MEAN_COLUMNS = {
    "seq": "bigint",
    "user_id": "string",
    "window_size": "bigint",
    **dict.fromkeys(VITALS, "double"),
}
_ALERT_COLUMNS = {
    "seq": "bigint",
    "user_id": "string",
    "event_ts": "timestamp",
    "activity_type": "string",
    "heart_rate_bpm": "bigint",
    "max_hr_estimate": "bigint",
    "excess_bpm": "bigint",
}


class RollingVitals:
    """Incrementally computes each user's rolling means from their last ``window`` readings.

    Spark's keyed state would send all of a hot key's rows in a batch to one task. Keeping the state
    in a table lets each batch use the same skew-aware window as the batch job.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, window: int, pace: StreamSettings
    ) -> None:
        self._window, self._pace = window, pace
        self.means = AppendTable(
            spark, f"{output_dir}/rolling_vitals", ddl(_MEAN_COLUMNS)
        )
        self._state = KeyedTable(
            spark,
            f"{output_dir}/recent_readings",
            f"user_id string, readings array<struct<{ddl(_READING_COLUMNS)}>>",
            key=["user_id"],
        )

    def advance(self, events: DataFrame) -> None:
        """Append the batch's rolling means, then upsert the latest readings into the state table."""
        state = self._state.read(keys=events.select("user_id"))
        if self._state.exists():
            progress = state.selectExpr(
                "user_id", "array_max(readings.seq) AS last_seq"
            )
            events = filter_new_events(events, progress, self.means, self._pace)
        readings = union_all(
            [
                events.withColumn("just_arrived", lit(True)),
                state.select("user_id", inline("readings")),
            ]
        )
        with materialized(with_rolling_vitals(readings, self._window)) as rolling_means:
            self.means.append(
                rolling_means.filter("just_arrived").select(*_MEAN_COLUMNS)
            )
            latest_readings = top_n_per_key(
                rolling_means, ["user_id"], [desc("seq")], self._window, rank="age"
            )
            self._state.upsert(
                latest_readings.groupBy("user_id").agg(
                    collect_list(struct(*_READING_COLUMNS)).alias("readings")
                )
            )


def filter_new_events(
    events: DataFrame, progress: DataFrame, sink: AppendTable, pace: StreamSettings
) -> DataFrame:
    """Return the ``events`` after each user's ``last_seq``, joined to that user's ``progress`` row.

    The remaining events are either duplicates of those already in ``sink`` or late arrivals.
    """
    joined = salted_lookup_join(events, progress, ["user_id"], spread_by="seq")
    pace.refuse(sink.missing(joined.filter("seq < last_seq")))
    return joined.filter("last_seq IS NULL OR seq > last_seq")


def find_alerts(events: DataFrame, limits: DataFrame) -> DataFrame:
    """Return the distinct events whose heart rate exceeds the user's ``max_hr_estimate``."""
    # Most readings are below even the lowest limit, so filter them out before the join.
    candidates = events.filter(
        col("heart_rate_bpm") > limits.agg(F.min("max_hr_estimate")).scalar()
    )
    return (
        salted_lookup_join(
            candidates.distinct(),
            limits,
            ["user_id"],
            spread_by="seq",
            how="inner",
            like=events,
        )
        .withColumn("excess_bpm", col("heart_rate_bpm") - col("max_hr_estimate"))
        .filter("excess_bpm > 0")
        .select(*_ALERT_COLUMNS)
    )


def _select_user_readings(events: DataFrame) -> DataFrame:
    return events.filter("user_id IS NOT NULL").select("user_id", *_READING_COLUMNS)


def rolling_vitals(
    spark: SparkSession, data_dir: DataDir, *, window: int = HorizonSettings.window
) -> DataFrame:
    """For each stored event, average heart rate and steps over the user's last ``window`` events."""
    readings = _select_user_readings(read_table(spark, data_dir, FITNESS_EVENTS))
    return with_rolling_vitals(readings, window).select(*_MEAN_COLUMNS)


def rolling_vitals_stream(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    window: int = HorizonSettings.window,
    pace: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Stream each user's mean heart rate and steps over their last ``window`` events."""
    output_dir = output_dir or new_scratch_path(spark, "live")
    vitals = RollingVitals(spark, output_dir, window, pace)
    readings = _select_user_readings(stream_table(spark, data_dir, FITNESS_EVENTS))
    run_stream(
        readings, pace.in_seq_order(vitals.advance), output_dir, "rolling_vitals", pace
    )
    return vitals.means.read()


def heart_rate_alert_stream(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
    pace: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Emit one alert for each incoming reading above the user's estimated maximum heart rate.

    Profiles are reloaded for each batch's users, so a running query picks up new users.
    """
    output_dir = output_dir or new_scratch_path(spark, "live")
    alerts = AppendTable(spark, f"{output_dir}/heart_rate_alerts", ddl(_ALERT_COLUMNS))

    def append_alerts(batch: DataFrame) -> None:
        user_ids = batch.select("user_id").distinct()
        users = read_table(spark, data_dir, USERS).join(
            user_ids, "user_id", "left_semi"
        )
        with cached(heart_rate_limits(users, as_of)) as limits:
            with cached(find_alerts(batch, limits)) as batch_alerts:
                alerts.append(batch_alerts)

    events = stream_table(spark, data_dir, FITNESS_EVENTS, pace.files_per_batch)
    readings = events.select(
        "seq", "user_id", "event_ts", "activity_type", "heart_rate_bpm"
    )
    run_stream(readings, append_alerts, output_dir, "heart_rate_alerts", pace)
    return alerts.read()
