"""Maintain a table of each user's latest wellness signals for the agent to read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, struct, when

from pulseloom.agent.features import SIGNALS, extract_signal_readings
from pulseloom.sources.sinks import KeyedTable
from pulseloom.sources.tables import DataDir, Facts, stream_table
from pulseloom.streaming.runner import StreamSettings, run_stream
from pulseloom.workspace import new_scratch_path

TIME_COLUMNS = {
    "exertion": "exertion_ts",
    "sleep_quality": "sleep_ts",
    "nutrition_score": "nutrition_ts",
}


def aggregate_latest_signals(facts: Facts) -> DataFrame:
    """Return each user's latest value (default 0) and timestamp per signal. Supports streaming.

    ``max`` is unaffected by ordering and duplicates, so the state is one row per user and needs no
    watermark.
    """
    latest_exprs = [
        F.max(when(isnotnull(s), struct("at", "seq", s))).alias(s) for s in SIGNALS
    ]
    columns = []
    for signal, time_column in TIME_COLUMNS.items():
        columns.append(f"coalesce({signal}.{signal}, 0) AS {signal}")
        columns.append(f"timestamp_micros({signal}.at) AS {time_column}")
    return (
        extract_signal_readings(facts)
        .groupBy("user_id")
        .agg(*latest_exprs)
        .selectExpr("user_id", *columns)
    )


def latest_signals_stream(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    pace: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Upsert each user's latest exertion, sleep and nutrition signals into ``signal_register``."""
    output_dir = output_dir or new_scratch_path(spark, "live")
    updates = aggregate_latest_signals(
        {
            t: stream_table(spark, data_dir, t, pace.files_per_batch)
            for t, _ in SIGNALS.values()
        }
    )
    path = f"{output_dir}/signal_register"
    signal_table = KeyedTable(spark, path, updates.schema.toDDL(), key=["user_id"])
    run_stream(
        updates,
        signal_table.upsert,
        output_dir,
        "signal_register",
        pace,
        output_mode="update",
    )
    return signal_table.read()
