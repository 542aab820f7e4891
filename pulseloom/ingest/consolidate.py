"""Compact the fact tables, removing replayed entries and superseded record versions."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when, zeroifnull

from pulseloom.functions.times import utc_date
from pulseloom.sources import files
from pulseloom.sources.schemas import (
    FEEDBACK_EVENTS,
    FITNESS_EVENTS,
    NUTRITION_LOGS,
    SLEEP_SESSIONS,
    StreamedTable,
)
from pulseloom.sources.tables import (
    DataDir,
    QuarantineSpec,
    deduplicate_entries,
    read_table,
    union_all,
    write_table,
)
from pulseloom.workspace import (
    new_scratch_path,
    materialize,
    materialized,
    run_concurrently,
)

CONTROL_TOTALS = {
    FITNESS_EVENTS: "step_increment",
    SLEEP_SESSIONS: "awakenings",
    NUTRITION_LOGS: "calories",
    FEEDBACK_EVENTS: "perceived_exertion",
}


def mark_superseded(rows: DataFrame, table: StreamedTable) -> DataFrame:
    """Deduplicate entries and set ``is_superseded`` if a later one shares a non-empty record id.

    The latest versions are joined back on ``seq`` to avoid skew from heavily repeated record ids.
    """
    has_id = coalesce(col(table.record_id) != "", lit(False))
    latest_df = (
        rows.filter(has_id).groupBy(table.record_id).agg(F.max("seq").alias("seq"))
    )
    latest_flags = latest_df.selectExpr("seq", "true AS is_latest")
    return (
        deduplicate_entries(rows, table)
        .join(latest_flags, "seq", "left")
        .select(*table.columns, (has_id & isnull("is_latest")).alias("is_superseded"))
    )


def consolidate_table(
    rows: DataFrame, table: StreamedTable, output_dir: str
) -> DataFrame:
    """Write the current and superseded entries, and return row-level reconciliation measures."""
    spark = rows.sparkSession
    # Superseded entries get a null partition date to avoid writing one small file per day.
    partition_date = when(~col("is_superseded"), utc_date(table.time))
    sorted_df = (
        mark_superseded(rows, table)
        .withColumn("event_date", partition_date)
        .hint("rebalance", "event_date")
        .sortWithinPartitions("is_superseded", "event_date", "seq")
    )
    with files.scratch_folder(spark, output_dir) as tmp_dir:
        quarantine_spec = QuarantineSpec("is_superseded", tmp_dir)
        current_df = write_table(
            sorted_df, output_dir, table.name, "event_date", quarantine_spec
        )
        superseded_df = (
            spark.read.schema(sorted_df.schema).parquet(tmp_dir).select(*table.columns)
        )
        superseded_df = write_table(
            superseded_df, output_dir, f"superseded_{table.name}"
        )
    current_measures = _select_daily_measures(
        current_df, table, rows_after=lit(1), measure_total=col(CONTROL_TOTALS[table])
    )
    return union_all(
        [
            current_measures,
            _select_daily_measures(superseded_df, table, superseded=lit(1)),
        ]
    )


def _select_daily_measures(
    entries: DataFrame, table: StreamedTable, **measures: Column
) -> DataFrame:
    """Select each entry's table name, day label and reconciliation measures."""
    return entries.select(
        lit(table.name).alias("table_name"),
        coalesce(utc_date(table.time).cast("string"), lit("undated")).alias(
            "day_label"
        ),
        *(measure.alias(name) for name, measure in measures.items()),
    )


def _aggregate_daily_totals(
    dfs: Sequence[DataFrame], *measure_columns: str
) -> DataFrame:
    totals = (zeroifnull(F.sum(column)).alias(column) for column in measure_columns)
    return union_all(dfs).groupBy("table_name", "day_label").agg(*totals)


def consolidate_facts(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate and compact the four fact tables; return a row count reconciliation.

    The latest version of each record is written to ``output_dir``, partitioned by date. The result
    is a data directory whose file count depends on data volume rather than the number of appends.
    Earlier versions go to ``superseded_<table>``. For each table and day, ``replayed``,
    ``superseded`` and ``rows_after`` sum to ``rows_before``, and ``measure_total`` is a control
    total computed by reading the output back.
    """
    output_dir = output_dir or new_scratch_path(spark, "consolidated")
    inputs = {table: read_table(spark, data_dir, table) for table in CONTROL_TOTALS}
    input_measures = [
        _select_daily_measures(rows, table, rows_before=lit(1))
        for table, rows in inputs.items()
    ]
    tasks = [
        partial(consolidate_table, rows, t, output_dir) for t, rows in inputs.items()
    ]
    measure_columns = ("rows_before", "superseded", "rows_after", "measure_total")
    # Count the inputs first, since the output may overwrite them.
    with materialized(
        _aggregate_daily_totals(input_measures, "rows_before")
    ) as input_counts:
        reconciliation = _aggregate_daily_totals(
            [input_counts, *run_concurrently(spark, tasks)], *measure_columns
        ).selectExpr(
            "table_name",
            "day_label",
            "rows_before",
            "rows_before - superseded - rows_after AS replayed",
            *measure_columns[1:],
        )
        return materialize(reconciliation, "rows-by-day")
