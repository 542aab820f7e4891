"""Batch and streaming readers for input tables, and writers that replace whole output tables.

A data folder stores each table as Parquet under ``<name>.parquet`` or ``<name>``. Jobs write to
``<name>``, so one job's output folder can be the next job's data folder. A table found in several
data folders is read as their union, for example stored history plus newly ingested rows.
"""

import os
from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pulseloom.operators.selection import deduplicate_by_id
from pulseloom.sources import files
from pulseloom.sources.revisions import current_paths
from pulseloom.sources.schemas import (
    FACTS,
    FEEDBACK_EVENTS,
    POSTED_FEEDBACK,
    StreamedTable,
    Table,
)

DataDir = str | Sequence[str]
Facts = Mapping[StreamedTable, DataFrame]

# By default, a file stream silently skips new files more than a week older than its newest file.
# That would drop backfills copied with their original modification times.
_NEVER_EXPIRE = "365000d"


def _normalize_folders(data_dir: DataDir) -> list[str]:
    folders = [data_dir] if isinstance(data_dir, (str, os.PathLike)) else data_dir
    return list(dict.fromkeys(str(folder).rstrip("/") for folder in folders))


def with_folder(data_dir: DataDir, folder: str) -> list[str]:
    """Return the data folders plus ``folder``, deduplicated so that each is read once."""
    return _normalize_folders([*_normalize_folders(data_dir), folder])


def find_table(spark: SparkSession, data_dir: DataDir, table: Table) -> list[str]:
    """Return the paths of ``table`` in the data folders, or an empty list if it is not found."""
    paths = []
    for folder in _normalize_folders(data_dir):
        path = f"{folder}/{table.name}"
        paths += current_paths(spark, f"{path}.parquet") or current_paths(spark, path)
    return paths


def _require_table(spark: SparkSession, data_dir: DataDir, table: Table) -> list[str]:
    paths = find_table(spark, data_dir, table)
    if not paths:
        raise FileNotFoundError(f"There is no table {table.name} in {data_dir}.")
    return paths


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    combined = dfs[0]
    for df in dfs[1:]:
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined


def read_table(
    spark: SparkSession, data_dir: DataDir, table: Table, start_date: date | None = None
) -> DataFrame:
    """Read a table using its declared schema.

    For paths partitioned by ``event_date``, partitions before ``start_date`` are pruned.
    """

    def read_path(path: str) -> DataFrame:
        df = spark.read.schema(table.schema).parquet(path)
        if start_date and "event_date" in df.columns:
            # Compare as strings: Spark infers that type once a year exceeds 9999 and has a sign.
            date_expr = "CAST(event_date AS STRING)"
            df = df.where(
                f"{date_expr} >= '{start_date}' OR startswith({date_expr}, '+')"
            )
        return df.selectExpr(*table.columns)

    return union_all(
        [read_path(path) for path in _require_table(spark, data_dir, table)]
    )


def read_table_or_empty(
    spark: SparkSession, data_dir: DataDir, table: Table
) -> DataFrame:
    """Read a table, or return an empty DataFrame with its schema if it does not exist."""
    if find_table(spark, data_dir, table):
        return read_table(spark, data_dir, table)
    return create_small_table(spark, [], table.schema)


def read_facts(spark: SparkSession, data_dir: DataDir) -> Facts:
    """Read the four fact tables, keyed by table definition."""
    return {table: read_table(spark, data_dir, table) for table in FACTS}


def read_feedback(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read streamed feedback together with any posted feedback in the data folders.

    ``is_posted`` identifies the source. Posted feedback uses its ``request_id`` as ``seq``.
    """
    streamed = read_table(spark, data_dir, FEEDBACK_EVENTS).selectExpr(
        "*", "false AS is_posted"
    )
    if not find_table(spark, data_dir, POSTED_FEEDBACK):
        return streamed
    posted = read_table(spark, data_dir, POSTED_FEEDBACK).withColumnRenamed(
        "request_id", "seq"
    )
    return union_all(
        [streamed, posted.drop("extra").selectExpr("*", "true AS is_posted")]
    )


def read_reported_facts(spark: SparkSession, data_dir: DataDir) -> Facts:
    """Read the four fact tables, including posted feedback in the feedback table."""
    other_facts = {
        t: read_table(spark, data_dir, t) for t in FACTS if t is not FEEDBACK_EVENTS
    }
    return other_facts | {FEEDBACK_EVENTS: read_feedback(spark, data_dir)}


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row processing.

    Text compresses so well that one Parquet row group, read by a single task, can take minutes to
    parse. A scan with more partitions than cores is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() <= parallelism else df
    )


def deduplicate_entries(df: DataFrame, table: StreamedTable) -> DataFrame:
    """Deduplicate by ``seq`` if the table can contain duplicates."""
    return deduplicate_by_id(df, "seq") if table.has_copies else df


def select_valid_entries(df: DataFrame, table: StreamedTable) -> DataFrame:
    """Return deduplicated entries with a non-null user ID and event time."""
    valid_entries = df.where(f"user_id IS NOT NULL AND {table.time} IS NOT NULL")
    return deduplicate_entries(valid_entries, table)


def stream_table(
    spark: SparkSession,
    data_dir: DataDir,
    table: Table,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a stream: existing files, oldest first, then new files as they arrive."""
    streams = []
    for path in _require_table(spark, data_dir, table):
        reader = spark.readStream.schema(table.schema).option(
            "maxFileAge", _NEVER_EXPIRE
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if not files.is_folder(spark, path):
            # The file source requires a folder or a glob, so express a single file as a glob.
            folder, _, name = path.rpartition("/")
            path = f"{folder}/{{{name}}}"
        streams.append(reader.parquet(path).selectExpr(*table.columns))
    return union_all(streams)


class QuarantineSpec(NamedTuple):
    """A non-null boolean column that flags rows to quarantine, and a new folder to store them."""

    flag: str
    folder: str


def write_table(
    df: DataFrame,
    output_dir: str,
    name: str,
    partition_by: str | None = None,
    set_aside: QuarantineSpec | None = None,
) -> DataFrame:
    """Create or replace the plain Parquet table ``name`` from ``df`` and read it back.

    Rows flagged by ``set_aside`` are quarantined in the same write, so ``df`` is evaluated once.
    The quarantine folder must be on the table's file system. The table omits the flag column.
    """
    spark = df.sparkSession
    path = f"{output_dir}/{name}"
    with files.replacing(spark, path) as staging_path:
        if set_aside:
            _write_with_quarantine(df, staging_path, partition_by, set_aside)
            df = df.drop(set_aside.flag)
        else:
            df.write.parquet(staging_path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path).selectExpr(*df.columns)


def _write_with_quarantine(
    df: DataFrame, folder: str, partition_by: str | None, quarantine: QuarantineSpec
) -> None:
    """Write ``df`` partitioned by the quarantine flag, then move unflagged rows to ``folder``."""
    spark = df.sparkSession
    unflagged_path = f"{quarantine.folder}/{quarantine.flag}=false"
    partition_columns = (
        [quarantine.flag, partition_by] if partition_by else [quarantine.flag]
    )
    df.write.parquet(quarantine.folder, partitionBy=partition_columns)
    if files.exists(spark, unflagged_path):
        files.move(spark, unflagged_path, folder)
        files.write_text(spark, f"{folder}/_SUCCESS", "")
    else:
        df.drop(quarantine.flag).limit(0).write.parquet(
            folder, partitionBy=partition_by
        )


def read_output(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read an output table that a job wrote in full or appended to."""
    return spark.read.parquet(f"{output_dir}/{name}").drop("ids")


def create_small_table(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as model weights, whose size is known to the optimizer."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
