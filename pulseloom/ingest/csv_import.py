"""Load the CSV export into typed tables and report the status of every line."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from pulseloom.sources.csv_layout import (
    CSV_FILES,
    ERROR_STATUSES,
    SKIPPED,
    WELL_FORMED,
    CsvFile,
    validate_lines,
    get_latest_records,
)
from pulseloom.sources.schemas import CSV_LINES
from pulseloom.sources.tables import DataDir, read_table, union_all, write_table
from pulseloom.workspace import new_scratch_path, materialize, run_concurrently


def import_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write a ``file_<name>`` table per file and a ``quarantine`` table; return line statuses."""
    validated_df = materialize(_validate_all_files(lines), "checked-lines")

    def load(file: CsvFile) -> None:
        file_lines = validated_df.filter(col("file_name") == file.file_name)
        records = get_latest_records(
            file_lines.withColumnRenamed(file.name, "record"), file
        )
        write_table(records, output_dir, f"file_{file.name}")

    def quarantine() -> None:
        errors = validated_df.filter(col("status").isin(*ERROR_STATUSES))
        invalid_lines = lines.join(
            errors.selectExpr("line_id", "status AS reason"), "line_id"
        )
        write_table(invalid_lines, output_dir, "quarantine")

    run_concurrently(
        lines.sparkSession, [quarantine, *(partial(load, file) for file in CSV_FILES)]
    )
    return _resolve_line_statuses(validated_df)


def _validate_all_files(lines: DataFrame) -> DataFrame:
    """Return each line's status, with its parsed record in a column named after its file."""
    is_valid = f"status = '{WELL_FORMED}'"
    dfs = [
        validate_lines(lines, file).selectExpr(
            "line_id",
            f"'{file.file_name}' AS file_name",
            "status",
            f"IF({is_valid}, record.{file.record_id}, NULL) AS record_id",
            f"IF({is_valid}, record.user_id, NULL) AS user_id",
            f"record AS {file.name}",
        )
        for file in CSV_FILES
    ]
    unknown_df = lines.filter(
        ~col("file_name").isin([file.file_name for file in CSV_FILES])
    )
    return union_all(
        [*dfs, unknown_df.selectExpr("line_id", "file_name", f"'{SKIPPED}' AS status")]
    )


def _resolve_line_statuses(validated_df: DataFrame) -> DataFrame:
    # Join on the unique line id to avoid skew from heavily repeated record ids.
    latest_flags = (
        validated_df.filter(col("status") == WELL_FORMED)
        .groupBy("file_name", "record_id")
        .agg(F.max("line_id").alias("line_id"))
        .selectExpr("line_id", "true AS is_newest")
    )
    status = (
        when(col("is_newest"), "loaded")
        .when(col("status") == WELL_FORMED, "replaced")
        .otherwise(col("status"))
    )
    return validated_df.join(latest_flags, "line_id", "left").select(
        "line_id", "file_name", status.alias("status"), "record_id", "user_id"
    )


def import_csv_files(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Load the five CSV files into typed tables and quarantine invalid lines with a reason.

    Each line is ``loaded``, ``replaced`` by a later line with the same record id, ``skipped``
    (blank, header or unknown file), or rejected as ``field_count``, ``bad_value`` or ``no_key``.
    """
    output_dir = output_dir or new_scratch_path(spark, "imported")
    return import_lines(read_table(spark, data_dir, CSV_LINES), output_dir)
