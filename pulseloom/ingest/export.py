"""Export tables to CSV and Parquet for use in other tools, preserving their values."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, to_json

from pulseloom.sources.files import replacing
from pulseloom.sources.schemas import FITNESS_EVENTS, STREAMED_TABLES, Table, ddl
from pulseloom.sources.tables import (
    DataDir,
    read_table,
    create_small_table,
    union_all,
    write_table,
)
from pulseloom.workspace import new_scratch_path, run_concurrently

# RFC 4180 quoting, no whitespace trimming, and UTC timestamps with microsecond precision.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Multiline CSV files are not splittable, so keep each file small.
ROWS_PER_CSV_FILE = 1_000_000


def _nested_columns(table: Table) -> dict[str, str]:
    return {name: dtype for name, dtype in table.columns.items() if "<" in dtype}


def write_csv(rows: DataFrame, table: Table, path: str) -> None:
    """Write ``rows`` as CSV files with a header, serializing nested columns as JSON."""
    serialized_df = rows.withColumns(
        {name: to_json(name) for name in _nested_columns(table)}
    )
    serialized_df.write.options(**CSV_DIALECT, maxRecordsPerFile=ROWS_PER_CSV_FILE).csv(
        path
    )


def read_csv(spark: SparkSession, table: Table, path: str) -> DataFrame:
    """Read the output of ``write_csv``. Empty strings become null; other values are unchanged."""
    nested_types = _nested_columns(table)
    schema = ddl({**table.columns, **dict.fromkeys(nested_types, "string")})
    df = spark.read.schema(schema).options(**CSV_DIALECT, mode="FAILFAST").csv(path)
    return df.withColumns(
        {name: from_json(name, dtype) for name, dtype in nested_types.items()}
    )


def export_table(rows: DataFrame, table: Table, output_dir: str) -> DataFrame:
    """Export a table and read it back. Fitness events use Parquet because of their volume."""
    if table is FITNESS_EVENTS:
        return write_table(rows, output_dir, table.name)
    path = f"{output_dir}/{table.name}"
    with replacing(rows.sparkSession, path) as write_dir:
        write_csv(rows, table, write_dir)
    return read_csv(rows.sparkSession, table, path)


def profile_columns(
    spark: SparkSession, tables: Mapping[Table, DataFrame]
) -> DataFrame:
    """Compute exact row, missing value, distinct value and character counts for each column.

    Columns are unpivoted and grouped by value, so each table is scanned once regardless of width.
    """
    cells_df = union_all([_unpivot_cells(df, table) for table, df in tables.items()])
    counts_df = (
        cells_df.groupBy("table_name", "position", "value")
        .count()
        .groupBy("table_name", "position")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(count) FILTER (WHERE value IS NULL) AS missing_count"),
            expr("count(value) AS distinct_count"),
            expr("sum(count * length(value)) AS char_count"),
        )
    )
    column_metadata_df = create_small_table(
        spark,
        [
            (table.name, position, name, dtype == "string")
            for table in tables
            for position, (name, dtype) in enumerate(table.columns.items())
        ],
        "table_name string, position int, column_name string, is_text boolean",
    )
    return (
        column_metadata_df.join(counts_df, ["table_name", "position"], "left")
        .fillna(0)
        .selectExpr(
            "table_name",
            "column_name",
            "row_count",
            "missing_count",
            "distinct_count",
            "IF(is_text, char_count, NULL) AS char_count",
        )
    )


def _unpivot_cells(rows: DataFrame, table: Table) -> DataFrame:
    """Unpivot to one row per cell, cast to strings that are equal exactly when the values are."""
    templates = {
        "string": "nullif({}, '')",
        "timestamp": "unix_micros({})",
        "double": "{} + 0D",
    }
    cast_exprs = [
        f"CAST({templates.get(dtype, '{}').format(name)} AS STRING)"
        for name, dtype in table.columns.items()
    ]
    return rows.selectExpr(
        f"'{table.name}' AS table_name",
        f"posexplode(array({', '.join(cast_exprs)})) AS (position, value)",
    )


def export_tables(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Export five tables as CSV and fitness events as Parquet, then profile the exported data.

    Each table is written to its own plain directory, overwriting any previous export.
    """
    output_dir = output_dir or new_scratch_path(spark, "export")
    export_tasks = [
        partial(export_table, read_table(spark, data_dir, table), table, output_dir)
        for table in STREAMED_TABLES
    ]
    exported_dfs = dict(
        zip(STREAMED_TABLES, run_concurrently(spark, export_tasks), strict=True)
    )
    return profile_columns(spark, exported_dfs)
