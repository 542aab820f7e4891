"""Helpers for building test data and comparing results."""

import itertools
import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from typing import Any
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pulseloom.sources.schemas import FACTS, TABLES, Table
from pulseloom.sources.tables import Facts
from pulseloom.sql_specs import load_sql_spec

Record = dict[str, Any]


def utc(timestamp: str) -> datetime:
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def make_arrow_table(table: Table, rows: Iterable[Mapping[str, Any]]) -> pa.Table:
    """Build an Arrow table from ``rows`` using ``table``'s schema.

    Omitted columns are null, except a leading bigint ID, which defaults to the 1-based row number.
    """
    first_column, data_type = next(iter(table.columns.items()))
    rows_with_ids = [
        {first_column: row_number, **row} if data_type == "bigint" else row
        for row_number, row in enumerate(rows, 1)
    ]
    assert all(row.keys() <= table.columns.keys() for row in rows_with_ids)
    return pa.Table.from_pylist(
        rows_with_ids, to_arrow_schema(StructType.fromDDL(table.schema))
    )


def make_df(
    spark: SparkSession, table: Table, rows: Iterable[Mapping[str, Any]] = ()
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def make_facts(spark: SparkSession, **rows: Iterable[Mapping[str, Any]]) -> Facts:
    """Build the four fact tables from rows keyed by table name. Omitted tables are empty."""
    return {table: make_df(spark, table, rows.get(table.name, ())) for table in FACTS}


def append_table_file(
    data_dir: Path, table: Table, rows: pa.Table | Iterable[Mapping[str, Any]]
) -> None:
    """Add a Parquet file to a table's directory, with a later mtime than the previous files."""
    rows = rows if isinstance(rows, pa.Table) else make_arrow_table(table, rows)
    table_dir = data_dir / table.name
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    # Write to a hidden file, then rename it, so a running stream never reads a partial file.
    temp_path = table_dir / ".unfinished"
    pq.write_table(rows, temp_path)
    os.utime(temp_path, (1_700_000_000 + file_index,) * 2)
    temp_path.rename(table_dir / f"part-{file_index:03}.parquet")


def make_data_folder(data_dir: Path, **rows: Iterable[Mapping[str, Any]]) -> str:
    """Write all tables to ``data_dir`` from rows keyed by table name. Omitted tables are empty."""
    for table in TABLES:
        append_table_file(data_dir, table, rows.get(table.name, ()))
    return str(data_dir)


def read_arrow_table(data_dir: str, table: Table) -> pa.Table:
    return pq.read_table(f"{data_dir}/{table.name}.parquet")


def records(rows: DataFrame) -> list[Record]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return rows.toArrow().to_pylist()


def index_by_key(
    rows: DataFrame | list[Record], *key_columns: str
) -> dict[Any, Record]:
    rows = rows if isinstance(rows, list) else records(rows)
    rows_by_key = {
        (
            row[key_columns[0]]
            if len(key_columns) == 1
            else tuple(row[k] for k in key_columns)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_columns} is not unique"
    return rows_by_key


def values(rows: DataFrame, *columns: str, order: str | list[str]) -> list:
    """Collect values sorted by ``order``: scalars for one column, tuples for multiple columns."""
    sorted_rows = records(rows.orderBy(order).select(*columns))
    return [
        row[columns[0]] if len(columns) == 1 else tuple(row.values())
        for row in sorted_rows
    ]


def run_sql(data_dir: str, query: str) -> list[Record]:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table().to_pylist()


def run_sql_spec(data_dir: str, spec_name: str) -> list[Record]:
    return run_sql(data_dir, load_sql_spec(spec_name))


def assert_same_rows(
    actual: DataFrame | list[Record], expected: DataFrame | list[Record]
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    actual_rows, expected_rows = (
        sorted(rows if isinstance(rows, list) else records(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"(got, wanted): {mismatches} in {expected_row}"


def _sort_key(row: Record) -> tuple:
    non_float_values = [value for value in row.values() if not _contains_float(value)]
    non_float_values = [
        value.timestamp() if isinstance(value, datetime) else value
        for value in non_float_values
    ]
    return repr(non_float_values), [
        round(v, 6) for v in row.values() if isinstance(v, float)
    ]


def _contains_float(value: Any) -> bool:
    return (
        isinstance(value, float)
        or isinstance(value, list)
        and any(map(_contains_float, value))
    )


def _values_match(actual: Any, expected: Any, tolerance: float = 2e-9) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected and type(actual) is type(expected)


@contextmanager
def failing_once(owner: type, method: str, at_call: int) -> Iterator[None]:
    """Inject a failure on call number ``at_call`` to a method and assert the block raises it."""
    original_method = getattr(owner, method)
    call_counter = itertools.count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) == at_call:
            raise RuntimeError("injected crash")
        return original_method(*args, **kwargs)

    with mock.patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match="injected"
    ):
        yield


def plan_text(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
