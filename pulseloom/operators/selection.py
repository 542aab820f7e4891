"""Row selection operators: filtering, deduplication, top-N and sampling.

Each operator reduces its input before the shuffle, so a skewed key or a heavily duplicated row
sends only a few rows per task across the network.
"""

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from itertools import pairwise
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    lit,
    max_by,
    pmod,
    struct,
    unix_date,
    xxhash64,
)

from pulseloom.functions.times import to_utc_day, timestamp_literal

_BUCKETS_PER_RESULT_ROW = 8
_MAX_RANGES, _RANGE_RESOLUTION = 32, 4096


class Range(NamedTuple):
    """An inclusive integer range from ``low`` to ``high`` and the number of ``rows`` within it."""

    low: int
    high: int
    rows: int


def filter_rows(
    df: DataFrame, condition: Column | Mapping[str, Any] | None
) -> DataFrame:
    """Filter by a predicate or by ``{column: value}`` equalities, where ``None`` means null."""
    if isinstance(condition, Column):
        return df.filter(condition)
    for name, value in (condition or {}).items():
        df = df.filter(col(name).isNull() if value is None else col(name) == lit(value))
    return df


def since(
    df: DataFrame,
    time_col: str,
    as_of: datetime,
    days: int,
    *,
    stop_at_as_of: bool = False,
) -> DataFrame:
    """Filter to rows with a timestamp at or after ``as_of`` minus ``days``.

    Rows after ``as_of`` are kept by default because device clocks can run ahead. Backfills can set
    ``stop_at_as_of`` to exclude them.
    """
    df = df.filter(col(time_col) >= timestamp_literal(as_of - timedelta(days=days)))
    return df.filter(col(time_col) <= timestamp_literal(as_of)) if stop_at_as_of else df


def lookback_start_date(as_of: datetime, days: int) -> date:
    """Return the earliest UTC date in the lookback window used by ``since``."""
    return to_utc_day(as_of - timedelta(days=days))


def compute_covering_ranges(df: DataFrame, column: Column) -> list[Range]:
    """Return a few ranges that cover every value of ``column``, splitting at the widest gaps."""
    agg_exprs = (F.min(column), F.max(column), F.count(column))
    low, high, count = df.agg(*agg_exprs).first()
    if not count or high - low < 4 * count:
        return [Range(low, high, count)] if count else []
    bin_idx = floor((column.cast("double") - low) * (_RANGE_RESOLUTION / (high - low)))
    bin_stats = df.filter(column.isNotNull()).groupBy(bin_idx).agg(*agg_exprs)
    bins = sorted(Range(*row[1:]) for row in bin_stats.collect())
    splits_by_gap = sorted(
        range(1, len(bins)), key=lambda i: bins[i - 1].high - bins[i].low
    )
    groups = (
        bins[a:b]
        for a, b in pairwise([0, *sorted(splits_by_gap[: _MAX_RANGES - 1]), len(bins)])
    )
    return [
        Range(group[0].low, group[-1].high, sum(r.rows for r in group))
        for group in groups
    ]


def in_ranges(
    column: str, ranges: Sequence[Range], literal_format: str = "{}L"
) -> Column:
    """Build a range predicate that supports pushdown. ``literal_format`` renders a bound as SQL."""
    predicates = (
        f"({column} >= {literal_format.format(low)} AND {column} <= {literal_format.format(high)})"
        for low, high, _ in ranges
    )
    return expr(" OR ".join(predicates) or "false")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = max_by(struct(*value_cols), struct(*order_by))
    return df.groupBy(*keys).agg(latest_row.alias("_row")).select(*keys, "_row.*")


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in the column named by ``rank``.

    Spark applies a constant limit on a row number in every task before it shuffles.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    ranked = df.withColumn(rank, row_number).filter(col(rank) <= limit)
    return ranked.withColumn(rank, col(rank).cast("bigint"))


def deduplicate_by_id(df: DataFrame, *id_cols: str) -> DataFrame:
    """Deduplicate on ``id_cols``, assuming that rows with the same id are identical.

    Unlike ``distinct``, this compares only the id columns, so unused columns are still pruned.
    """
    return top_n_per_key(df, id_cols, id_cols[:1], limit=1, rank="_copy").drop("_copy")


def top_n_distinct(df: DataFrame, score: Column, limit: int) -> DataFrame:
    """Return the top ``limit`` distinct rows by integer ``score`` without a full shuffle.

    A first pass finds the maximum score in each of a few hash buckets. These maxima are distinct,
    so the ``limit``-th highest is a safe threshold, and only rows at or above it are deduplicated.
    """
    if limit < 1:
        return df.limit(0)
    bucket = pmod(F.hash(score), lit(limit * _BUCKETS_PER_RESULT_ROW))
    bucket_maxima = (
        df.groupBy(bucket).agg(F.max(score).alias("best")).orderBy(desc("best"))
    )
    num_maxima, threshold = (
        bucket_maxima.limit(limit).agg(F.count("best"), F.min("best")).first()
    )
    if num_maxima == limit:
        df = df.filter(score >= threshold)
    return df.distinct().orderBy(score.desc()).limit(limit)


def uniform_sample(df: DataFrame, id_col: str, size: int, seed: int) -> DataFrame:
    """Sample ``size`` distinct rows by a seeded hash of their id, independent of partitioning."""
    return top_n_distinct(df, xxhash64(lit(seed), id_col), size)


def find_consecutive_runs(
    df: DataFrame, keys: Sequence[str], date_col: str, step_days: int
) -> DataFrame:
    """Group each key's distinct dates into runs of dates ``step_days`` apart (gaps and islands).

    Returns the keys with ``run_start``, ``run_end`` and ``run_length``. With one input row per key
    and date, the size of each window partition is bounded by the date range.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(date_col))
    return (
        df.withColumn("_run", unix_date(date_col) - row_number * step_days)
        .groupBy(*keys, "_run")
        .agg(
            F.min(date_col).alias("run_start"),
            F.max(date_col).alias("run_end"),
            F.count("*").alias("run_length"),
        )
        .drop("_run")
    )
