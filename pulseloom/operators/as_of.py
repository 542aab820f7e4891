"""As-of and time-range joins that never generate pairs of matching rows.

Probes (the left side) and facts (the right side) are unioned into one timeline per key, and each
probe gets the running totals of the preceding facts. A range sum is the difference of two running
totals. The cost is one sort of both inputs, regardless of how large or overlapping the ranges are.

Both inputs must have the join keys, ``at`` (a timestamp in microseconds) and ``seq``, an id that
also breaks ties between facts with the same timestamp. Negate ``at`` and ``seq`` to join forward.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, when, zeroifnull

from pulseloom.operators.timeline import Running, Timeline, running_sum


class RangeSum(NamedTuple):
    """A sum of a fact column over a trailing window of ``span`` microseconds ending at a probe."""

    column: str
    span: int


def as_of_join(
    probes: DataFrame | Column,
    facts: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Running],
    *,
    drop_copies: bool = False,
    probes_like: DataFrame | None = None,
) -> DataFrame:
    """Add to each probe the ``aggregates`` over facts with the same key at or before its timestamp.

    Facts with a null timestamp are ignored, and probes with a null timestamp match no facts.
    ``drop_copies`` deduplicates each input on the keys, ``at`` and ``seq``. ``probes_like`` is a
    cheaper DataFrame with the same distribution as ``probes``, used to detect skewed keys.

    If one DataFrame holds both sides, pass it as ``facts`` and set ``probes`` to a predicate that
    is true for probe rows and false for fact rows. It is then scanned once, not once per side.
    """

    def combine_with_facts(probe_input: DataFrame | Column) -> DataFrame:
        if isinstance(probe_input, Column):
            tagged_df = facts.withColumn("_is_probe", probe_input)
            return tagged_df.filter("_is_probe OR (NOT _is_probe AND at IS NOT NULL)")
        valid_facts = facts.filter("at IS NOT NULL").withColumn("_is_probe", lit(False))
        tagged_df = probe_input.withColumn("_is_probe", lit(True))
        return tagged_df.unionByName(valid_facts, allowMissingColumns=True)

    if isinstance(probes, Column):
        columns = facts.columns
        aggregates = {
            name: _mask_probe_values(aggregate)
            for name, aggregate in aggregates.items()
        }
    else:
        columns = probes.columns
    timeline = Timeline.of(
        combine_with_facts(probes),
        keys,
        ["at", "_is_probe", "seq"],
        drop_copies=drop_copies,
        like=None if probes_like is None else combine_with_facts(probes_like),
    )
    running_totals = timeline.running(**aggregates).to_frame()
    return running_totals.filter("_is_probe").selectExpr(*columns, *aggregates)


def _mask_probe_values(aggregate: Running) -> Running:
    return replace(aggregate, value=when(~col("_is_probe"), aggregate.value))


def range_join(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    sums: Mapping[str, RangeSum],
    as_of: Mapping[str, Running] | None = None,
    *,
    drop_copies: bool = False,
) -> DataFrame:
    """Add to each probe the ``sums`` of integer fact columns over trailing time windows.

    Both window bounds are inclusive, and an empty window sums to 0. ``as_of`` aggregates are
    computed in the same pass. Probes must be unique by ``seq`` and the keys.
    """
    as_of = as_of or {}
    sum_cols = sorted({spec.column for spec in sums.values()})
    offsets = sorted({0, *(spec.span + 1 for spec in sums.values())})
    exploded_offsets = explode(lit(offsets).cast("array<bigint>"))
    bounds = probes.withColumn("_back", exploded_offsets).withColumn(
        "at", expr("at - _back")
    )
    running_sums = {f"_sum_{column}": running_sum(col(column)) for column in sum_cols}
    joined_df = as_of_join(
        bounds, facts, keys, {**running_sums, **as_of}, drop_copies=drop_copies
    )

    def value_at(column: str, offset: int) -> Column:
        return F.max(when(col("_back") == offset, col(column)))

    def sum_over_range(spec: RangeSum) -> Column:
        column = f"_sum_{spec.column}"
        return zeroifnull(value_at(column, 0)) - zeroifnull(
            value_at(column, spec.span + 1)
        )

    return (
        joined_df.withColumn("at", expr("at + _back"))
        .groupBy(*probes.columns)
        .agg(
            *(sum_over_range(spec).alias(name) for name, spec in sums.items()),
            *(value_at(name, 0).alias(name) for name in as_of),
        )
    )
