"""Ordered per-key window functions that split skewed keys across tasks.

``Window.partitionBy(user)`` sends all of a user's rows to one task, and one shared account can hold
a third of a table. A ``Timeline`` splits a skewed key into slices of consecutive rows, evaluates
the window within each slice, and carries over minimal state from the preceding slices: one value
for a running aggregate, or the last few for a trailing sum. Rows with skewed keys are materialized
once for this, so the source is scanned three times regardless of how many steps are chained. Other
keys are not split, and without skew the query plan is a plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    get,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from pulseloom.functions.evaluation import with_pushdown_barrier
from pulseloom.operators.selection import deduplicate_by_id
from pulseloom.operators.skew import (
    SAMPLES_PER_SLICE,
    broadcast_join_summary,
    summarize_sample,
)
from pulseloom.workspace import materialize

_SLICE = "_slice"
_CARRY_OVER = "_carried"


@dataclass(frozen=True)
class Running:
    """A running aggregate that ignores nulls and can be continued from one slice to the next."""

    value: Column
    fold: Callable[[Column], Column]
    summarize: Callable[[Column, Column], Column]
    resume: Callable[[Column, Column], Column]


def running_sum(value: Column) -> Running:
    """Build a running sum, which is null until the first non-null value."""
    return Running(
        value,
        fold=F.sum,
        summarize=lambda values, position: F.sum(values),
        resume=lambda carry_over, local: coalesce(
            carry_over + local, carry_over, local
        ),
    )


def running_max(value: Column) -> Running:
    """Build a running maximum."""
    return Running(
        value,
        fold=F.max,
        summarize=lambda values, position: F.max(values),
        resume=greatest,
    )


def running_last(value: Column) -> Running:
    """Build a running aggregate that forward-fills the last non-null value."""
    return Running(
        value,
        fold=lambda values: last(values, ignorenulls=True),
        summarize=lambda values, position: max_by(
            values, when(values.isNotNull(), position)
        ),
        resume=lambda carry_over, local: coalesce(local, carry_over),
    )


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``keys`` and sorted by ``order``, ascending with nulls first.

    Chained calls share one shuffle and one sort::

        Timeline.of(events, ["user_id"], ["seq"], drop_copies=True)
            .trailing_sums(30, "event_no", recent_steps=F.col("step_increment"))
            .running(peak_hr=running_max(F.col("heart_rate_bpm")))
            .to_frame()
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    cuts: DataFrame | None = None
    heavy_rows: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        drop_copies: bool = False,
        like: DataFrame | None = None,
    ) -> Self:
        """Build a timeline from ``df``, splitting skewed keys into slices.

        End ``order`` with an ID as a tiebreaker, since tied rows cannot be split across slices.
        With ``drop_copies``, tied rows are deduplicated. ``like`` is a cheaper DataFrame with the
        same distribution of key and order columns, to sample instead of ``df``.
        """
        boundaries = _compute_slice_boundaries(
            df if like is None else like, keys, order
        )
        timeline = cls(df, keys, order)
        if boundaries is not None:
            boundaries_per_key = [row["_cuts"] for row in boundaries.collect()]
            if drop_copies and any(
                len(set(bounds)) < len(bounds) for bounds in boundaries_per_key
            ):
                # Duplicates of a single row fill a whole slice, so deduplicate before the shuffle.
                df = deduplicate_by_id(df, *keys, *order)
                drop_copies = False
            sliced = _assign_slice_ids(
                df, boundaries, keys, order, max(map(len, boundaries_per_key))
            )
            skewed_df = materialize(
                sliced.filter("_cuts IS NOT NULL").drop("_cuts"), "heavy-rows"
            )
            timeline = cls(sliced.drop("_cuts"), keys, order, boundaries, skewed_df)
        return timeline._apply(timeline._first_of_ties) if drop_copies else timeline

    def running(self, *, include_current: bool = True, **aggregates: Running) -> Self:
        """Add a column per aggregate, computed over the key's rows up to the current row."""
        frame = self._window().rowsBetween(
            Window.unboundedPreceding, 0 if include_current else -1
        )
        slice_aggregates = {
            name: agg.fold(agg.value).over(frame) for name, agg in aggregates.items()
        }
        timeline = self._apply(lambda df: df.withColumns(slice_aggregates))
        if self.cuts is None:
            return timeline
        merged = {
            n: agg.resume(col(_CARRY_OVER)[n], col(n)) for n, agg in aggregates.items()
        }
        return timeline._resume(self._totals_before_each_slice(aggregates), merged)

    def trailing_sums(self, size: int, position: str, **values: Column) -> Self:
        """Sum integer ``values`` over the current row and up to ``size - 1`` preceding rows.

        The ``position`` column holds the 1-based row number within each key. Each sum is the
        difference of two running sums, so unlike a sliding frame its cost does not grow with
        ``size``.
        """
        if size < 1:
            raise ValueError("A trailing window holds at least one row.")
        values = {
            name: zeroifnull(value).cast("bigint") for name, value in values.items()
        }
        window = self._window()
        cumulative_frame = window.rowsBetween(Window.unboundedPreceding, 0)
        running = {
            name: F.sum(value).over(cumulative_frame) for name, value in values.items()
        }
        running[position] = count("*").over(cumulative_frame)
        trailing = {
            name: col(name) - lag(name, size, 0).over(window) for name in values
        }
        timeline = self._apply(lambda df: df.withColumns(running).withColumns(trailing))
        if self.cuts is None:
            return timeline

        carry_over = col(_CARRY_OVER)
        rows_needed = (size - col(position)).try_cast("int")
        merged = {
            n: col(n) + zeroifnull(get(carry_over[n], rows_needed)) for n in values
        }
        merged[position] = col(position) + zeroifnull(carry_over[position])
        return timeline._resume(
            self._sums_before_each_slice(size, position, values), merged
        )

    def to_frame(self) -> DataFrame:
        return self.rows.drop(_SLICE)

    @property
    def is_sliced(self) -> bool:
        return self.cuts is not None

    @property
    def _groups(self) -> list[str]:
        return list(self.keys) if self.cuts is None else [*self.keys, _SLICE]

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._groups).orderBy(*self.order)

    def _earlier_slices(self, start: int = Window.unboundedPreceding) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE).rowsBetween(start, -1)

    def _apply(self, transform: Callable[[DataFrame], DataFrame]) -> Self:
        skewed_df = None if self.heavy_rows is None else transform(self.heavy_rows)
        return replace(self, rows=transform(self.rows), heavy_rows=skewed_df)

    def _resume(self, carry_over: DataFrame, columns: dict[str, Column]) -> Self:
        carry_over = materialize(carry_over, "carried")

        def apply_carry_over(df: DataFrame) -> DataFrame:
            return (
                broadcast_join_summary(df, carry_over, self._groups)
                .withColumns(columns)
                .drop(_CARRY_OVER)
            )

        return self._apply(apply_carry_over)

    def _first_of_ties(self, df: DataFrame) -> DataFrame:
        """Deduplicate tied rows. The window sort makes them adjacent, which saves a shuffle.

        Each column is lagged separately, since a struct of them would also be shuffled and sorted.
        """
        window = self._window()
        is_duplicate = lag(lit(True), 1, False).over(window)
        for name in self.order:
            is_duplicate &= lag(name).over(window).eqNullSafe(col(name))
        return (
            df.withColumn("_is_copy", is_duplicate)
            .filter("NOT _is_copy")
            .drop("_is_copy")
        )

    def _totals_before_each_slice(self, aggregates: dict[str, Running]) -> DataFrame:
        values = self.heavy_rows.select(
            *self._groups,
            struct(*self.order).alias("_place"),
            *(agg.value.alias(name) for name, agg in aggregates.items()),
        )
        all_slices = self.cuts.select(
            *self.keys, explode(sequence(lit(0), F.size("_cuts"))).alias(_SLICE)
        )
        # Filtering out all-null values lets the optimizer prune whole inputs, such as probe rows.
        summaries = (
            values.filter(" OR ".join(f"{name} IS NOT NULL" for name in aggregates))
            .unionByName(all_slices, allowMissingColumns=True)
            .groupBy(*self._groups)
            .agg(
                *(
                    agg.summarize(col(n), col("_place")).alias(n)
                    for n, agg in aggregates.items()
                )
            )
        )
        carry_over = [
            agg.fold(col(n)).over(self._earlier_slices()).alias(n)
            for n, agg in aggregates.items()
        ]
        return summaries.select(*self._groups, struct(*carry_over).alias(_CARRY_OVER))

    def _sums_before_each_slice(
        self, size: int, position: str, values: dict[str, Column]
    ) -> DataFrame:
        """Count the rows preceding each slice and sum the last 0, 1, ..., ``size - 1`` of them."""
        row = struct(
            *self.order, *(value.alias(name) for name, value in values.items())
        )
        is_in_tail = lead(lit(True), size).over(self._window()).isNull()
        tails = (
            self.heavy_rows.select(*self._groups, when(is_in_tail, row).alias("_row"))
            .groupBy(*self._groups)
            .agg(count("*").alias("_count"), collect_list("_row").alias("_tail"))
        )
        # A slice can have fewer than ``size`` rows, so the trailing rows may span several slices.
        preceding_tails = flatten(
            collect_list("_tail").over(self._earlier_slices(-size))
        )
        suffix_sums = [
            expr(
                f"transform(sequence(0, {size - 1}), count ->"
                f" aggregate(slice(_newest_first.{name}, 1, count), 0L, (a, b) -> a + b))"
            ).alias(name)
            for name in values
        ]
        return tails.select(
            *self._groups,
            F.sum("_count").over(self._earlier_slices()).alias(position),
            F.slice(sort_array(preceding_tails, asc=False), 1, size).alias(
                "_newest_first"
            ),
        ).select(*self._groups, struct(position, *suffix_sums).alias(_CARRY_OVER))


def _compute_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame | None:
    """For each skewed key, return the sorted ``order`` values at which a new slice starts."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))

    def select_boundaries(sample_df: DataFrame) -> DataFrame:
        return (
            sample_df.withColumn("_rank", rank)
            .filter(col("_rank") % SAMPLES_PER_SLICE == 0)
            .groupBy(*keys)
            .agg(sort_array(collect_list(struct(*order))).alias("_cuts"))
        )

    return summarize_sample(df, [*keys, *order], select_boundaries)


def _assign_slice_ids(
    df: DataFrame,
    boundaries: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    max_boundaries: int,
) -> DataFrame:
    """Binary search for each row's slice ID: the number of its key's boundaries at or before it."""
    sort_key = struct(*order)
    df = broadcast_join_summary(df, boundaries, keys).withColumn(_SLICE, lit(0))
    for power in reversed(range(max_boundaries.bit_length())):
        candidate_id = col(_SLICE) + 2**power
        boundary_reached = get("_cuts", candidate_id - 1) <= sort_key
        df = df.withColumn(
            _SLICE, when(boundary_reached, candidate_id).otherwise(col(_SLICE))
        )
    # Each step references the previous one three times, so without the barrier the optimizer would
    # take exponential time to trace a join key back through them.
    return df.withColumn(_SLICE, with_pushdown_barrier(col(_SLICE)))
