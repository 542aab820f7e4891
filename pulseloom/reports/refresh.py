"""Incrementally refresh the stored weekly summary with new and late-arriving entries."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.operators.selection import deduplicate_by_id
from pulseloom.reports.weekly import (
    MEASURES,
    SUMMARY_COLUMNS,
    TOTALS,
    WEEK_KEY,
    sum_by_user_week,
    fill_idle_weeks,
    compute_contributions,
    get_table_measures,
)
from pulseloom.sources.documents import has_document, load_document, save_document
from pulseloom.sources.schemas import FACTS, WIRE_ENTRIES, StreamedTable, ddl
from pulseloom.sources.sinks import KeyedTable
from pulseloom.sources.tables import DataDir, Facts, read_facts, read_table, union_all
from pulseloom.sources.wire import decode_entries
from pulseloom.workspace import new_scratch_path, materialized

_ENTRY_ID = ("seq", "source")

# Store the additive totals alongside the measures so that means can be updated exactly.
_COLUMNS = {
    "user_id": "string",
    "week_start": "date",
    **{
        measure.name: "double" if measure.how == "mean" else "bigint"
        for measure in MEASURES
    },
    "is_new": "boolean",
    "new_rows": "bigint",
    **{total: "double" if total.endswith("_sum") else "bigint" for total in TOTALS},
}


def _prune_to_measure_columns(table: StreamedTable) -> StreamedTable:
    """Prune ``table`` to the columns the weekly summary reads, to avoid decoding unused fields."""
    required = [
        "seq",
        "user_id",
        table.time,
        *(measure.column for measure in get_table_measures(table)),
    ]
    return replace(table, columns={name: table.columns[name] for name in required})


def _select_entry_ids(facts: Facts) -> DataFrame:
    return union_all(
        [df.selectExpr("seq", f"'{t.name}' AS source") for t, df in facts.items()]
    )


class IncrementalWeeklySummary:
    """A weekly summary of ``facts``, updated incrementally from wire entries and new fact files.

    The table tracks the id of every processed entry, so each is counted once whether it comes from
    the wire, from facts ingested between two refreshes, or from both.
    ``is_new`` and ``new_rows`` track what has been added since the initial build.
    """

    def __init__(self, spark: SparkSession, path: str, facts: Facts) -> None:
        self._spark, self._facts = spark, facts
        self._table = KeyedTable(spark, path, ddl(_COLUMNS), WEEK_KEY)
        self._files = {table: df.inputFiles() for table, df in facts.items()}
        self._seen_files_path = f"{path}_seen_files"

    def build_if_absent(self) -> None:
        if not self._table.exists():
            weeks = fill_idle_weeks(
                sum_by_user_week(compute_contributions(self._facts))
            )
            baseline = weeks.selectExpr("*", "false AS is_new", "0L AS new_rows")
            self._table.replace(
                baseline.selectExpr(*_COLUMNS), counting=_select_entry_ids(self._facts)
            )
            self._remember_files()

    def catch_up(self) -> None:
        """Process the fact files added since the last run."""
        has_checkpoint = has_document(self._spark, self._seen_files_path)
        seen_paths = set(
            load_document(self._spark, self._seen_files_path) if has_checkpoint else ()
        )
        new_facts = {
            table: self._spark.read.schema(table.schema).parquet(*new_paths)
            for table, paths in self._files.items()
            if (new_paths := set(paths) - seen_paths)
        }
        if new_facts:
            self._count(compute_contributions(new_facts))
            self._remember_files()

    def merge(self, entries: DataFrame) -> None:
        """Merge entries idempotently, upserting only the weeks that are changed or newly in range."""
        decoded = {
            table: decode_entries(entries, _prune_to_measure_columns(table))
            for table in FACTS
        }
        with materialized(
            deduplicate_by_id(compute_contributions(decoded), *_ENTRY_ID)
        ) as incoming:
            self._count(incoming)

    def read(self) -> DataFrame:
        return self._table.read().selectExpr(*SUMMARY_COLUMNS, "is_new", "new_rows")

    def _count(self, incoming: DataFrame) -> None:
        with materialized(self._table.uncounted(incoming, _ENTRY_ID)) as unprocessed:
            if not unprocessed.isEmpty():
                self._table.upsert(
                    self._revised_weeks(unprocessed),
                    counting=unprocessed.select(*_ENTRY_ID),
                )

    def _remember_files(self) -> None:
        paths = [path for table_paths in self._files.values() for path in table_paths]
        save_document(self._spark, self._seen_files_path, paths)

    def _revised_weeks(self, unprocessed: DataFrame) -> DataFrame:
        # Read all weeks of the affected users, because an entry can extend a table's date range.
        existing = self._table.read(keys=unprocessed.select("user_id"))
        updates = unprocessed.selectExpr("*", "1L AS new_rows", "true AS changed")
        merged = sum_by_user_week(
            union_all([existing, updates]),
            F.sum("new_rows").alias("new_rows"),
            F.max("is_new").alias("is_new"),
            F.max("changed").alias("changed"),
        )
        return (
            fill_idle_weeks(merged)
            .filter("changed OR is_new IS NULL")
            .fillna({"is_new": True, "new_rows": 0})
            .selectExpr(*_COLUMNS)
        )


def weekly_summary_refresh(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored weekly summary with pending wire entries.

    The first run builds the summary from the fact tables. Already processed entries are ignored.
    """
    output_dir = output_dir or new_scratch_path(spark, "weekly")
    summary = IncrementalWeeklySummary(
        spark, f"{output_dir}/weekly_summary", read_facts(spark, data_dir)
    )
    summary.build_if_absent()
    summary.catch_up()
    summary.merge(read_table(spark, data_dir, WIRE_ENTRIES))
    return summary.read()
