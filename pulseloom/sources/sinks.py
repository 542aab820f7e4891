"""Idempotent Parquet sinks, so micro-batches and reruns never lose or duplicate rows.

Both sinks only add files. Lookups scan just the folders that can contain a batch's keys, so their
cost does not grow with the table. Each sink assumes a single writer at a time.
"""

import math
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from pulseloom.operators.selection import (
    Range,
    compute_covering_ranges,
    in_ranges,
    latest_per_key,
)
from pulseloom.sources import files
from pulseloom.sources.revisions import CHANGES, MERGED_CHANGES, SNAPSHOT, Revisions
from pulseloom.sources.tables import create_small_table, union_all

# A keyed table is compacted after this many change sets to keep reads fast.
MAX_CHANGE_SETS = 16

# Target size of each bucket in a keyed table's snapshot.
BUCKET_BYTES = 16 << 20

# Broadcast the keys of batches up to this size; larger batches use a shuffle join.
MAX_BROADCAST_KEYS = 1_000_000

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ID_RANGE = re.compile(r"ids=(-?\d+)_(-?\d+)_.*")


def _distinct_keys_in_ranges(
    existing: DataFrame, keys: DataFrame, ranges: Sequence[Range]
) -> DataFrame:
    keys_in_range = existing.select(*keys.columns).filter(
        in_ranges(keys.columns[0], ranges)
    )
    if sum(id_range.rows for id_range in ranges) <= MAX_BROADCAST_KEYS:
        keys_in_range = keys_in_range.join(broadcast(keys), keys.columns, "left_semi")
    return keys_in_range.distinct()


def find_existing_keys(
    rows: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the distinct keys in ``existing`` that may occur in ``rows``, avoiding a full scan.

    The first key column is an ID that increases with arrival order, so Parquet statistics let the
    scan skip data outside the batch's few ID ranges. A replayed old entry gets its own range.
    """
    return _distinct_keys_in_ranges(
        existing, rows.select(*key), compute_covering_ranges(rows, col(key[0]))
    )


def filter_new_rows(
    rows: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` whose key is not in ``existing``."""
    return rows.join(find_existing_keys(rows, existing, key), list(key), "left_anti")


def _find_partition_paths(rows: DataFrame, column: str, table_path: str) -> list[str]:
    """Return the existing partition paths for the values of ``column`` in ``rows``.

    Values are collected as strings because a device's placeholder date can fall outside Python's
    supported date range.
    """
    values = rows.select(col(column).cast("string")).distinct().collect()
    paths = (f"{table_path}/{column}={value or _NULL_PARTITION}" for (value,) in values)
    return [path for path in paths if files.exists(rows.sparkSession, path)]


@dataclass(frozen=True)
class AppendTable:
    """An append-only, partitioned Parquet table with first-write-wins semantics per key.

    Appends skip existing keys. A retry completes a partial write, and a full replay adds no
    duplicates, with or without a streaming checkpoint.

    Without ``partition_by``, each append creates a partition named after its ID range. With both
    ``partition_by`` and ``copies_are_equal``, key lookups scan only the incoming rows' partitions.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ("seq",)
    partition_by: str | None = None
    copies_are_equal: bool = False

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        return self._read([self.path] if self.exists() else [])

    def read_partitions_of(self, rows: DataFrame) -> DataFrame:
        """Read the partitions that ``rows`` belong to, without listing any others."""
        paths = (
            _find_partition_paths(rows, self.partition_by, self.path)
            if self.exists()
            else []
        )
        return self._read(paths)

    def read_id_ranges(self, ranges: Sequence[Range]) -> DataFrame:
        """Read the partitions that overlap ``ranges``. IDs above the stored maximum match none."""
        matches = map(_ID_RANGE.match, files.list_names(self.spark, self.path))
        return self._read(
            [
                f"{self.path}/{match[0]}"
                for match in filter(None, matches)
                if any(
                    low <= int(match[2]) and int(match[1]) <= high
                    for low, high, _ in ranges
                )
            ]
        )

    def missing(self, rows: DataFrame, existing_filter: str = "true") -> DataFrame:
        """Return the ``rows`` whose key is not among stored rows matching ``existing_filter``."""
        if not self.exists():
            return rows
        ranges = compute_covering_ranges(rows, col(self.key[0]))
        if not self.partition_by:
            existing = self.read_id_ranges(ranges)
        else:
            existing = (
                self.read_partitions_of(rows) if self.copies_are_equal else self.read()
            )
        existing_keys = _distinct_keys_in_ranges(
            existing.filter(existing_filter), rows.select(*self.key), ranges
        )
        return rows.join(existing_keys, list(self.key), "left_anti").selectExpr(
            *rows.columns
        )

    def append(self, rows: DataFrame) -> None:
        """Append the ``rows`` whose key is not yet stored. Keys must be unique within ``rows``."""
        self.append_unchecked(self.missing(rows))

    def append_unchecked(self, rows: DataFrame) -> None:
        """Append ``rows`` that are already known to be new, evaluating them exactly once."""
        if self.partition_by:
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            rebalanced = rows.hint("rebalance", self.partition_by)
            sorted_rows = rebalanced.sortWithinPartitions(
                self.partition_by, self.key[0]
            )
            sorted_rows.write.parquet(
                self.path, mode="append", partitionBy=self.partition_by
            )
            return
        with files.scratch_folder(self.spark, self.path) as staging_path:
            rows.write.parquet(staging_path)
            staged_rows = self.spark.read.schema(rows.schema).parquet(staging_path)
            min_id, max_id = staged_rows.agg(
                F.min(self.key[0]), F.max(self.key[0])
            ).first()
            if min_id is not None:
                files.move(
                    self.spark,
                    staging_path,
                    f"{self.path}/ids={min_id}_{max_id}_{uuid.uuid4().hex}",
                )
            elif len(files.list_names(self.spark, self.path)) == 1:
                # Keep one file in an otherwise empty table so readers can infer its schema.
                files.move(self.spark, staging_path, f"{self.path}/ids=none")

    def _read(self, paths: Sequence[str]) -> DataFrame:
        empty_df = create_small_table(self.spark, [], self.schema)
        if not paths:
            return empty_df
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).selectExpr(*empty_df.columns)


class KeyedTable:
    """A merge-on-read table with last-write-wins semantics per key.

    Parquet files are immutable, so each upsert creates a revision and reads take the latest row per
    key. A large snapshot is bucketed by the first key column, so lookups scan only the matching
    buckets. The snapshot is rewritten only once the changes reach half its size.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str]
    ) -> None:
        self._spark = spark
        self._schema = schema
        self._key = key
        self._revisions = Revisions(spark, path)

    def exists(self) -> bool:
        return bool(self._revisions.committed())

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by ``keys``.

        ``keys`` must include at least the first key column.
        """
        empty_df = create_small_table(self._spark, [], self._schema)
        active_folders = self._revisions.live_folders()
        folder_groups = [active_folders]
        if active_folders and (buckets := self._bucket_count(active_folders[0])):
            folder_groups = [active_folders[:1], active_folders[1:]]
            if keys is not None:
                folder_groups[0] = _find_partition_paths(
                    self._with_bucket(keys, buckets), "bucket", active_folders[0]
                )
        scans = [self._scan(folders) for folders in folder_groups if folders]
        if not scans:
            return empty_df
        rows = union_all(scans)
        if keys is not None:
            rows = rows.join(keys.distinct(), keys.columns, "left_semi")
        if len(active_folders) > 1:
            rows = latest_per_key(rows, self._key, ["revision"])
        return rows.selectExpr(*empty_df.columns)

    def upsert(self, rows: DataFrame, counting: DataFrame | None = None) -> None:
        """Insert or replace ``rows``, which must be unique by key.

        For aggregate tables, pass the IDs of the newly aggregated entries as ``counting``. They are
        committed atomically with the rows, so ``uncounted`` stays consistent with the aggregates.
        """
        self._commit(CHANGES, rows, counting)
        base_folder, *change_folders = self._revisions.live_folders()
        if len(change_folders) < MAX_CHANGE_SETS:
            return
        has_snapshot = SNAPSHOT in self._revisions.committed().values()
        if has_snapshot and 2 * sum(map(self._size_of, change_folders)) < self._size_of(
            base_folder
        ):
            merged = latest_per_key(self._scan(change_folders), self._key, ["revision"])
            self._commit(MERGED_CHANGES, merged.drop("revision"))
        else:
            self.replace(self.read())

    def replace(self, rows: DataFrame, counting: DataFrame | None = None) -> None:
        """Replace the table's contents with a new snapshot of ``rows``."""
        buckets = math.ceil(
            self._size_of(self._commit(SNAPSHOT, rows, counting)) / BUCKET_BYTES
        )
        if buckets > 1:
            bucketed = self._with_bucket(self.read(), buckets).hint(
                "rebalance", "bucket"
            )
            with self._revisions.new(SNAPSHOT) as revision:
                folder = self._revisions.folder(revision)
                bucketed.write.parquet(folder, partitionBy="bucket")
                files.write_text(self._spark, f"{folder}/_buckets", str(buckets))

    def uncounted(self, entries: DataFrame, ids: Sequence[str]) -> DataFrame:
        """Return the ``entries`` whose ``ids`` no committed write has recorded as processed."""
        abandoned_revisions = ", ".join(map(str, [-1, *self._revisions.abandoned()]))
        return self._ledger(entries.select(*ids)).missing(
            entries, f"revision NOT IN ({abandoned_revisions})"
        )

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        reader = self._spark.read.schema(f"{self._schema}, revision bigint")
        return (
            reader.option("basePath", self._revisions.path)
            .parquet(*folders)
            .drop("bucket")
        )

    def _commit(
        self, kind: str, rows: DataFrame, counting: DataFrame | None = None
    ) -> str:
        with self._revisions.new(kind) as revision:
            if counting is not None:
                processed_ids = counting.withColumn(
                    "revision", lit(revision).cast("bigint")
                )
                self._ledger(counting).append_unchecked(processed_ids)
            self._write(rows, revision)
        return self._revisions.folder(revision)

    def _write(self, rows: DataFrame, revision: int) -> None:
        rows.sortWithinPartitions(*self._key).write.parquet(
            self._revisions.folder(revision)
        )

    def _ledger(self, ids: DataFrame) -> AppendTable:
        schema = ", ".join(
            f"{name} {data_type}"
            for name, data_type in [*ids.dtypes, ("revision", "bigint")]
        )
        return AppendTable(
            self._spark, f"{self._revisions.path}_counted", schema, ids.columns
        )

    def _size_of(self, folder: str) -> int:
        return files.get_size_bytes(self._spark, folder)

    def _bucket_count(self, folder: str) -> int:
        metadata_path = f"{folder}/_buckets"
        return (
            int(files.read_text(self._spark, metadata_path))
            if files.exists(self._spark, metadata_path)
            else 0
        )

    def _with_bucket(self, rows: DataFrame, buckets: int) -> DataFrame:
        return rows.withColumn("bucket", pmod(xxhash64(self._key[0]), lit(buckets)))
