"""Versioned table storage that never overwrites or deletes a file.

Each write goes to a new ``revision=N`` folder and is committed by adding a marker to ``_log``.
Readers therefore never see a partial write, and a failed run leaves the table unchanged.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from pulseloom.sources import files

# A snapshot supersedes all earlier revisions, and a change set applies on top of them. A merged
# change set supersedes all change sets since the last snapshot.
SNAPSHOT = "snapshot"
CHANGES = "changes"
MERGED_CHANGES = "merged"
_STARTED_MARKER = "started"


@dataclass(frozen=True)
class Revisions:
    """The revision log of one table. Assumes a single writer at a time."""

    spark: SparkSession
    path: str

    def is_in_use(self) -> bool:
        """Return whether the folder is a versioned table rather than a plain folder of files."""
        return files.exists(self.spark, f"{self.path}/_log")

    def folder(self, revision: int) -> str:
        return f"{self.path}/revision={revision}"

    def committed(self) -> dict[int, str]:
        """Map each committed revision number to its kind, oldest first."""
        return {
            revision: kind
            for revision, kind in self._markers()
            if kind != _STARTED_MARKER
        }

    def abandoned(self) -> list[int]:
        """Return the revisions that were started but never committed."""
        return sorted(
            {revision for revision, _ in self._markers()} - self.committed().keys()
        )

    def live_folders(self) -> list[str]:
        """Return the active revision folders: the latest snapshot and the changes since."""
        committed = self.committed()
        latest = {kind: revision for revision, kind in committed.items()}
        start = max(latest.get(SNAPSHOT, 0), latest.get(MERGED_CHANGES, 0))
        return [
            self.folder(n) for n in committed if n >= start or n == latest.get(SNAPSHOT)
        ]

    @contextmanager
    def new(self, kind: str) -> Iterator[int]:
        """Reserve and yield the next revision number, then commit it if the block succeeds."""
        if not self.is_in_use() and files.list_names(self.spark, self.path):
            raise FileExistsError(
                f"{self.path} holds other data, which a revision would hide."
            )
        revision = max((number for number, _ in self._markers()), default=-1) + 1
        files.write_text(
            self.spark, f"{self.path}/_log/{revision}.{_STARTED_MARKER}", ""
        )
        yield revision
        files.write_text(self.spark, f"{self.path}/_log/{revision}.{kind}", "")

    def _markers(self) -> list[tuple[int, str]]:
        markers = (
            name.split(".")
            for name in files.list_names(self.spark, f"{self.path}/_log")
        )
        return sorted((int(revision), kind) for revision, kind in markers)


def current_paths(spark: SparkSession, path: str) -> list[str]:
    """Return the active revision folders, ``[path]`` if unversioned, or ``[]`` if missing."""
    if not files.exists(spark, path):
        return []
    revisions = Revisions(spark, path)
    is_versioned = files.is_folder(spark, path) and revisions.is_in_use()
    return revisions.live_folders() if is_versioned else [path]
