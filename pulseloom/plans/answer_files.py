"""Checkpoint model answers from within a running task.

Spark's own writer discards the output of a task that does not finish. This module does not depend
on the rest of the library, so it can be serialized with the tasks.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem

AnswerFunction = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# Tasks keep running as long as this marker is the only file in the run's signal folder.
RUNNING = "running"
_MERGED_FILE_NAME = "answers.parquet"


class _Folder:
    def __init__(self, uri: str) -> None:
        self._store, self._path = FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))

    def create(self) -> None:
        self._store.create_dir(self._path)

    def names(self) -> set[str]:
        """List the file names in the folder, excluding Hadoop's hidden checksum files."""
        file_infos = self._store.get_file_info(
            FileSelector(self._path, allow_not_found=True)
        )
        return {
            file.base_name for file in file_infos if not file.base_name.startswith(".")
        }

    def read(self, name: str) -> pa.Table:
        with self._store.open_input_file(f"{self._path}/{name}") as file:
            return pq.ParquetFile(file).read()

    def write(self, name: str, rows: pa.Table) -> None:
        """Write to a temp file that readers skip, then rename it, to prevent partial reads."""
        temp_path = f"{self._path}/_{uuid.uuid4().hex}"
        pq.write_table(rows, temp_path, filesystem=self._store)
        self._store.move(temp_path, f"{self._path}/{name}")

    def remove(self, name: str) -> None:
        self._store.delete_file(f"{self._path}/{name}")


def can_write(signals_uri: str) -> bool:
    """Check whether Arrow can find and write to the signal folder that Spark created."""
    try:
        signals = _Folder(signals_uri)
        if RUNNING not in signals.names():
            return False
        signals.write("trial", pa.table({"trial": [True]}))
        signals.remove("trial")
    except (OSError, pa.ArrowException):
        return False
    return True


def _split_shard_into_groups(shelf: pa.Table) -> dict[str, pa.RecordBatch]:
    [batch] = shelf.sort_by("group").combine_chunks().to_batches()
    prompts = batch.drop_columns("group")
    groups = {}
    offset = 0
    for group_id, members in groupby(batch["group"].to_pylist()):
        size = len(list(members))
        groups[f"group-{group_id}.parquet"] = prompts.slice(offset, size)
        offset += size
    return groups


def store_shelf(
    answer: AnswerFunction,
    folder_uri: str,
    signals_uri: str,
    shelf: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run inference on a shard, checkpointing each ``group`` before starting the next.

    Yields one row if all groups are written. A retried task skips groups that already have a file.
    Once the shard is complete, its small files are compacted into one. An interruption during
    compaction can leave duplicate answers, so readers deduplicate by request.
    """
    folder = _Folder(folder_uri)
    signals = _Folder(signals_uri)
    groups = _split_shard_into_groups(pa.Table.from_batches(shelf))
    folder.create()
    existing_files = folder.names()
    if _MERGED_FILE_NAME not in existing_files:
        answers = {name: folder.read(name) for name in groups if name in existing_files}
        missing_files = [name for name in groups if name not in existing_files]
        answer_batches = answer(groups[name] for name in missing_files)
        for name in missing_files:
            if signals.names() != {RUNNING}:
                return
            answers[name] = pa.table(next(answer_batches))
            folder.write(name, answers[name])
        folder.write(_MERGED_FILE_NAME, pa.concat_tables(answers.values()))
    for name in folder.names() & groups.keys():
        folder.remove(name)
    yield pa.record_batch({"finished": [True]})
