"""Store small JSON documents, such as models. Each save writes a new revision for crash safety."""

import json
from typing import Any

from pyspark.sql import SparkSession

from pulseloom.sources import files
from pulseloom.sources.revisions import SNAPSHOT, Revisions, current_paths

_FILE_NAME = "document.json"


def save_document(spark: SparkSession, path: str, value: Any) -> None:
    revisions = Revisions(spark, path)
    with revisions.new(SNAPSHOT) as revision:
        file_path = f"{revisions.folder(revision)}/{_FILE_NAME}"
        files.write_text(spark, file_path, json.dumps(value, indent=1))


def has_document(spark: SparkSession, path: str) -> bool:
    return bool(current_paths(spark, path))


def load_document(spark: SparkSession, path: str) -> Any:
    """Load the latest document under ``path``, which may also be a specific revision's folder."""
    if not has_document(spark, path):
        raise FileNotFoundError(f"Nothing has been saved in {path}.")
    [folder] = current_paths(spark, path)
    return json.loads(files.read_text(spark, f"{folder}/{_FILE_NAME}"))
