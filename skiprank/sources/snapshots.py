"""Atomic output publishing with versioned snapshots.

A job writes each result to a new numbered subfolder of its output folder, and then publishes it
by creating one empty marker file::

    pairs/000001-5f0c21aa/part-...
    pairs/000002-9b77e1d3/part-...
    pairs/_published/000001-5f0c21aa
    pairs/_published/000002-9b77e1d3

Readers use the latest published snapshot. A rerun therefore replaces the output atomically, a
failed run leaves it unchanged, and nothing is ever deleted or renamed under a caller's path.
"""

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from skiprank.errors import InputError
from skiprank.filesystem import StoragePath
from skiprank.functions.labels import CSV_EXTENSION

log = logging.getLogger(__name__)

# The manifest lists a folder's plain files. Its snapshot is marked complete once all are committed.
MANIFEST, COMPLETE = "_manifest", "_complete"

_MARKERS_DIR = "_published"
# Maximum number of files sampled to detect a folder's format.
_MAX_SAMPLED_FILES = 1000


@dataclass(frozen=True, order=True)
class Snapshot:
    number: int
    path: str
    tag: str


def snapshots(spark: SparkSession, folder: str) -> list[Snapshot]:
    """List a folder's published snapshots, oldest first."""
    published = []
    for name in StoragePath(spark, f"{folder}/{_MARKERS_DIR}").children():
        if name[0].isdigit():
            number, _, *tag = name.split("-", 2)
            published.append(Snapshot(int(number), f"{folder}/{name}", "".join(tag)))
    return sorted(published)


def resolve_current_path(spark: SparkSession, path: str) -> str | None:
    """Return the path of the latest snapshot, or ``path`` itself for an unversioned input.

    Return ``None`` if the path does not exist or no snapshot has been published yet.
    """
    if StoragePath(spark, f"{path}/{_MARKERS_DIR}").exists():
        published = snapshots(spark, path)
        return published[-1].path if published else None
    return path if StoragePath(spark, path).exists() else None


def resolve_input(spark: SparkSession, path: str) -> tuple[str, str]:
    """Return an input's current data path and its format, 'csv' or 'parquet'.

    A stray Parquet file among CSV files does not make their folder a Parquet table.
    """
    data_path = resolve_current_path(spark, path)
    if data_path is None:
        raise InputError(f"input {path} does not exist")
    manifest_path = resolve_current_path(spark, f"{data_path}/{MANIFEST}")
    if manifest_path and not StoragePath(spark, f"{manifest_path}/{COMPLETE}").exists():
        raise InputError(
            f"input {path} is half replaced; run the job that writes it again"
        )
    parquet_file_count = 0
    for name in StoragePath(spark, data_path).data_files():
        if name.endswith(CSV_EXTENSION):
            return data_path, "csv"
        if name.endswith(".parquet") or data_path.endswith(".parquet"):
            parquet_file_count += 1
            if name.startswith("part-") or parquet_file_count == _MAX_SAMPLED_FILES:
                break
    if not parquet_file_count:
        raise InputError(f"input {path} holds no CSV file and no Parquet file")
    return data_path, "parquet"


def publish_snapshot(
    spark: SparkSession,
    folder: str,
    write_fn: Callable[[str], None],
    *,
    tag: str = "",
    number: int | None = None,
) -> str:
    """Call ``write_fn`` with a new path in ``folder``, publish the snapshot, and return its path."""
    markers_dir = StoragePath(spark, f"{folder}/{_MARKERS_DIR}")
    markers_dir.filesystem.mkdirs(markers_dir.hadoop_path)
    if number is None:
        number = (
            max((snapshot.number for snapshot in snapshots(spark, folder)), default=0)
            + 1
        )
    name = f"{number:06d}-{uuid.uuid4().hex[:8]}" + (f"-{tag}" if tag else "")
    path = f"{folder}/{name}"
    write_fn(path)
    StoragePath(spark, f"{folder}/{_MARKERS_DIR}/{name}").create()
    log.info("published %s", path)
    return path
