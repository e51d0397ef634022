"""Distributed file listing that runs on executors and produces a DataFrame.

Spark's built-in sources keep all paths on the driver, and skip empty files and names that start with
'_' or '.'. Our inputs have one file per query, and names such as '_urea.csv' are valid.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiprank.errors import InputError
from skiprank.filesystem import HIDDEN_PREFIXES, SerializablePath, StoragePath
from skiprank.plans.limits import task_count
from skiprank.plans.scratch import materialize_with_aggregates
from skiprank.plans.sizing import create_local_df, union_all
from skiprank.plans.tasks import map_rows
from skiprank.schemas import LONG, STRING, UTC_TIME, build_schema

# Maximum number of discovered subfolders a task lists itself; the rest are redistributed.
FOLDERS_PER_TASK = 32

# A null size marks a folder that has not been listed yet.
_ENTRY = build_schema(path=STRING, size=LONG, modified_at=UTC_TIME)


@dataclass(frozen=True)
class FileListing:
    """A listing of ``count`` files totaling ``size`` bytes, which tasks open through ``address``.

    ``files`` has each file's ``path``, ``file_id``, ``file_name``, ``size``, ``modified_at`` and
    parent ``folder`` name.
    """

    address: SerializablePath
    files: DataFrame
    count: int
    size: int


def list_files(spark: SparkSession, path: str, ending: str = "") -> FileListing:
    """Recursively list files with the suffix ``ending``, skipping hidden subfolders.

    ``path`` may be a folder or a single file.
    """
    location = StoragePath(spark, path)
    if not location.exists():
        raise InputError(f"input {path} does not exist")
    address = location.address()
    is_folder = F.isnull("size")
    aggs = F.count_if(is_folder), F.count("size"), F.coalesce(F.sum("size"), F.lit(0))
    pending = create_local_df(spark, [(None, None, None)], _ENTRY)
    file_dfs = []
    total_files = 0
    total_bytes = 0
    while True:
        entries = map_rows(pending, partial(_walk_folders, address, ending), _ENTRY)
        entries, num_folders, num_files, num_bytes = materialize_with_aggregates(
            entries, "listing", *aggs
        )
        file_dfs.append(entries.filter(~is_folder))
        total_files = total_files + num_files
        total_bytes = total_bytes + num_bytes
        if not num_folders:
            break
        num_tasks = max(task_count(spark), num_folders // FOLDERS_PER_TASK**2)
        pending = entries.filter(is_folder).repartition(
            min(num_folders, num_tasks), "path"
        )
    file_cols = {
        "file_id": F.xxhash64("path"),
        "file_name": F.split_part("path", F.lit("/"), F.lit(-1)),
        "folder": F.split_part("path", F.lit("/"), F.lit(-2)),
    }
    return FileListing(
        address, union_all(file_dfs).withColumns(file_cols), total_files, total_bytes
    )


def _walk_folders(
    address: SerializablePath, ending: str, folders: Iterable[dict]
) -> Iterator[dict]:
    """List the given folders and a limited number of subfolders. A null path means the root."""
    filesystem, root = address.connect()
    pending = deque(folder["path"] or root for folder in folders)
    folder_budget = len(pending) + FOLDERS_PER_TASK
    while pending and folder_budget:
        path, folder_budget = pending.popleft(), folder_budget - 1
        is_file = path == root and filesystem.get_file_info(root).is_file
        for entry in filesystem.get_file_info(
            [path] if is_file else fs.FileSelector(path)
        ):
            name = entry.base_name
            if entry.type == fs.FileType.Directory and not name.startswith(
                HIDDEN_PREFIXES
            ):
                pending.append(entry.path)
            elif (
                entry.is_file and name.endswith(ending) and not _is_checksum_file(name)
            ):
                mtime_us = (entry.mtime_ns or 0) // 1000
                yield {"path": entry.path, "size": entry.size, "modified_at": mtime_us}
    yield from ({"path": path} for path in pending)


def _is_checksum_file(name: str) -> bool:
    """Return whether this is a checksum sidecar file, which Hadoop creates for each local write."""
    return name.startswith(".") and name.endswith(".crc")
