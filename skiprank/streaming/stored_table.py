"""Store streaming results as a plain Parquet table, rewriting only the files each batch affects.

    votes/rows-00003.parquet
    rates/rows-2024-05-01-00000.parquet

Rows are assigned to files by key hash, and any Parquet reader can read the folder directly.
"""

import math
from collections.abc import Callable, Collection, Sequence

import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from skiprank.errors import InputError
from skiprank.filesystem import HIDDEN_PREFIXES, StoragePath
from skiprank.plans.limits import task_count
from skiprank.plans.scratch import materialize_with_aggregates, staging_folder
from skiprank.plans.sizing import repartition_if_large, create_local_df
from skiprank.schemas import LONG

_BATCH, _FILE = "batch_id", "file"
_BUCKETS_MARKER = "_buckets-"
# Expected number of days per batch. The available tasks are divided among these days.
_DAYS_PER_BATCH = 8


class StoredTable:
    """A table with one file per hash bucket of ``keys`` and, if a ``day`` column is given, per day.

    As with Spark's state store, the bucket count is derived from ``spark.sql.shuffle.partitions``
    on the first batch and then fixed. Rows record the ``batch_id`` that wrote their file, so a
    replayed batch updates only the files that it has not already written.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        day: str | None = None,
        order: Sequence[str] = (),
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._keys = keys
        self._day = [day] if day else []
        self._order = order
        self._last_batch = None

    def read(self) -> DataFrame:
        return self._rows().drop(_BATCH)

    def upsert(
        self,
        batch_id: int,
        updates_df: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
        by_key: bool = False,
    ) -> None:
        """Apply ``merge`` to ``updates_df`` and the affected files' rows, then write the result.

        ``merge`` must return at least one row per key and leave keys without updates unchanged.
        If each key has few rows, set ``by_key`` to repartition large inputs by key before merging.
        """
        may_be_replay, self._last_batch = self._last_batch != batch_id - 1, None
        num_buckets = self._buckets(batch_id)
        bucket = F.pmod(F.xxhash64(*self._keys), num_buckets).cast("int")
        file_suffix = F.format_string("%05d.parquet", bucket)
        file_name = F.concat_ws("-", F.lit("rows"), *self._day, file_suffix).alias(
            _FILE
        )
        if self._files():
            updates_df, affected_files = materialize_with_aggregates(
                updates_df, "arrived", F.collect_set(file_name)
            )
            if may_be_replay:
                committed_df = self._rows(affected_files).filter(
                    F.col(_BATCH) >= batch_id
                )
                affected_files = set(affected_files) - set(
                    committed_df.agg(F.collect_set(file_name)).first()[0]
                )
                updates_df = updates_df.filter(file_name.isin(*affected_files))
            updates_df = (
                self._rows(affected_files).select(*updates_df.columns).union(updates_df)
            )
            if by_key:
                updates_df = repartition_if_large(
                    updates_df, updates_df.count(), *self._keys
                )
        batch_id_col = F.lit(batch_id).cast(LONG).alias(_BATCH)
        self._replace(
            merge(updates_df).select(*self._schema.names, batch_id_col, file_name),
            bucket,
            num_buckets,
        )
        self._last_batch = batch_id

    def _replace(self, df: DataFrame, bucket: Column, num_buckets: int) -> None:
        """Write the files to a staging folder, then move each into place in a single operation."""
        writer = self._writer(df, bucket, num_buckets).option("maxRecordsPerFile", 0)
        filesystem, root = StoragePath(self._spark, self._folder).address().connect()
        with staging_folder(self._spark, self._folder) as staging:
            writer.parquet(f"{self._folder}/{staging}/files")
            for part_file in filesystem.get_file_info(
                fs.FileSelector(f"{root}/{staging}", recursive=True)
            ):
                if part_file.base_name.startswith("part-") and (
                    name := self._name_of(filesystem, part_file)
                ):
                    filesystem.move(part_file.path, f"{root}/{name}")

    def _writer(
        self, df: DataFrame, bucket: Column, num_buckets: int
    ) -> DataFrameWriter:
        """Build the writer. Single-file tasks skip the sort by file, which would buffer rows."""
        if not self._day:
            partitioned_df = df.drop(_FILE).repartitionById(num_buckets, bucket)
            return (
                partitioned_df.sortWithinPartitions(*self._order)
                if self._order
                else partitioned_df
            ).write
        num_tasks = task_count(self._spark)
        partitioned_df = df.repartitionById(
            num_tasks, bucket + F.pmod(F.hash(*self._day), num_tasks)
        )
        return partitioned_df.sortWithinPartitions(
            _FILE, *self._order
        ).write.partitionBy(_FILE)

    def _name_of(self, filesystem: fs.FileSystem, part_file: fs.FileInfo) -> str | None:
        """Return the target name for a staged part file, or None if it should be skipped."""
        if self._day:
            return part_file.path.split("/")[-2].removeprefix(f"{_FILE}=")
        partition_id = int(part_file.base_name.split("-")[1])
        # Spark writes a part file for partition 0 even if the batch does not affect that bucket.
        if (
            partition_id == 0
            and not pq.read_metadata(part_file.path, filesystem=filesystem).num_rows
        ):
            return None
        return f"rows-{partition_id:05d}.parquet"

    def _buckets(self, batch_id: int) -> int:
        for name in StoragePath(self._spark, self._folder).children():
            if name.startswith(_BUCKETS_MARKER):
                return int(name.removeprefix(_BUCKETS_MARKER))
        if batch_id > 0:
            raise InputError(
                f"{self._folder} lacks the batches that the stream has already read"
            )
        num_buckets = math.ceil(
            task_count(self._spark) / (_DAYS_PER_BATCH if self._day else 1)
        )
        StoragePath(
            self._spark, f"{self._folder}/{_BUCKETS_MARKER}{num_buckets}"
        ).create()
        return num_buckets

    def _files(self) -> set[str]:
        names = StoragePath(self._spark, self._folder).children()
        return {name for name in names if not name.startswith(HIDDEN_PREFIXES)}

    def _rows(self, selected_files: Collection[str] | None = None) -> DataFrame:
        schema = StructType([*self._schema, StructField(_BATCH, LONG)])
        names = (
            self._files()
            if selected_files is None
            else self._files().intersection(selected_files)
        )
        if not names:
            return create_local_df(self._spark, [], schema)
        paths = (f"{self._folder}/{name}" for name in sorted(names))
        return self._spark.read.schema(schema).parquet(*paths)
