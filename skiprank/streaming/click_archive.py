"""A partitioned archive of the click stream that stores each impression exactly once."""

import secrets
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skiprank.filesystem import StoragePath
from skiprank.plans.limits import exceeds_core_capacity, task_count_for_rows
from skiprank.plans.scratch import materialize_with_aggregates
from skiprank.plans.sizing import (
    fits_broadcast,
    repartition_if_large,
    create_local_df,
    shuffled,
)
from skiprank.schemas import BOOLEAN, CLICK_LOG, DATE, LONG, STRING, build_schema

LATE_AFTER_HOURS = 24

# Lists without an impression time are grouped into id ranges, assigned round-robin to partitions.
_UNDATED_RUN_BITS = 16
_UNDATED_PARTITIONS = 64
_ROW_KEY = ["list_id", "position"]


class ClickArchive:
    """An append-only, deduplicated Parquet table partitioned by ``log_day``.

    A duplicate has the same partition and list as its original, so each batch is deduplicated only
    against the lists it touches. This also makes replayed or partially written batches safe.
    """

    input_schema = CLICK_LOG
    _subfolder, _partition, _partition_type = "clicks", "log_day", DATE

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._spark, self._table = spark, f"{folder}/{self._subfolder}"
        metadata_fields = build_schema(
            **{self._partition: self._partition_type}, late=BOOLEAN, batch_id=LONG
        )
        self._schema = StructType([*CLICK_LOG, *metadata_fields])

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.land(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._read().drop("batch_id")

    def land(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Append the batch's new rows and return all rows of its lists in the affected partitions.

        Each row keeps the ``batch_id`` of the batch that first ingested it.
        """
        late_cutoff = F.timestamp_add("HOUR", F.lit(LATE_AFTER_HOURS), "shown_at")
        incoming_df = batch_df.withColumns(
            {
                self._partition: self._partition_of_row(),
                "late": F.col("logged_at") > late_cutoff,
                "batch_id": F.lit(batch_id).cast(LONG),
            }
        )
        row_count = batch_df.count()
        if not self._folders():
            self._append(incoming_df, row_count)
            return self._read()
        existing_df, existing_count, partitions = self._stored_lists(incoming_df)
        incoming_df, lookup_df = (
            repartition_if_large(df, row_count + existing_count, *_ROW_KEY)
            for df in (incoming_df, existing_df)
        )
        self._append(
            incoming_df.join(shuffled(lookup_df), _ROW_KEY, "left_anti"), row_count
        )
        # Each file holds one batch, so Parquet statistics let this filter skip earlier files.
        inserted_df = self._read(partitions).filter(F.col("batch_id") == batch_id)
        return existing_df.filter(F.col("batch_id") != batch_id).unionByName(
            inserted_df
        )

    def _stored_lists(self, incoming_df: DataFrame) -> tuple[DataFrame, int, list[str]]:
        """Return the stored rows of a batch's lists, their count, and the affected partitions.

        The partitions are scanned once, and shuffled only if there are too many lists to broadcast.
        Either way rows stream through a hash join on list id, so no task buffers or sorts them.
        """
        lists_df = incoming_df.select(
            F.col(self._partition).cast(STRING), "list_id"
        ).distinct()
        agg_exprs = fits_broadcast(lists_df.select("list_id")), F.collect_set(
            self._partition
        )
        lists_df, can_broadcast, partitions, list_count = materialize_with_aggregates(
            lists_df, "touched-lists", *agg_exprs, F.count("*")
        )
        if can_broadcast:
            lists_df = F.broadcast(lists_df)
        else:
            lists_df = repartition_if_large(lists_df, list_count, "list_id").hint(
                "shuffle_hash"
            )
        existing_df = self._read(partitions).join(lists_df, "list_id", "left_semi")
        return (
            *materialize_with_aggregates(existing_df, "known-rows", F.count("*")),
            partitions,
        )

    def _append(self, new_df: DataFrame, max_rows: int) -> None:
        """Deduplicate and append ``new_df``. ``max_rows`` is an upper bound on its row count."""
        partition_col = self._partition
        if exceeds_core_capacity(self._spark, max_rows):
            # Balanced ranges co-locate duplicates and limit the partitions each task writes to.
            num_tasks = task_count_for_rows(self._spark, max_rows)
            output_df = new_df.repartitionByRange(
                num_tasks, partition_col, *_ROW_KEY
            ).distinct()
        else:
            output_df = new_df.distinct().hint("rebalance", partition_col)
        output_df = output_df.sortWithinPartitions(partition_col, "list_id")
        # Use a random attempt id so the commit doesn't pick up files staged by a killed run.
        writer = output_df.write.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.partitionBy(partition_col).parquet(self._table, mode="append")

    def _partition_of_row(self) -> Column:
        return F.col("logged_at").cast(DATE)

    def _folders(self) -> set[str]:
        names = StoragePath(self._spark, self._table).children()
        return {name for name in names if name.startswith(f"{self._partition}=")}

    def _read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default) without listing files in the others."""
        partition_dirs = self._folders()
        if partitions is not None:
            partition_dirs &= {f"{self._partition}={value}" for value in partitions}
        if not partition_dirs:
            return create_local_df(self._spark, [], self._schema)
        reader = self._spark.read.schema(self._schema).option("basePath", self._table)
        paths = (f"{self._table}/{name}" for name in sorted(partition_dirs))
        return reader.parquet(*paths).select(self._schema.names)


class ListArchive(ClickArchive):
    """A ``ClickArchive`` partitioned by impression date, which all rows of a list share.

    A late-arriving row therefore always lands in the same partition as the rest of its list.
    """

    _subfolder, _partition, _partition_type = "lists", "shown_day", STRING

    def _partition_of_row(self) -> Column:
        undated_bucket = F.pmod(
            F.shiftright("list_id", _UNDATED_RUN_BITS), _UNDATED_PARTITIONS
        )
        shown_day = F.col("shown_at").cast(DATE).cast(STRING)
        return F.coalesce(shown_day, F.format_string("undated-%d", undated_bucket))
