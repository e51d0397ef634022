"""Stream Parquet files from a source folder into a sink."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skiprank.errors import InputError
from skiprank.filesystem import StoragePath
from skiprank.plans.scratch import scratch_scope
from skiprank.sources.snapshots import resolve_current_path
from skiprank.sources.tables import read_table

FILES_PER_BATCH = 1000


class Sink(Protocol):
    """A sink with a persisted result. ``update`` must be idempotent when a batch is replayed."""

    folder: str
    input_schema: StructType

    def update(self, batch_df: DataFrame, batch_id: int) -> None: ...

    def result(self) -> DataFrame: ...


def run_stream(
    spark: SparkSession,
    source: str,
    sink: Sink,
    files_per_batch: int = FILES_PER_BATCH,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Stream ``source`` into the sink, resuming from the checkpoint, and return the sink's result.

    Without a ``trigger_interval``, the query processes all available data and stops. The checkpoint
    is stored in the sink's folder because the sink's state depends on its batch ids.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            sink.update(batch_df, batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    streaming_query = (
        _open(spark, source, sink.input_schema, files_per_batch)
        .writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{sink.folder}/_checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        streaming_query.awaitTermination()
    finally:
        streaming_query.stop()
    return sink.result()


def _open(
    spark: SparkSession, source: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    path = resolve_current_path(spark, source)
    if path is None:
        raise InputError(f"input {source} does not exist")
    location = StoragePath(spark, path)
    if any(location.data_files()):
        # Validate up front: with an explicit schema, a missing column would silently read as null.
        read_table(spark, path, schema)
    if location.is_file():
        # The file source accepts only directories and globs; braces turn the file name into a glob.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path).select(*schema.names)
