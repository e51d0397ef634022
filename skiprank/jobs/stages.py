"""Stage checkpointing, so that multi-stage jobs can resume after an interruption."""

import hashlib
import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from skiprank.filesystem import StoragePath
from skiprank.model import RankModel
from skiprank.sources.snapshots import resolve_input, publish_snapshot, snapshots

log = logging.getLogger(__name__)


class Stages:
    """Publishes each stage's table, and reuses tables completed by an earlier run.

    A table is tagged with a hash of the run's inputs and settings, so it is reused only if they
    are unchanged. Once one stage is recomputed, all later stages are recomputed too.
    """

    def __init__(
        self, spark: SparkSession, output: str, inputs: Iterable[str | None], **settings
    ):
        self._spark = spark
        self._output = output
        self._resuming = True
        signatures = [
            path and StoragePath(spark, resolve_input(spark, path)[0]).signature()
            for path in inputs
        ]
        cache_key = repr((signatures, sorted(settings.items())))
        self._tag = hashlib.sha256(cache_key.encode()).hexdigest()[:16]

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        folder = f"{self._output}/{name}"
        committed = snapshots(self._spark, folder)
        self._resuming = (
            self._resuming and bool(committed) and committed[-1].tag == self._tag
        )
        if self._resuming:
            log.info("stage %s is already finished", name)
            return self._spark.read.parquet(committed[-1].path)
        df = build()
        path = publish_snapshot(self._spark, folder, df.write.parquet, tag=self._tag)
        return self._spark.read.schema(df.schema).parquet(path)

    def model(self, build: Callable[[], RankModel]) -> RankModel:
        """Run or reuse the 'model' stage, and return the model read back from the saved table."""
        model_df = self.table("model", lambda: build().to_frame(self._spark))
        return RankModel.from_rows(model_df.collect(), f"model {self._output}/model")
