"""Intermediate tables materialized in the cluster's shared checkpoint directory.

A materialized table survives executor loss, gives the planner an exact size, and supports column
pruning for each reader.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from skiprank.errors import InputError
from skiprank.filesystem import StoragePath

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that is accessible to all executors."""
    return (
        f"{_scratch_scope.get() or _checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, computing them once and truncating lineage."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_aggregates(
    rows: DataFrame, label: str, *aggregates: Column
) -> tuple[Any, ...]:
    """Materialize ``rows``, and return them followed by aggregates computed in the same pass."""
    observation = Observation()
    names = [f"aggregate_{index}" for index in range(len(aggregates))]
    agg_exprs = (
        aggregate.alias(name) for aggregate, name in zip(aggregates, names, strict=True)
    )
    materialized = materialize(rows.observe(observation, *agg_exprs), label)
    metrics = observation.get
    return materialized, *(metrics[name] for name in names)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's intermediate tables to a dedicated directory that is deleted on exit.

    DataFrames that read from those tables must not be used after the block.
    """
    scope_dir = new_scratch_path(spark, "run")
    token = _scratch_scope.set(scope_dir)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        location = StoragePath(spark, scope_dir)
        location.filesystem.delete(location.hadoop_path, True)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a hidden subdirectory for staging files to move into ``parent``, and yield its name.

    Only that subdirectory is deleted on exit.
    """
    name = f"_staged-{uuid.uuid4().hex}"
    location = StoragePath(spark, f"{parent}/{name}")
    location.make_folder()
    try:
        yield name
    finally:
        location.filesystem.delete(location.hadoop_path, True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, in the caller's scratch scope and job group."""
    thread_targets = (inheritable_thread_target(spark)(step) for step in steps)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise InputError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="skiprank-"))
    return sc.getCheckpointDir()
