"""Size thresholds that determine a job's execution plan. They never affect its results."""

import math
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """A size threshold that can be overridden by the Spark session config ``key``."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Groups with more rows than this are split across multiple tasks.
GROUP_ROWS = Limit("spark.skiprank.groupRows", 100_000)
# Target rows per task when repartitioning a table of known size.
TASK_ROWS = Limit("spark.skiprank.taskRows", 500_000)
# Maximum edge count for solving a query's preference graph in a single task's memory.
IN_MEMORY_ROWS = Limit("spark.skiprank.inMemoryRows", 500_000)
# Target bytes of cached data per task in each pass of an iterative algorithm.
PASS_BYTES = Limit("spark.skiprank.passBytes", 128 * 2**20)
# A join side larger than this is shuffled instead of broadcast. Also caps the partial sums
# that an iterative algorithm collects to the driver in one pass.
BROADCAST_BYTES = Limit("spark.skiprank.broadcastBytes", 32 * 2**20)
# Size of the byte ranges that CSV files are read in. A task holds a whole range in memory.
RANGE_BYTES = Limit("spark.skiprank.rangeBytes", 8 * 2**20)


def core_count(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def task_count(spark: SparkSession) -> int:
    """Return the task count for a stage that is compute-heavy relative to its input size."""
    return max(core_count(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))


def min_tasks_for_rows(spark: SparkSession, num_rows: int) -> int:
    """Return the minimum task count at which each task's share of ``num_rows`` fits in memory."""
    return max(1, math.ceil(num_rows / TASK_ROWS.get(spark)))


def task_count_for_rows(spark: SparkSession, num_rows: int) -> int:
    """Return a task count high enough to use every core and to hold ``num_rows`` rows."""
    return max(task_count(spark), min_tasks_for_rows(spark, num_rows))


def exceeds_core_capacity(spark: SparkSession, num_rows: int) -> bool:
    """Return whether ``num_rows`` needs more than the one task per core that AQE aims for."""
    return min_tasks_for_rows(spark, num_rows) > core_count(spark)
