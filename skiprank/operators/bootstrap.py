"""A bootstrap confidence interval for a mean that avoids O(replicates * rows) work."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skiprank.functions.draws import DEFAULT_SEED
from skiprank.plans.scratch import materialize
from skiprank.plans.tasks import apply_per_group

REPLICATES = 4000

# Gains lie in [-1, 1], so at this precision a bucket holds at most about 30,000 distinct values.
_DECIMALS = 6
_BUCKETS = 64


def mean_gain_interval(
    gains: DataFrame,
    level: float = 0.95,
    replicates: int = REPLICATES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the mean ``gain`` across queries, with its percentile bootstrap interval.

    Resampling n queries with replacement is a multinomial draw over their distinct gains. It runs
    in two stages: the driver allocates draws to hash buckets of gains, then each bucket's task
    allocates its draws to the gains in that bucket.
    """
    rounded_gain = F.round("gain", _DECIMALS)
    histogram = gains.groupBy(rounded_gain.alias("value")).agg(
        F.count("*").alias("queries"), F.sum("gain").alias("gain_sum")
    )
    bucket = F.pmod(F.xxhash64("value"), _BUCKETS)
    histogram = materialize(histogram.withColumn("bucket", bucket), "gains")
    buckets = sorted(histogram.groupBy("bucket").sum("queries", "gain_sum").collect())
    num_queries = sum(size for _, size, _ in buckets)
    mean = (
        sum(gain_sum for _, _, gain_sum in buckets) / num_queries
        if num_queries
        else None
    )
    draws_by_bucket = {}
    if num_queries:
        bucket_probs = [size / num_queries for _, size, _ in buckets]
        draws = np.random.default_rng(seed).multinomial(
            num_queries, bucket_probs, replicates
        )
        draws_by_bucket = {
            row.bucket: column for row, column in zip(buckets, draws.T, strict=True)
        }

    def resample_bucket(table: pa.Table) -> pa.Table:
        table = table.sort_by("value")
        bucket_id = table["bucket"][0].as_py()
        counts = table["queries"].to_numpy()
        values = table["gain_sum"].to_numpy() / counts
        probs = counts / counts.sum()
        rng = np.random.default_rng([seed, bucket_id + 1])
        chunks = np.array_split(draws_by_bucket[bucket_id], 1 + replicates // 100)
        sums = np.concatenate(
            [rng.multinomial(chunk, probs) @ values for chunk in chunks]
        )
        return pa.table(
            {"replicate": np.arange(replicates), "part": sums / num_queries}
        )

    tail_prob = (1 - level) / 2
    return (
        apply_per_group(
            histogram, ["bucket"], resample_bucket, "replicate long, part double"
        )
        .groupBy("replicate")
        .agg(F.sum("part").alias("mean"))
        .agg(
            F.lit(num_queries).cast("long").alias("queries"),
            F.lit(mean).cast("double").alias("mean_gain"),
            F.percentile("mean", tail_prob).alias("lower_bound"),
            F.percentile("mean", 1 - tail_prob).alias("upper_bound"),
        )
    )
