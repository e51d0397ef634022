"""Approximate statistics from mergeable sketches, whose size is independent of the input size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skiprank.functions.text import text_array
from skiprank.schemas import DOC_ID, FEATURES

PERCENTILES = (1, 25, 50, 75, 90, 99)

# The relative rank error of a quantile is at most about 1 / accuracy.
_QUANTILE_ACCURACY = 4000
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14


def feature_quantiles(
    rows: DataFrame,
    features: Sequence[str] = FEATURES,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate each feature's quantiles over the distinct feature rows, without interpolation."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantile_exprs = (
        F.percentile_approx(
            F.col(feature).cast("double"), probabilities, _QUANTILE_ACCURACY
        )
        for feature in features
    )
    quantiles_by_feature = F.map_from_arrays(
        text_array(features), F.array(*quantile_exprs)
    )
    exploded_percentiles = F.posexplode(F.lit(list(percentiles)).cast("array<bigint>"))
    return (
        rows.select("query", DOC_ID, *features)
        .distinct()
        .agg(F.count("*").alias("n"), quantiles_by_feature.alias("quantiles"))
        .select("n", F.explode("quantiles").alias("feature", "values"))
        .select("*", exploded_percentiles.alias("place", "percent"))
        .select("feature", "percent", "n", F.get("values", "place").alias("value"))
    )


def daily_reach(click_log: DataFrame) -> DataFrame:
    """Estimate distinct queries, documents and their pairs, per day and overall (period 'all')."""
    metrics = {
        "queries": ["query"],
        "documents": [DOC_ID],
        "combinations": ["query", DOC_ID],
    }
    # Hash the values first because the sketch ignores empty strings.
    daily_sketches = click_log.groupBy(
        F.col("logged_at").cast("date").alias("day")
    ).agg(
        *(
            F.hll_sketch_agg(F.xxhash64(*cols), _REGISTER_BITS).alias(name)
            for name, cols in metrics.items()
        )
    )
    overall_sketches = daily_sketches.agg(F.lit("all"), *map(F.hll_union_agg, metrics))
    sketches = daily_sketches.select(
        F.col("day").cast("string").alias("period"), *metrics
    ).union(overall_sketches)
    return sketches.withColumns({name: F.hll_sketch_estimate(name) for name in metrics})


def heavy_queries(click_log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return all queries with at least ``min_share`` of the rows, and none below 80% of that.

    A frequent-items sketch with m counters has an error of at most 3.5/m of the row count, for any
    distribution. Here that is ``min_share / 20``.
    """
    k = round(2 / min_share)
    num_counters = round(70 / min_share)
    top_queries = F.call_function(
        "approx_top_k", F.col("query"), F.lit(k), F.lit(num_counters)
    )
    return (
        click_log.agg(F.count("*").alias("total_rows"), top_queries.alias("leaders"))
        .select("total_rows", F.inline("leaders").alias("query", "estimated_rows"))
        .filter(F.col("estimated_rows") >= 0.9 * min_share * F.col("total_rows"))
        .select("query", "total_rows", "estimated_rows")
    )
