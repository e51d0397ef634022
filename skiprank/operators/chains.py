"""Infer implied preferences from the transitive closure of each query's preference graph."""

from collections.abc import Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skiprank.operators.digraph import Digraph, numbered
from skiprank.plans.groups import GroupKey
from skiprank.plans.limits import task_count
from skiprank.plans.scratch import materialize, new_scratch_path
from skiprank.plans.tasks import apply_per_group, split_by_group_size
from skiprank.schemas import NOT_PREFERRED, PREFERENCE_COLUMNS, PREFERRED

_CHAIN_SCHEMA = f"query string, {PREFERRED} string, {NOT_PREFERRED} string, hops long"
# A graph is searched from every document, so one with many edges is replicated to several tasks
# that each handle a shard of the source nodes.
_WINS_PER_SHARD = 500
_MAX_SHARDS = 64
# A search reaches no more documents than the graph has edges, which bounds the output batch size.
_BATCH_ROWS = 1_000_000
# A path ending at a hub fans out along every outgoing edge, so skewed join keys are split early.
_HUB_COST = 100


def shortest_chains(edges: DataFrame) -> DataFrame:
    """Return each document pair linked by a directed path of ``edges``, with its minimum ``hops``.

    A query's graph is searched in memory if it fits, and with one join per hop otherwise.
    """
    small_df, large_df = split_by_group_size(materialize(edges, "wins"), "query")
    edge_count = F.count("*").over(Window.partitionBy("query"))
    max_shards = min(_MAX_SHARDS, 2 * task_count(edges.sparkSession))
    sharded = small_df.withColumn(
        "shares", F.least(F.ceil(edge_count / _WINS_PER_SHARD), F.lit(max_shards))
    )
    sharded = sharded.withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    )
    chains = apply_per_group(
        sharded, ["query", "share"], _find_chains_in_memory, _CHAIN_SCHEMA
    )
    return (
        chains
        if large_df is None
        else chains.unionByName(_find_chains_by_joins(large_df))
    )


def _find_chains_in_memory(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = pa.Table.from_batches(list(batches))
    query, shard, num_shards = (
        edges[name][0].as_py() for name in ("query", "share", "shares")
    )
    documents, src, dst = numbered(edges)
    graph = Digraph(len(documents), src, dst)
    shard_sources = np.flatnonzero(np.bincount(src))[shard::num_shards]
    for sources in map(
        np.array, batched(shard_sources, max(1, _BATCH_ROWS // len(edges)))
    ):
        hops = graph.hops_from(sources)
        source_idx, target_idx = np.nonzero(hops > 0)
        yield pa.record_batch(
            {
                "query": pa.repeat(query, len(source_idx)),
                PREFERRED: documents.take(sources[source_idx]),
                NOT_PREFERRED: documents.take(target_idx),
                "hops": hops[source_idx, target_idx],
            }
        )


def _find_chains_by_joins(edges: DataFrame) -> DataFrame:
    """Run a breadth-first search, extending only the frontier and appending new paths to disk."""
    spark = edges.sparkSession
    scratch_path = new_scratch_path(spark, "chains")
    new_paths = edges
    for hops in count(1):
        new_paths.withColumn("hops", F.lit(hops).cast("long")).write.parquet(
            scratch_path, mode="append"
        )
        all_paths = spark.read.schema(_CHAIN_SCHEMA).parquet(scratch_path)
        frontier = all_paths.filter(F.col("hops") == hops)
        if frontier.isEmpty():
            return all_paths
        outgoing_edges = all_paths.filter(F.col("hops") == 1).select(
            _via_join_key(PREFERRED), NOT_PREFERRED
        )
        incoming_paths = frontier.select(
            "query", PREFERRED, _via_join_key(NOT_PREFERRED)
        )
        new_paths = (
            GroupKey.measure(incoming_paths, "via", _HUB_COST)
            .join(incoming_paths, outgoing_edges, PREFERRED)
            .filter(F.col(PREFERRED) != F.col(NOT_PREFERRED))
            .select(*PREFERENCE_COLUMNS)
            .distinct()
            .join(all_paths, list(PREFERENCE_COLUMNS), "left_anti")
        )


def _via_join_key(document_col: str) -> Column:
    return F.struct("query", F.col(document_col).alias("document")).alias("via")
