"""Detect preference cycles by finding each query's strongly connected components (SCCs)."""

from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skiprank.operators.digraph import Digraph, numbered
from skiprank.plans.groups import GroupKey, with_ordinal
from skiprank.plans.scratch import materialize, materialize_with_aggregates
from skiprank.plans.sizing import prepare_for_skew_join
from skiprank.plans.tasks import apply_per_group, split_by_group_size
from skiprank.schemas import DOC_ID, NOT_PREFERRED, PREFERRED

_CYCLE_GROUP_SCHEMA = f"query string, {DOC_ID} string, group_id string, group_size long"


def find_cycle_groups(preferences: DataFrame) -> DataFrame:
    """Return each document's SCC, identified by its smallest document ID, and the SCC's size.

    Query graphs that fit in memory are traversed within a task; larger ones use iterative joins.
    """
    small_graphs, large_graphs = split_by_group_size(
        materialize(preferences.distinct(), "preferences"), "query"
    )
    components = apply_per_group(
        small_graphs, ["query"], _group_in_memory, _CYCLE_GROUP_SCHEMA
    )
    return (
        components
        if large_graphs is None
        else components.unionByName(_group_by_joins(large_graphs))
    )


def _group_in_memory(arcs: pa.Table) -> pa.Table:
    """Find one query's SCCs, starting with a vectorized forward-backward search.

    The pivot maximizes in-degree times out-degree, and its SCC usually contains nearly all arcs.
    """
    documents, source, target = numbered(arcs)
    node_count = len(documents)
    degree_product = np.bincount(source, minlength=node_count) * np.bincount(
        target, minlength=node_count
    )
    forward, backward = (
        Digraph(node_count, *endpoints).hops_from(degree_product.argmax(keepdims=True))[
            0
        ]
        >= 0
        for endpoints in ((source, target), (target, source))
    )
    component_ids = np.where(
        forward & backward, np.argmax(forward & backward), np.arange(node_count)
    )

    # Every other SCC lies entirely in the forward-only, backward-only or unreached subset.
    subset = forward + 2 * backward
    is_candidate = (degree_product > 0) & ~(forward & backward)
    remaining = (
        is_candidate[source] & is_candidate[target] & (subset[source] == subset[target])
    )
    for members in _strongly_connected_components(
        source[remaining].tolist(), target[remaining].tolist()
    ):
        component_ids[members] = min(members)
    return pa.table(
        {
            "query": pa.repeat(arcs["query"][0], node_count),
            DOC_ID: documents,
            "group_id": documents.take(component_ids),
            "group_size": np.bincount(component_ids)[component_ids],
        }
    )


def _strongly_connected_components(
    sources: list[int], targets: list[int]
) -> Iterator[list[int]]:
    """Run Kosaraju's algorithm: DFS on the graph, then on its transpose in reverse postorder."""
    successors = defaultdict(list)
    predecessors = defaultdict(list)
    for source, target in zip(sources, targets, strict=True):
        successors[source].append(target)
        predecessors[target].append(source)
    visited, assigned = set(), set()
    postorder = [
        node
        for start in successors
        for node in _dfs_postorder(start, successors, visited)
    ]
    return filter(
        None,
        (
            list(_dfs_postorder(start, predecessors, assigned))
            for start in reversed(postorder)
        ),
    )


def _dfs_postorder(
    start: int, arcs: Mapping[int, list[int]], visited: set[int]
) -> Iterator[int]:
    """Yield the unvisited nodes reachable from ``start`` in depth-first postorder."""
    if start in visited:
        return
    visited.add(start)
    stack = [(start, iter(arcs.get(start, ())))]
    while stack:
        next_node = next(
            (target for target in stack[-1][1] if target not in visited), None
        )
        if next_node is None:
            yield stack.pop()[0]
        else:
            visited.add(next_node)
            stack.append((next_node, iter(arcs.get(next_node, ()))))


def _group_by_joins(preferences: DataFrame) -> DataFrame:
    """Find SCCs by label propagation over pseudorandomly numbered nodes.

    Each node is labelled with its minimum ancestor and descendant. If both are the same node, it
    belongs to that node's SCC. Nodes with different labels cannot share an SCC, so the arcs between
    them are dropped and the remaining graph is labelled again.
    """
    doc_id = F.explode(F.array(PREFERRED, NOT_PREFERRED)).alias(DOC_ID)
    documents = preferences.select("query", doc_id).distinct()
    hash_order = [F.xxhash64("query", DOC_ID), "query", DOC_ID]
    nodes = materialize(with_ordinal(documents, hash_order, "node"), "nodes")
    arcs = preferences
    for doc_col, node_col in ((PREFERRED, "source"), (NOT_PREFERRED, "target")):
        node_ids = nodes.withColumnsRenamed({DOC_ID: doc_col, "node": node_col})
        arcs = arcs.join(node_ids, ["query", doc_col])

    assigned = nodes.select("node", F.col("node").alias("root")).limit(0)
    while not (arcs := materialize(arcs.select("source", "target"), "arcs")).isEmpty():
        labels = _min_reachable_nodes(arcs)
        labels_match = F.col("ancestor") == F.col("descendant")
        assigned = assigned.union(
            labels.filter(labels_match).select("node", "ancestor")
        )
        unassigned = labels.filter(~labels_match)
        arcs = arcs.join(unassigned.withColumnRenamed("node", "source"), "source").join(
            unassigned.withColumnRenamed("node", "target"),
            ["target", "ancestor", "descendant"],
        )

    node_roots = nodes.join(assigned, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    components = node_roots.groupBy("root").agg(
        F.min(DOC_ID).alias("group_id"), F.count("*").alias("group_size")
    )
    return node_roots.join(prepare_for_skew_join(components), "root").drop(
        "root", "node"
    )


def _min_reachable_nodes(arcs: DataFrame) -> DataFrame:
    """Return each node's minimum ``ancestor`` and ``descendant``, including the node itself.

    Both are computed together by adding the reversed graph with negated node IDs. Each node also
    inherits its label's label (pointer jumping), so long chains converge in far fewer iterations
    than their length.
    """
    combined_arcs = arcs.union(arcs.select(-F.col("target"), -F.col("source")))
    nodes = combined_arcs.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    source_groups = GroupKey.measure(combined_arcs, "source")
    labels = nodes.withColumn("label", F.col("node"))
    previous_sum = None
    while True:
        # Absolute label values never increase, so an unchanged sum means convergence.
        label_sum = F.sum(F.abs("label").cast("decimal(38, 0)"))
        labels, current_sum = materialize_with_aggregates(labels, "labels", label_sum)
        if current_sum == previous_sum:
            break
        previous_sum = current_sum
        source_labels = labels.withColumnRenamed("node", "source")
        augmented_arcs = combined_arcs.union(labels.select("label", "node"))
        incoming = source_groups.join(augmented_arcs, source_labels, "target").groupBy(
            F.col("target").alias("node")
        )
        labels = incoming.agg(F.min_by("label", F.abs("label")).alias("label"))
    min_labels = labels.groupBy(F.abs("node").alias("node")).agg(
        F.max("label").alias("ancestor"), (-F.min("label")).alias("descendant")
    )
    return materialize(min_labels, "relatives")
