"""Connected components using the alternating large-star/small-star algorithm.

Neither step increases the edge count, and the number of iterations is logarithmic in component size.
See Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skiprank.plans.groups import with_group_stats
from skiprank.plans.limits import GROUP_ROWS
from skiprank.plans.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the minimum node of its component.

    Roots have no row of their own, so the result is also an edge list.
    """
    endpoints = F.greatest(*edge_list.columns).alias("node"), F.least(
        *edge_list.columns
    ).alias("root")
    edges = edge_list.select(*endpoints).filter(F.col("node") > F.col("root"))
    edges = materialize(edges.distinct(), "links")
    while True:
        converged, max_degree = _get_graph_stats(edges)
        if converged:
            return edges
        is_skewed = max_degree > GROUP_ROWS.get(edge_list.sparkSession)
        edges = materialize(
            _small_star(_large_star(edges, is_skewed), is_skewed), "links"
        )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node")).toDF("centre", "neighbour")


def _get_graph_stats(edges: DataFrame) -> tuple[bool, int]:
    """Return whether the graph has converged, and its maximum degree.

    The graph has converged when every node with a smaller neighbour has no other neighbours.
    """
    not_converged = (F.min("neighbour") < F.col("centre")) & (F.count("*") > 1)
    nodes = _symmetrize_edges(edges).groupBy("centre")
    nodes = nodes.agg(not_converged.alias("unsettled"), F.count("*").alias("degree"))
    return tuple(nodes.agg(F.count_if("unsettled") == 0, F.max("degree")).first())


def _with_min_neighbour(adjacency: DataFrame, is_skewed: bool) -> DataFrame:
    """Add each centre's minimum neighbour as ``least``, using the slower salted path if skewed."""
    if is_skewed:
        return with_group_stats(
            adjacency, ["centre"], "neighbour", {"least": F.min("neighbour")}
        )
    return adjacency.withColumn(
        "least", F.min("neighbour").over(Window.partitionBy("centre"))
    )


def _large_star(edges: DataFrame, is_skewed: bool) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger = _with_min_neighbour(_symmetrize_edges(edges), is_skewed).filter(
        F.col("neighbour") > F.col("centre")
    )
    return larger.select("neighbour", F.least("centre", "least")).toDF("node", "root")


def _small_star(edges: DataFrame, is_skewed: bool) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    adjacency = _with_min_neighbour(edges.toDF("centre", "neighbour"), is_skewed)
    source_node = F.coalesce(F.nullif("neighbour", "least"), "centre")
    return adjacency.select(source_node, "least").toDF("node", "root").distinct()
