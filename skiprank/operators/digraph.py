"""Array-backed graph of one query's preferences, for in-memory traversal within a task."""

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skiprank.schemas import NOT_PREFERRED, PREFERRED


def numbered(arcs: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the sorted document IDs and each arc's source and target as indices into them."""
    endpoints = arcs[PREFERRED], arcs[NOT_PREFERRED]
    documents = pc.unique(
        pa.chunked_array(endpoints[0].chunks + endpoints[1].chunks)
    ).sort()
    return documents, *(
        pc.index_in(endpoint, documents).to_numpy() for endpoint in endpoints
    )


class Digraph:
    """Directed graph in compressed sparse row (CSR) format.

    The successors of node n are ``targets[first[n] : first[n + 1]]``.
    """

    def __init__(self, nodes: int, source: np.ndarray, target: np.ndarray):
        self.nodes = nodes
        self.first = np.concatenate(
            [[0], np.cumsum(np.bincount(source, minlength=nodes))]
        )
        self.targets = target[np.argsort(source)]

    def hops_from(self, start_nodes: np.ndarray) -> np.ndarray:
        """Return the distance from each start node to every node, or -1 if unreachable.

        Runs a breadth-first search per start node, advancing all of them one level at a time.
        """
        distances = np.full(len(start_nodes) * self.nodes, -1)
        frontier = np.arange(len(start_nodes)) * self.nodes + start_nodes
        for level in count():
            if not len(frontier):
                return distances.reshape(len(start_nodes), self.nodes)
            distances[frontier] = level
            node = frontier % self.nodes
            degree = self.first[node + 1] - self.first[node]
            arcs = np.arange(degree.sum()) + (
                self.first[node + 1] - degree.cumsum()
            ).repeat(degree)
            frontier = np.repeat(frontier - node, degree) + self.targets[arcs]
            frontier = np.sort(frontier[distances[frontier] < 0])
            frontier = frontier[np.diff(frontier, prepend=-1) > 0]
