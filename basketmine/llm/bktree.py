"""A BK-tree (Burkhard and Keller, 1973) of distinct 64-bit values under the Hamming distance."""

from typing import NamedTuple

import numpy as np

from basketmine.llm.tasks import expand_ranges

# Each edge is encoded as parent * _FANOUT + distance.
_FANOUT = 65


class BKTree(NamedTuple):
    """BK-tree stored in level order. ``edges[i]`` points to node ``i + 1``, so edges are sorted."""

    values: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, values: np.ndarray) -> "BKTree":
        """Build the tree level by level from one or more unsigned values, inserted in order."""
        nodes = values[:1]
        edges = np.empty(0, np.int64)
        pending = values[1:]
        parents = np.zeros(len(pending), np.int64)
        while len(pending):
            edge_keys = parents * _FANOUT + np.bitwise_count(pending ^ nodes[parents])
            # The first value on each edge becomes the child node; the rest go into its subtree.
            new_edges, first, child = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            parents = np.delete(len(nodes) + child, first)
            nodes = np.append(nodes, pending[first])
            edges = np.append(edges, new_edges)
            pending = np.delete(pending, first)
        return cls(nodes, edges)

    def search(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query, value) pairs within Hamming distance ``radius`` as parallel arrays."""
        nodes = np.zeros(len(queries), np.int64)
        matches = [np.empty((2, 0), np.uint64)]
        while len(queries):
            values = self.values[nodes]
            distance = np.bitwise_count(queries ^ values).astype(np.int64)
            matches.append(
                np.stack([queries[distance <= radius], values[distance <= radius]])
            )
            # By the triangle inequality, only edges within the radius of that distance can match.
            start = self.edges.searchsorted(
                nodes * _FANOUT + np.maximum(distance - radius, 0)
            )
            end = self.edges.searchsorted(
                nodes * _FANOUT + np.minimum(distance + radius + 1, _FANOUT)
            )
            queries = np.repeat(queries, end - start)
            nodes = expand_ranges(start, end) + 1
        return tuple(np.concatenate(matches, axis=1))
