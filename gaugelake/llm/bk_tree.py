"""Burkhard-Keller trees over 64-bit fingerprints, stored as flat arrays so that each tree fits in one table row."""

from typing import NamedTuple

import numpy as np

from gaugelake.llm.arrays import concat_ranges

_BITS = 64


class BKTree(NamedTuple):
    """A BK-tree of distinct fingerprints and their ids, stored in breadth-first order.

    A child is keyed by its Hamming distance to its parent. ``edges[i]`` is ``65 * parent + distance`` for
    the edge that leads to node ``i + 1``, so the edges are sorted and a node's children are contiguous.
    """

    fingerprints: np.ndarray
    ids: np.ndarray
    edges: np.ndarray

    @staticmethod
    def build(fingerprints: np.ndarray, ids: np.ndarray) -> "BKTree":
        """Build a tree from one or more fingerprints in insertion order, using one vectorized pass per level."""
        level_rows = [np.zeros(1, np.int64)]
        edges = [np.empty(0, np.int64)]
        pending = np.arange(1, len(fingerprints))
        parent_nodes = parent_rows = np.zeros(len(pending), np.int64)
        while len(pending):
            keys = (_BITS + 1) * parent_nodes + _hamming_distance(
                fingerprints[pending], fingerprints[parent_rows]
            )
            new_edges, first_idx, edge_idx = np.unique(
                keys, return_index=True, return_inverse=True
            )
            node_count = len(fingerprints) - len(pending)
            children = pending[first_idx]
            level_rows.append(children)
            edges.append(new_edges)
            pending = np.delete(pending, first_idx)
            edge_idx = np.delete(edge_idx, first_idx)
            parent_nodes = node_count + edge_idx
            parent_rows = children[edge_idx]
        order = np.concatenate(level_rows)
        return BKTree(fingerprints[order], ids[order], np.concatenate(edges))

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and node ids of all matches within Hamming distance ``radius``.

        For a query at distance ``d`` from a node, the triangle inequality limits the search to edges
        with keys in ``[d - radius, d + radius]``.
        """
        query_idx = np.arange(len(queries))
        nodes = np.zeros(len(queries), np.int64)
        matched_queries = [query_idx[:0]]
        matched_nodes = [nodes[:0]]
        while len(query_idx):
            distances = _hamming_distance(queries[query_idx], self.fingerprints[nodes])
            matched_queries.append(query_idx[distances <= radius])
            matched_nodes.append(nodes[distances <= radius])
            start = np.searchsorted(
                self.edges, (_BITS + 1) * nodes + np.maximum(distances - radius, 0)
            )
            end = np.searchsorted(
                self.edges,
                (_BITS + 1) * nodes + np.minimum(distances + radius, _BITS),
                "right",
            )
            query_idx = np.repeat(query_idx, end - start)
            nodes = concat_ranges(start + 1, end - start)
        return np.concatenate(matched_queries), self.ids[np.concatenate(matched_nodes)]


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
