"""Burkhard-Keller trees over 64-bit fingerprints, built and searched one level at a time."""

from collections.abc import Iterator

import numpy as np

from quotelytics.llm.arrays import sizes_to_offsets, concat_ranges

_FAN_OUT = 65
_PROBE_BATCH_SIZE = 2048


def build_trees(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one tree per row of ``values`` and return each node's parent index within its row.

    The first value is the root, with parent -1. A node has at most one child at each Hamming
    distance; other values at that distance go into that child's subtree.
    """
    roots = np.repeat(sizes_to_offsets(sizes)[:-1], sizes)
    parents = roots - 1
    pending = np.flatnonzero(np.arange(len(values)) != roots)
    current_nodes = roots[pending]
    while len(pending):
        edges = current_nodes * _FAN_OUT + hamming_distance(
            values[pending], values[current_nodes]
        )
        _, first_indices, inverse = np.unique(
            edges, return_index=True, return_inverse=True
        )
        parents[pending[first_indices]] = current_nodes[first_indices]
        children = pending[first_indices][inverse]
        pending, current_nodes = (
            pending[children != pending],
            children[children != pending],
        )
    return (parents - roots).astype(np.int32)


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise number of differing bits."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


class BKForest:
    """A collection of trees from ``build_trees``, each with a unique integer ID."""

    def __init__(
        self,
        tree_ids: np.ndarray,
        values: np.ndarray,
        parents: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        roots = sizes_to_offsets(sizes)[:-1]
        id_order = np.argsort(tree_ids)
        self._names = tree_ids[id_order]
        self._roots = roots[id_order]
        self._values = values
        children = np.flatnonzero(parents >= 0)
        parent_nodes = (parents + np.repeat(roots, sizes))[children]
        edges = parent_nodes * _FAN_OUT + hamming_distance(
            values[children], values[parent_nodes]
        )
        edge_order = np.argsort(edges)
        self._edges = edges[edge_order]
        self._children = children[edge_order]

    def search(
        self, tree_ids: np.ndarray, probes: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Search each probe's tree and yield batches of (probe, value) pairs within ``radius``.

        By the triangle inequality, only edges whose distance is within ``radius`` of the probe's
        own distance to the node can lead to a match. Probes with an unknown tree ID are skipped.
        """
        tree_indices = np.searchsorted(self._names, tree_ids)
        has_tree = tree_indices < np.searchsorted(self._names, tree_ids, "right")
        probes = probes[has_tree]
        roots = self._roots[tree_indices[has_tree]]
        for start in range(0, len(probes), _PROBE_BATCH_SIZE):
            batch = slice(start, start + _PROBE_BATCH_SIZE)
            yield self._descend(probes[batch], roots[batch], radius)

    def _descend(
        self, probes: np.ndarray, nodes: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        matched_probes, matched_values = [], []
        while len(probes):
            distances = hamming_distance(probes, self._values[nodes])
            matched_probes.append(probes[distances <= radius])
            matched_values.append(self._values[nodes[distances <= radius]])
            min_edges = nodes * _FAN_OUT + np.maximum(distances - radius, 0)
            max_edges = nodes * _FAN_OUT + np.minimum(distances + radius, _FAN_OUT - 1)
            starts = np.searchsorted(self._edges, min_edges)
            counts = np.searchsorted(self._edges, max_edges, "right") - starts
            probes = np.repeat(probes, counts)
            nodes = self._children[concat_ranges(starts, counts)]
        return np.hstack(matched_probes), np.hstack(matched_values)
