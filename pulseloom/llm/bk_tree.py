"""Batched BK-trees (Burkhard and Keller, 1973) over 64-bit fingerprints.

A node's children are keyed by their Hamming distance to it. By the triangle inequality, a search
with radius ``r`` for a query at distance ``d`` from a node only needs to follow edges ``d - r`` to
``d + r``. Both construction and search are vectorized, processing one tree level per iteration.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from pulseloom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    slices_by_weight,
)

_MAX_FRONTIER = 1_000_000
# Edges are encoded as ``parent * _EDGE_SPAN + distance``. The span is large enough for any radius.
_EDGE_SPAN = 256


def hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)


@dataclass(frozen=True)
class BkTrees:
    """Concatenated trees, each stored root first, with ``parents`` as offsets from that root."""

    nodes: np.ndarray
    parents: np.ndarray
    sizes: np.ndarray

    @classmethod
    def build(cls, nodes: np.ndarray, sizes: np.ndarray) -> "BkTrees":
        roots = lengths_to_offsets(sizes)[lengths_to_segment_ids(sizes)]
        parents = roots.copy()
        pending = np.flatnonzero(roots != np.arange(len(nodes)))
        while len(pending):
            parent_ids = parents[pending]
            edges = parent_ids * _EDGE_SPAN + hamming_distance(
                nodes[pending], nodes[parent_ids]
            )
            _, first_indices, inverse = np.unique(
                edges, return_index=True, return_inverse=True
            )
            children = pending[first_indices][inverse]
            pending, children = (
                pending[children != pending],
                children[children != pending],
            )
            parents[pending] = children
        return cls(nodes, (parents - roots).astype(np.int32), sizes)

    def search(
        self, queries: np.ndarray, tree_ids: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query, node) pairs within ``radius`` in each query's tree."""
        roots = lengths_to_offsets(self.sizes)
        parents = self.parents + roots[lengths_to_segment_ids(self.sizes)]
        children = np.flatnonzero(parents != np.arange(len(parents)))
        edges = (
            parents * _EDGE_SPAN + hamming_distance(self.nodes, self.nodes[parents])
        )[children]
        children = children[np.argsort(edges)]
        edges = np.sort(edges)

        for batch in slices_by_weight(self.sizes[tree_ids], _MAX_FRONTIER):
            active_queries = queries[batch]
            frontier = roots[tree_ids[batch]]
            hits = []
            while len(frontier):
                distance = hamming_distance(active_queries, self.nodes[frontier])
                hits.append(
                    np.stack([active_queries, self.nodes[frontier]])[
                        :, distance <= radius
                    ]
                )
                centre = frontier * _EDGE_SPAN + distance
                starts = edges.searchsorted(centre - radius)
                counts = edges.searchsorted(centre + radius, "right") - starts
                active_queries = np.repeat(active_queries, counts)
                frontier = children[concat_ranges(starts, counts)]
            yield tuple(np.concatenate(hits, axis=1))
