"""A forest of random-projection spill trees (Liu et al., 2004; Dasgupta and Sinha, 2013).

Each node splits its unit vectors by the sign of their projection onto a random direction. Vectors
within ``spill`` of the split go to both children. Directions are derived from a seed, so any task
can route any vector without a stored index, and the probability that a pair shares a leaf is known
in advance for any dataset.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

# Nodes on the same level share this many directions, which keeps deep trees cheap to generate.
_DIRECTIONS_PER_LEVEL = 61


@dataclass(frozen=True)
class Forest:
    trees: int
    depth: int
    spill: float
    seed: int

    @classmethod
    def sized(
        cls,
        n_vectors: int,
        leaf_size: int,
        cosine: float,
        recall: float,
        spill: float,
        seed: int,
    ) -> "Forest":
        """Create a forest with enough depth for ``leaf_size`` and enough trees for ``recall``.

        The recall target applies to pairs with similarity ``cosine``; closer pairs have higher
        recall.
        """
        normal = NormalDist()
        n_leaves = max(n_vectors / leaf_size, 1)
        depth = math.ceil(math.log(n_leaves) / -math.log(normal.cdf(spill)))
        # The difference between a pair's projections is normal, with standard deviation equal to
        # their distance. A split separates the pair only if the whole overlap lies between them.
        distance = max(math.sqrt(2 - 2 * cosine), 1e-9)
        z_score = 2 * spill / distance
        expected_excess = (
            2 * distance * (normal.pdf(z_score) - z_score * normal.cdf(-z_score))
        )
        separation_prob = expected_excess * normal.pdf(0) / math.sqrt((1 + cosine) / 2)
        miss_prob = 1 - (1 - separation_prob) ** depth
        n_trees = (
            math.ceil(math.log(1 - recall) / math.log(miss_prob))
            if miss_prob > 0
            else 1
        )
        return cls(n_trees, depth, spill, seed)

    def route(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the leaf ids of all vectors, flattened in row order, and the count per vector."""
        all_rows, all_leaves = [], []
        for tree in range(self.trees):
            rng = np.random.default_rng([self.seed, tree])
            rows = np.arange(len(unit_vectors))
            nodes = np.full(len(unit_vectors), tree)
            for _ in range(self.depth):
                directions = rng.standard_normal(
                    (_DIRECTIONS_PER_LEVEL, unit_vectors.shape[1])
                )
                projections = np.vecdot(
                    unit_vectors[rows], directions[nodes % _DIRECTIONS_PER_LEVEL]
                )
                left = projections < self.spill
                right = projections >= -self.spill
                rows = np.concatenate([rows[left], rows[right]])
                nodes = np.concatenate([2 * nodes[left], 2 * nodes[right] + 1])
            all_rows.append(rows)
            all_leaves.append(nodes)
        rows = np.concatenate(all_rows)
        leaves = np.concatenate(all_leaves)
        return leaves[np.argsort(rows, kind="stable")], np.bincount(rows)
