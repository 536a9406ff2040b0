"""A forest of random-projection trees for maximum inner-product search.

Each tree level has one random direction, and each node splits at the median projection of its
points (Hyvönen et al., 2016). Vectors are augmented with an extra coordinate that equalizes their norms,
which reduces maximum inner-product search to nearest-neighbour search (Bachrach et al., 2014).
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

MIN_SAMPLE_PER_NODE = 8


@dataclass(frozen=True)
class RandomProjectionForest:
    """Complete binary trees of equal depth. A leaf ID is the tree index followed by the leaf's path bits.

    ``directions`` is indexed by tree and level. ``node_cuts`` holds the split thresholds of each tree's
    upper nodes in heap order. Below the depth the sample can support, all nodes in a level share one
    threshold from ``level_cuts``, so the sample size bounds the forest size at any depth.
    """

    max_norm: float
    directions: np.ndarray
    node_cuts: np.ndarray
    level_cuts: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, max_norm: float, trees: int, depth: int, seed: int
    ) -> Self:
        """Fit median-split trees to ``sample``. ``max_norm`` must bound the norm of every vector to be indexed."""
        rng = np.random.default_rng(seed)
        points = _augment_to_unit_norm(sample, max_norm)
        # Differences between random points favour high-variance directions.
        point_pairs = points[rng.integers(len(points), size=(2, trees, depth))]
        directions = (
            point_pairs[0]
            - point_pairs[1]
            + 1e-3 * rng.normal(size=point_pairs[0].shape)
        )
        directions /= np.linalg.norm(directions, axis=-1, keepdims=True)
        projections = directions @ points.T

        fitted_depth = min(depth, (len(points) // MIN_SAMPLE_PER_NODE).bit_length())
        node_cuts = np.zeros((trees, 1 << fitted_depth))
        for tree in range(trees):
            groups = [np.arange(len(points))]
            for level in range(fitted_depth):
                level_projections = projections[tree, level]
                child_groups = []
                for node, indices in enumerate(groups, start=1 << level):
                    lower, upper = np.array_split(
                        indices[level_projections[indices].argsort()], 2
                    )
                    node_cuts[tree, node] = (
                        level_projections[lower[-1]] + level_projections[upper[0]]
                    ) / 2
                    child_groups += [lower, upper]
                groups = child_groups
        return cls(max_norm, directions, node_cuts, np.median(projections, axis=-1))

    @property
    def trees(self) -> int:
        """The number of trees."""
        return self.directions.shape[0]

    @property
    def depth(self) -> int:
        """The number of splits from the root to each leaf."""
        return self.directions.shape[1]

    @property
    def width(self) -> int:
        """The dimensionality of the input vectors."""
        return self.directions.shape[2] - 1

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf ID in every tree for each row of ``vectors``."""
        projections = self.directions @ _augment_to_unit_norm(vectors, self.max_norm).T
        tree_ids = np.arange(self.trees)[:, None]
        nodes = np.ones((len(tree_ids), len(vectors)), np.int64)
        for level in range(self.depth):
            is_fitted_level = 1 << level < self.node_cuts.shape[1]
            thresholds = (
                self.node_cuts[tree_ids, nodes]
                if is_fitted_level
                else self.level_cuts[tree_ids, level]
            )
            nodes = 2 * nodes + (projections[:, level] > thresholds)
        return (nodes + (tree_ids - 1 << self.depth)).T

    def search_order(self, query: np.ndarray) -> Iterator[int]:
        """Yield the leaf IDs of all trees in best-first order.

        A single priority queue holds the unexplored branches of every tree. A branch's cost is the sum
        of the query's distances to the splitting hyperplanes that must be crossed to reach it.
        """
        scaled = query / np.abs(query).max()
        projections = (
            self.directions[..., :-1] @ (scaled / np.linalg.norm(scaled))
        ).tolist()
        depth = self.depth
        num_fitted = self.node_cuts.shape[1]
        queue = [(0.0, tree, 1) for tree in range(self.trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            for level in range(node.bit_length() - 1, depth):
                threshold = (
                    self.node_cuts.item(tree, node)
                    if node < num_fitted
                    else self.level_cuts.item(tree, level)
                )
                margin = projections[tree][level] - threshold
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + abs(margin), tree, node ^ 1))
            yield node + (tree - 1 << depth)


def _augment_to_unit_norm(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
    )
