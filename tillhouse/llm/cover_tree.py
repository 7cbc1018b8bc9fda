"""Cover tree over the unit vectors of one cell, with dual-tree traversal for similarity search."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Distances are derived from dot products, so bounds need a tolerance for rounding error.
DISTANCE_TOLERANCE = 1e-6


def cosine_to_distance(cosine: float) -> float:
    """Convert a minimum cosine similarity to a maximum Euclidean distance between unit vectors."""
    return math.sqrt(2 - 2 * cosine) + DISTANCE_TOLERANCE


def halving_radii(reach: float) -> Iterator[float]:
    """Yield the radius of each tree level, halving from 1.0 down to the pruning cutoff."""
    radius = 1.0
    while radius > max(reach / 2, 2**-8):
        yield radius
        radius /= 2


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize rows to unit length in double precision, rescaling first to avoid overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise Euclidean distances between two sets of unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * (left @ right.T), 0))


def assign_centres(within_radius: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Greedily assign each point to a centre that covers it, trying ``seeds`` as centres first.

    Only uncovered points become centres, so centres are separated by at least the covering radius.
    """
    centres = np.full(len(within_radius), -1)
    for point in [*seeds.tolist(), *range(len(within_radius))]:
        if centres[point] < 0:
            centres[within_radius[point] & (centres < 0)] = point
            centres[point] = point
    return centres


@dataclass(frozen=True)
class Level:
    """One tree level, storing each node's centre point, covering radius and parent."""

    centres: np.ndarray
    radii: np.ndarray
    parents: np.ndarray

    def children_of(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the children of sorted ``nodes`` and each child's parent index in ``nodes``."""
        children = np.flatnonzero(np.isin(self.parents, nodes))
        return children, np.searchsorted(nodes, self.parents[children])


class CoverTree:
    """Cover tree with nested levels of halving radius. The leaf level contains every point."""

    def __init__(self, points: np.ndarray, reach: float):
        self.points, self.levels = points, []
        dists = distances(points, points)
        point_ids = np.arange(len(points))
        centres = point_ids[:1]
        nodes = np.zeros(len(points), np.int64)
        for radius in halving_radii(reach):
            assignments = assign_centres(
                (dists <= radius) & (nodes[:, None] == nodes), centres
            )
            centres, child_nodes = np.unique(assignments, return_inverse=True)
            radii = np.zeros(len(centres))
            np.maximum.at(radii, child_nodes, dists[assignments, point_ids])
            self.levels.append(Level(centres, radii, nodes[centres]))
            nodes = child_nodes
        self.levels.append(Level(point_ids, np.zeros(len(points)), nodes))

    def pairs_with(self, other: CoverTree, cosine: float) -> tuple[np.ndarray, ...]:
        """Return indices in this tree, indices in ``other`` and similarities of matching pairs.

        A pair matches if its similarity is at least ``cosine``. Both trees are traversed level by
        level. A node pair and its descendants are pruned when the distance between the centres
        exceeds the sum of both covering radii and the search radius.
        """
        reach = cosine_to_distance(cosine)
        left = right = np.zeros(1, np.int64)
        candidates = np.ones((1, 1), bool)
        for level, other_level in zip(self.levels, other.levels, strict=True):
            (left, rows), (right, cols) = level.children_of(
                left
            ), other_level.children_of(right)
            dists = distances(
                self.points[level.centres[left]],
                other.points[other_level.centres[right]],
            )
            in_range = (
                dists <= reach + level.radii[left, None] + other_level.radii[right]
            )
            candidates = candidates[rows][:, cols] & in_range
            rows = candidates.any(axis=1)
            cols = candidates.any(axis=0)
            left = left[rows]
            right = right[cols]
            candidates = candidates[rows][:, cols]
        cosines = self.points[left] @ other.points[right].T
        rows, cols = np.nonzero(candidates & (cosines >= cosine))
        return left[rows], right[cols], cosines[rows, cols]
