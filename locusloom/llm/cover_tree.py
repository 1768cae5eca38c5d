"""Cover trees and dual-tree traversal for one cell of unit vectors (Beygelzimer, Kakade and Langford 2006)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from locusloom.llm.ragged import cross_join_ranges, slice_by_size

# Covering radius of each level. Below the last level, every vector is a leaf node.
SCALES = 2.0 ** -np.arange(-1, 5)

# Keeps the bounds valid under floating-point error. Not applied when comparing two individual vectors.
DISTANCE_TOLERANCE = 1e-6

# Minimum number of pairs at which a matrix product or slice is faster than per-pair processing.
_BULK_PAIRS = 256


def cosine_to_distance(min_cosine: float) -> float:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return math.sqrt(2 - 2 * min_cosine)


def farthest_first_traversal(vectors: np.ndarray, n_centres: int) -> np.ndarray:
    """Return centre indices, starting at the first vector and greedily adding the farthest from those selected.

    Every prefix of the result is an epsilon-net.
    """
    centres = [0]
    min_distances = np.full(len(vectors), np.inf)
    while len(centres) < min(n_centres, len(vectors)):
        min_distances = np.minimum(
            min_distances, np.linalg.norm(vectors - vectors[centres[-1]], axis=1)
        )
        min_distances[centres[-1]] = -1
        centres.append(min_distances.argmax())
    return np.array(centres)


def _build_epsilon_net(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Assign each vector the index of a centre within ``radius``.

    Centres are more than ``radius`` apart, and the first vector is always a centre.
    """
    centres = np.full(len(vectors), -1)
    for index in range(len(vectors)):
        if centres[index] < 0:
            remaining = centres[index:]
            remaining[
                (vectors[index:] @ vectors[index] >= 1 - radius**2 / 2)
                & (remaining < 0)
            ] = index
    return centres


@dataclass(frozen=True)
class CoverTree:
    """A cover tree stored as vectors in depth-first order.

    Each node is a contiguous range that starts with its centre, which is also the centre of its first child.
    ``radii[level, i]`` is the distance from vector ``i`` to the farthest vector in the node centred on it, or -1 if
    ``i`` is not a centre at that level.
    """

    vectors: np.ndarray
    radii: np.ndarray

    @staticmethod
    def build(vectors: np.ndarray) -> tuple["CoverTree", np.ndarray]:
        """Build a tree and return it with the permutation applied to the vectors."""
        order = np.arange(len(vectors))
        bounds = np.array([0, len(vectors)])
        radii = np.full((len(SCALES) + 1, len(vectors)), -1.0)
        for level, scale in enumerate(SCALES):
            centres = np.arange(len(vectors))
            for node in np.flatnonzero(np.diff(bounds) > 1):
                members = slice(bounds[node], bounds[node + 1])
                centres[members] = members.start + _build_epsilon_net(
                    vectors[order[members]], scale + DISTANCE_TOLERANCE
                )
            distances = np.linalg.norm(vectors[order] - vectors[order[centres]], axis=1)
            sort_order = np.argsort(centres, kind="stable")
            order = order[sort_order]
            bounds = np.flatnonzero(np.diff(centres[sort_order], prepend=-1, append=-1))
            radii[level, bounds[:-1]] = np.maximum.reduceat(
                distances[sort_order], bounds[:-1]
            )
        radii[-1] = 0
        return CoverTree(vectors[order], radii), order


class _TreeLevel:
    """The nodes at one tree level, precomputed for comparison with another tree."""

    def __init__(self, tree: CoverTree, depth: int, max_distance: float, is_left: bool):
        self.starts = np.flatnonzero(tree.radii[depth] >= 0)
        self.sizes = np.diff(self.starts, append=len(tree.vectors))
        self.centres = tree.vectors[self.starts]
        self.radii = tree.radii[depth, self.starts] + DISTANCE_TOLERANCE * (
            self.sizes > 1
        )
        first_children = np.flatnonzero(tree.radii[depth - 1, self.starts] >= 0)
        self.families = first_children, np.diff(first_children, append=len(self.starts))
        # With these columns appended, a dot product is 1 + ((max_distance + both radii)^2 - distance^2) / 2.
        padded_radii = self.radii + max_distance / 2
        ones = np.ones(len(self.starts))
        extra_columns = (
            (padded_radii**2 / 2, ones) if is_left else (ones, padded_radii**2 / 2)
        )
        self.balls = np.column_stack([self.centres, padded_radii, *extra_columns])


def _iter_candidate_child_pairs(
    left: _TreeLevel, right: _TreeLevel, parents: tuple[np.ndarray, ...]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Expand parent pairs into child pairs, prune them by covering radius and yield the rest in bounded batches."""
    bounds = np.array(
        [
            bound[nodes]
            for side, nodes in zip((left, right), parents)
            for bound in side.families
        ]
    )
    n_pairs = bounds[1] * bounds[3]
    for left_start, left_count, right_start, right_count in bounds[
        :, n_pairs >= _BULK_PAIRS
    ].T:
        right_balls = right.balls[right_start : right_start + right_count].T
        for rows in slice_by_size(np.full(left_count, right_count), 1 << 19):
            candidates = np.flatnonzero(
                left.balls[left_start + rows.start : left_start + rows.stop]
                @ right_balls
                >= 1
            )
            yield left_start + rows.start + candidates // right_count, right_start + candidates % right_count
    small_blocks = np.flatnonzero(n_pairs < _BULK_PAIRS)
    for batch in slice_by_size(n_pairs[small_blocks], 1 << 12):
        i, j = cross_join_ranges(*bounds[:, small_blocks[batch]])
        candidates = np.einsum("ij,ij->i", left.balls[i], right.balls[j]) >= 1
        yield i[candidates], j[candidates]


def find_similar_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> np.ndarray:
    """Return a boolean matrix marking the (left, right) vector pairs with cosine similarity >= ``min_cosine``.

    Uses a dual-tree traversal. A node pair is pruned when its centres are too far apart for any of its vector
    pairs to match, and accepted in bulk when they are so close that all must match.
    """
    matches = np.zeros((len(left.vectors), len(right.vectors)), bool)
    max_distance = cosine_to_distance(min_cosine)
    level_cache = {}

    def traverse(depth: int, parents: tuple[np.ndarray, ...]) -> None:
        if depth not in level_cache:
            level_cache[depth] = _TreeLevel(
                left, depth, max_distance, True
            ), _TreeLevel(right, depth, max_distance, False)
        left_level, right_level = level_cache[depth]
        for i, j in _iter_candidate_child_pairs(left_level, right_level, parents):
            n_pairs = left_level.sizes[i] * right_level.sizes[j]
            unresolved = n_pairs > 1
            matches[
                left_level.starts[i[~unresolved]], right_level.starts[j[~unresolved]]
            ] = True
            for pair in np.flatnonzero(n_pairs >= _BULK_PAIRS):
                a, b = i[pair], j[pair]
                if (
                    np.linalg.norm(left_level.centres[a] - right_level.centres[b])
                    + left_level.radii[a]
                    + right_level.radii[b]
                    <= max_distance
                ):
                    matches[left_level.starts[a] :, right_level.starts[b] :][
                        : left_level.sizes[a], : right_level.sizes[b]
                    ] = True
                    unresolved[pair] = False
            if unresolved.any():
                traverse(depth + 1, (i[unresolved], j[unresolved]))

    traverse(1, (np.zeros(1, int), np.zeros(1, int)))
    return matches
