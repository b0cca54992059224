"""Cover trees over unit vectors, with dual-tree traversal (Beygelzimer, Kakade and Langford, ICML 2006).

Unit vectors with cosine similarity ``c`` have Euclidean distance ``sqrt(2 - 2c)``. A similarity threshold is therefore
a threshold on a metric, and the triangle inequality bounds all point pairs under two nodes at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Number of nodes compared against all their remaining candidates in one batch.
_TILE_SIZE = 256

# Margin added to each computed radius so that rounding causes neither false negatives nor false positives.
SLACK = 1e-6

# Upper bound on the per-coordinate float32 rounding error of a dot product near any threshold.
_ROUNDING_TOLERANCE = 1e-6

# Number of times the radius is halved below the distance threshold. The final (leaf) level holds single points.
_FINER_LEVELS = 3


class CoverTree(NamedTuple):
    """A cover tree stored as nested levels with halving radii. ``points`` holds the input rows permuted by ``order``.

    Node ``i`` of a level contains ``points[bounds[level][i] : bounds[level][i + 1]]``. The first point is its centre,
    and all its points lie within ``radii[level][i]`` of that centre.
    """

    order: np.ndarray
    points: np.ndarray
    bounds: list[np.ndarray]
    radii: list[np.ndarray]

    def centres(self, level: int, nodes: np.ndarray) -> np.ndarray:
        return self.points[self.bounds[level][nodes]]

    def descendants(
        self, level: int, nodes: np.ndarray, target_level: int = -1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the descendants of ``nodes`` at ``target_level`` and the index of each one's ancestor in ``nodes``."""
        starts, ends = (
            np.searchsorted(self.bounds[target_level], self.bounds[level][nodes + side])
            for side in (0, 1)
        )
        ancestors = np.repeat(np.arange(len(nodes)), ends - starts)
        return (
            np.arange(len(ancestors)) + (ends - np.cumsum(ends - starts))[ancestors],
            ancestors,
        )


class SimilarNodePairs(NamedTuple):
    """Node matches: if ``linked[i, j]``, all points of node ``rows[i]`` are similar to all points of ``columns[j]``."""

    level: int
    rows: np.ndarray
    columns: np.ndarray
    linked: np.ndarray


def distance(cosine: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def build(
    points: np.ndarray, threshold: float, point_radii: np.ndarray | None = None
) -> CoverTree:
    """Build a cover tree over one or more unit vectors, with levels scaled to ``threshold``.

    If ``point_radii`` is given, each point is treated as a ball of that radius.
    """
    reach = float(distance(threshold))
    num_points = len(points)
    point_radii = np.zeros(num_points) if point_radii is None else point_radii
    order = np.arange(num_points)
    bounds = [np.array([0, num_points])]
    for exponent in range(math.floor(math.log2(2 / reach)), -_FINER_LEVELS - 1, -1):
        assignments = np.arange(num_points)
        for start, end in pairwise(bounds[-1].tolist()):
            if end - start > 1:
                assignments[start:end] = start + _assign_centres(
                    points[order[start:end]], reach * 2.0**exponent
                )
        permutation = np.argsort(assignments, kind="stable")
        order = order[permutation]
        bounds.append(
            np.flatnonzero(np.diff(assignments[permutation], prepend=-1, append=-1))
        )

    points = points[order]
    point_radii = point_radii[order]
    radii = []
    for offsets in bounds:
        centre_distances = np.linalg.norm(
            points - np.repeat(points[offsets[:-1]], np.diff(offsets), axis=0), axis=1
        )
        radii.append(
            np.maximum.reduceat(centre_distances + point_radii, offsets[:-1]) + SLACK
        )
    return CoverTree(
        order, points, [*bounds, np.arange(num_points + 1)], [*radii, point_radii]
    )


def _assign_centres(points: np.ndarray, radius: float) -> np.ndarray:
    """Return each point's centre index, greedily making every still-uncovered point a new centre."""
    min_cosine = 1 - radius**2 / 2
    assignments = np.full(len(points), -1)
    uncovered = np.arange(len(points))
    while len(uncovered):
        tile = uncovered[:_TILE_SIZE]
        covers_later = np.triu(points[tile] @ points[tile].T >= min_cosine, 1)
        is_centre = np.ones(len(tile), bool)
        for index in np.flatnonzero(covers_later.any(axis=1)):
            if is_centre[index]:
                is_centre &= ~covers_later[index]
        centres = tile[is_centre]
        covered = points[uncovered] @ points[centres].T >= min_cosine
        assignments[uncovered] = np.where(
            covered.any(axis=1), centres[covered.argmax(axis=1)], -1
        )
        assignments[centres] = centres
        uncovered = uncovered[assignments[uncovered] < 0]
    return assignments


def find_similar_nodes(
    one: CoverTree, other: CoverTree, threshold: float
) -> Iterator[SimilarNodePairs]:
    """Yield node pairs that cover, exactly once, every cross-tree point pair with cosine similarity >= ``threshold``.

    Both trees are traversed together. A node pair is pruned if its minimum possible distance exceeds the distance
    threshold, and emitted without further descent if its maximum possible distance is within it. Points with a
    radius (balls) are emitted if they could contain a similar pair.
    """
    reach = distance(threshold)
    root = np.zeros(1, int)
    stack = [(0, root, root, np.ones((1, 1), bool))]
    while stack:
        level, rows, columns, candidates = stack.pop()
        candidates = candidates & (
            _highest_cosines(one, other, level, rows, columns, reach) >= threshold
        )
        rows, columns, candidates = _drop_unpaired(rows, columns, candidates)
        cosines = one.centres(level, rows) @ other.centres(level, columns).T
        radii = one.radii[level][rows, None] + other.radii[level][columns]
        if level == len(one.bounds) - 1:
            matches = candidates = candidates & (
                cosines + radii * (reach + radii / 2) >= threshold
            )
        else:
            matches = candidates & (distance(cosines) + radii <= reach)
        if matches.any():
            yield SimilarNodePairs(level, *_drop_unpaired(rows, columns, matches))

        rows, columns, candidates = _drop_unpaired(rows, columns, candidates & ~matches)
        if len(rows):
            rows, row_parents = one.descendants(level, rows, level + 1)
            columns, column_parents = other.descendants(level, columns, level + 1)
            candidates = candidates[:, column_parents]
            for start in range(0, len(rows), _TILE_SIZE):
                tile = slice(start, start + _TILE_SIZE)
                stack.append(
                    (level + 1, rows[tile], columns, candidates[row_parents[tile]])
                )


def find_similar_points(
    one: CoverTree, other: CoverTree, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand the results of :func:`find_similar_nodes` into batches of index pairs into each tree's ``points``."""
    for level, rows, columns, linked in find_similar_nodes(one, other, threshold):
        left_points, left_nodes = one.descendants(level, rows)
        right_points, right_nodes = other.descendants(level, columns)
        for start in range(0, len(left_points), _TILE_SIZE):
            left, right = np.nonzero(
                linked[np.ix_(left_nodes[start : start + _TILE_SIZE], right_nodes)]
            )
            yield left_points[start + left], right_points[right]


def _highest_cosines(
    one: CoverTree,
    other: CoverTree,
    level: int,
    rows: np.ndarray,
    columns: np.ndarray,
    reach: float,
) -> np.ndarray:
    """Return the cosine similarities between centres, padded by the node radii for pruning against the threshold.

    For centre distance d and radii a and b, ``d <= reach + a + b`` is equivalent to
    ``cosine + reach * (a + b) + (a + b)**2 / 2 >= threshold``. Appending three coordinates turns the left side into a
    single matrix product. It is computed in float32 for speed, with an extra margin for worst-case rounding error.
    """
    a = one.radii[level][rows]
    b = other.radii[level][columns]
    tolerance = _ROUNDING_TOLERANCE * (one.points.shape[1] + 3)
    left = np.column_stack(
        [
            one.centres(level, rows),
            a,
            reach * a + a * a / 2 + tolerance,
            np.ones_like(a),
        ]
    )
    right = np.column_stack(
        [other.centres(level, columns), b, np.ones_like(b), reach * b + b * b / 2]
    )
    return left.astype(np.float32) @ right.astype(np.float32).T


def _drop_unpaired(
    rows: np.ndarray, columns: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Drop the rows and columns that have no pair in ``mask``."""
    row_mask = mask.any(axis=1)
    column_mask = mask.any(axis=0)
    return rows[row_mask], columns[column_mask], mask[row_mask][:, column_mask]
