"""Task-local cover trees of unit vectors, with a dual-tree traversal that finds all close pairs between two trees.

Each node has a centre and a radius that covers all its points. Its children cover those points with half the radius,
and their centres are more than half the radius apart. The first child shares its parent's centre. Distances are chord
distances, `sqrt(2 - 2 * cosine)`.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from airprox.llm.arrays import iter_group_indices, find_run_offsets

# Exceeds the rounding error of a chord distance. Bounds are relaxed by it so borderline pairs use their own cosine.
TOLERANCE = 1e-6
PAIRS_PER_BATCH = 1 << 19


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


@dataclass(frozen=True)
class CoverTree:
    """A cover tree rooted at node 0. Each node holds `points[start:stop]`, centre first. Leaves have radius 0."""

    points: np.ndarray
    labels: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    radius: np.ndarray
    child_bounds: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, labels: np.ndarray) -> CoverTree:
        """Build a tree from `points`. `labels` has one row per point and is reordered to match."""
        order = np.arange(len(points))
        spans = [(0, len(points))]
        radii = []
        child_bounds = [1]
        for start, stop in spans:
            radius = 0.0
            if stop - start > 1:
                node_points = points[order[start:stop]]
                radius = max(
                    np.linalg.norm(node_points - node_points[0], axis=1).max(),
                    TOLERANCE,
                )
                assignments = (
                    _assign_covering_centres(node_points, radius / 2)
                    if radius > TOLERANCE
                    else np.arange(len(node_points))
                )
                sort_indices = np.argsort(assignments, kind="stable")
                order[start:stop] = order[start:stop][sort_indices]
                offsets = (start + find_run_offsets(assignments[sort_indices])).tolist()
                spans += zip(offsets[:-1], offsets[1:])
            radii.append(radius)
            child_bounds.append(len(spans))
        return cls(
            points[order],
            labels[order],
            *np.array(spans).T,
            np.array(radii),
            np.array(child_bounds),
        )

    def to_bytes(self) -> bytes:
        np.savez(buffer := io.BytesIO(), **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> CoverTree:
        return cls(**np.load(io.BytesIO(data)))


def _assign_covering_centres(points: np.ndarray, radius: float) -> np.ndarray:
    """Greedily assign each point to a centre within `radius`. An uncovered point becomes a new centre."""
    assignments = np.full(len(points), -1)
    min_cosine = 1 - radius**2 / 2
    for i in range(len(points)):
        if assignments[i] < 0:
            remaining = assignments[i:]
            remaining[(remaining < 0) & (points[i:] @ points[i] >= min_cosine)] = i
            assignments[i] = i
    return assignments


def find_close_node_pairs(
    left_tree: CoverTree, right_tree: CoverTree, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield node pairs whose point pairs all meet `min_cosine`, covering each matching point pair exactly once.

    A node pair is pruned if its distance lower bound exceeds the threshold, and accepted if its upper bound is within
    it. Otherwise the node with the larger radius is expanded into its children.
    """
    max_distance = chord_distance(min_cosine)
    root = np.zeros(1, np.int64)
    stack = [iter([(root, root, left_tree.points[:1] @ right_tree.points[0])])]
    while stack:
        if (batch := next(stack[-1], None)) is None:
            stack.pop()
            continue
        left, right, cosine = batch
        distance = chord_distance(cosine)
        radius_sum = left_tree.radius[left] + right_tree.radius[right]
        is_close = np.where(
            radius_sum == 0,
            cosine >= min_cosine,
            distance + radius_sum + TOLERANCE <= max_distance,
        )
        if is_close.any():
            yield left[is_close], right[is_close]
        needs_split = (
            ~is_close
            & (radius_sum > 0)
            & (distance <= max_distance + radius_sum + TOLERANCE)
        )
        split_left = needs_split & (left_tree.radius[left] >= right_tree.radius[right])
        split_right = needs_split & ~split_left
        stack.append(
            _descend(
                left_tree, left[split_left], right_tree, right[split_left], max_distance
            )
        )
        swapped = _descend(
            right_tree, right[split_right], left_tree, left[split_right], max_distance
        )
        stack.append(
            (other_node, child, cosine) for child, other_node, cosine in swapped
        )


def _descend(
    tree: CoverTree,
    nodes: np.ndarray,
    other_tree: CoverTree,
    other_nodes: np.ndarray,
    max_distance: float,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Expand `nodes` into bounded batches of (child, other node, cosine), pruning pairs that cannot match."""
    candidates, count = [], 0
    for node, indices in iter_group_indices(nodes):
        children = np.arange(*tree.child_bounds[node : node + 2])
        centres = tree.points[tree.start[children]]
        max_radius = tree.radius[children].max()
        for chunk in np.array_split(
            other_nodes[indices], 1 + len(indices) * len(children) // PAIRS_PER_BATCH
        ):
            cosines = other_tree.points[other_tree.start[chunk]] @ centres.T
            pruning_bound = (
                max_distance + max_radius + other_tree.radius[chunk, None] + TOLERANCE
            )
            other_idx, child_idx = np.divmod(
                np.flatnonzero(cosines >= 1 - pruning_bound**2 / 2), len(children)
            )
            candidates.append(
                (children[child_idx], chunk[other_idx], cosines[other_idx, child_idx])
            )
            if (count := count + len(child_idx)) >= PAIRS_PER_BATCH:
                yield tuple(map(np.concatenate, zip(*candidates)))
                candidates, count = [], 0
    if candidates:
        yield tuple(map(np.concatenate, zip(*candidates)))
