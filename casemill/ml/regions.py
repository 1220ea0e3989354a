"""A k-d tree that partitions space into axis-aligned regions with roughly equal point counts."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Split(NamedTuple):
    """An internal node that splits one axis at a threshold. Each child is another split or a leaf's region ID."""

    axis: int
    at: float
    below: KdTree
    above: KdTree


KdTree = Split | int
SINGLE_REGION: KdTree = 0


def build_kd_tree(
    points: np.ndarray, min_points: int, region_ids: Iterator[int] | None = None
) -> KdTree:
    """Recursively split near the median of the highest-variance axis, keeping at least ``min_points`` per side."""
    region_ids = region_ids or itertools.count()
    num_points = len(points)
    for axis in np.argsort(-points.var(axis=0)) if num_points >= 2 * min_points else ():
        values = np.sort(points[:, axis])
        split_indices = np.flatnonzero(np.diff(values)) + 1
        split_indices = split_indices[
            (split_indices >= min_points) & (split_indices <= num_points - min_points)
        ]
        if len(split_indices):
            idx = split_indices[np.abs(split_indices - num_points / 2).argmin()]
            threshold = max(
                (values[idx - 1] + values[idx]) / 2,
                np.nextafter(values[idx - 1], np.inf),
            )
            is_below = points[:, axis] < threshold
            children = (
                build_kd_tree(points[mask], min_points, region_ids)
                for mask in (is_below, ~is_below)
            )
            return Split(int(axis), float(threshold), *children)
    return next(region_ids)


def assign_regions(
    tree: KdTree, points: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each non-empty region's ID with the row indices of the points it contains."""
    stack = [(tree, np.arange(len(points)))]
    while stack:
        node, indices = stack.pop()
        if not len(indices):
            continue
        if isinstance(node, int):
            yield node, indices
        else:
            is_below = points[indices, node.axis] < node.at
            stack += [(node.below, indices[is_below]), (node.above, indices[~is_below])]


def find_regions_in_radius(
    tree: KdTree, points: np.ndarray, sq_radii: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each region's ID with the row indices of the points that are outside it but within their search radius.

    ``sq_radii`` holds each point's squared radius. It is read lazily during traversal, so the caller can reduce it
    in place to prune more regions.
    """
    stack = [
        (
            tree,
            np.arange(len(points)),
            np.zeros(points.shape),
            np.zeros(len(points), dtype=bool),
        )
    ]
    while stack:
        node, indices, sq_offsets, is_outside = stack.pop()
        in_radius = sq_offsets.sum(axis=1) < sq_radii[indices]
        if isinstance(node, int):
            if (in_radius & is_outside).any():
                yield node, indices[in_radius & is_outside]
        elif in_radius.any():
            indices = indices[in_radius]
            sq_offsets = sq_offsets[in_radius]
            is_outside = is_outside[in_radius]
            offset = points[indices, node.axis] - node.at
            for child, crosses_split in (
                (node.below, offset >= 0),
                (node.above, offset < 0),
            ):
                child_sq_offsets = sq_offsets.copy()
                child_sq_offsets[crosses_split, node.axis] = offset[crosses_split] ** 2
                stack.append(
                    (child, indices, child_sq_offsets, is_outside | crosses_split)
                )
