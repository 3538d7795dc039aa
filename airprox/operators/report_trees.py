"""Find the nearest earlier report within a single task's data using k-d trees.

Each tree indexes the positions of one group in one time slot. A slot is shorter than the predecessor search window,
so a tree node contains a report in that window if and only if the node's time range overlaps it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from airprox.functions.sphere import EARTH_RADIUS_MILES

_MAX_PAIRS_PER_BATCH = 32_768

# Tolerance in Earth radii. Much larger than any rounding error, so ties are never pruned.
_EPSILON = 1e-13


class _TreeLevel(NamedTuple):
    """The nodes at one depth of all trees.

    A leaf holds one `site`. For an internal node, `half` is the index of its first child in the next level.
    """

    low: np.ndarray
    high: np.ndarray
    first: np.ndarray
    last: np.ndarray
    site: np.ndarray
    half: np.ndarray


def find_nearest_predecessors(
    group_ids: np.ndarray,
    slots: np.ndarray,
    lat: np.ndarray,
    lon: np.ndarray,
    times: np.ndarray,
    query_indices: np.ndarray,
    max_miles: float,
    age_bounds: tuple[np.timedelta64, np.timedelta64],
) -> np.ndarray:
    """Return the index of each query's nearest same-group row within `max_miles` and `age_bounds`, or -1 if none.

    Rows must be sorted by the first five arguments. Ties are broken by lowest time, latitude and longitude.
    """
    unique_times, time_rank = np.unique(times, return_inverse=True)
    min_rank = np.searchsorted(unique_times, unique_times - max(age_bounds))[time_rank]
    max_rank = (
        np.searchsorted(unique_times, unique_times - min(age_bounds), "right")[
            time_rank
        ]
        - 1
    )
    # Offset the time ranks by group so that no search window overlaps another group.
    time_key, window_start, window_end = (
        group_ids * len(unique_times) + ranks
        for ranks in (time_rank, min_rank, max_rank)
    )

    is_site_start = _group_start_mask(group_ids, slots, lat, lon)
    site_starts = np.flatnonzero(is_site_start)
    site_time_key = (np.cumsum(is_site_start) - 1) * len(unique_times) + time_rank
    lat_rad = np.radians(lat)
    lon_rad = np.radians(lon)
    xyz = np.array(
        [
            np.cos(lat_rad) * np.cos(lon_rad),
            np.cos(lat_rad) * np.sin(lon_rad),
            np.sin(lat_rad),
        ]
    )
    tree_ids = (
        np.cumsum(_group_start_mask(group_ids[site_starts], slots[site_starts])) - 1
    )
    levels = list(
        _build_tree_levels(
            xyz[:, site_starts],
            time_key[site_starts],
            np.maximum.reduceat(time_key, site_starts),
            np.bincount(tree_ids),
        )
    )

    no_match = len(unique_times) * len(times)
    best_distance = np.full(len(times), float(max_miles))
    best_key = np.full(len(times), no_match)
    for query_idx, site_idx in _iter_candidate_pairs(
        levels,
        xyz,
        window_start,
        window_end,
        query_indices,
        max_miles / EARTH_RADIUS_MILES,
    ):
        report_idx = np.searchsorted(
            site_time_key, site_idx * len(unique_times) + min_rank[query_idx]
        )
        distance = _miles_between(
            lat[report_idx], lon[report_idx], lat[query_idx], lon[query_idx]
        )
        best_key[query_idx[distance < best_distance[query_idx]]] = no_match
        np.minimum.at(best_distance, query_idx, distance)
        np.minimum.at(
            best_key,
            query_idx,
            np.where(
                distance == best_distance[query_idx],
                time_rank[report_idx] * len(times) + report_idx,
                no_match,
            ),
        )
    return np.where(best_key < no_match, best_key % len(times), -1)[query_indices]


def _group_start_mask(*columns: np.ndarray) -> np.ndarray:
    return np.r_[
        True, np.any([column[1:] != column[:-1] for column in columns], axis=0)
    ]


def _build_tree_levels(
    xyz: np.ndarray, min_time: np.ndarray, max_time: np.ndarray, sizes: np.ndarray
) -> Iterator[_TreeLevel]:
    """Yield tree levels, starting with one root per run of `sizes` sites and splitting nodes on their longest axis."""
    site_idx = np.arange(len(min_time))
    while len(site_idx):
        offsets, is_internal = np.cumsum(sizes) - sizes, sizes > 1
        low, high = (
            ufunc.reduceat(xyz[:, site_idx], offsets, axis=1)
            for ufunc in (np.minimum, np.maximum)
        )
        time_range = np.minimum.reduceat(
            min_time[site_idx], offsets
        ), np.maximum.reduceat(max_time[site_idx], offsets)
        yield _TreeLevel(
            low,
            high,
            *time_range,
            site_idx[offsets],
            np.where(is_internal, 2 * np.cumsum(is_internal) - 2, -1),
        )
        site_idx, sizes = site_idx[np.repeat(is_internal, sizes)], sizes[is_internal]
        node_idx = np.repeat(np.flatnonzero(is_internal), sizes)
        site_idx = site_idx[
            np.lexsort((xyz[(high - low).argmax(axis=0)[node_idx], site_idx], node_idx))
        ]
        sizes = np.column_stack([sizes // 2, sizes - sizes // 2]).ravel()


def _iter_candidate_pairs(
    levels: list[_TreeLevel],
    xyz: np.ndarray,
    window_start: np.ndarray,
    window_end: np.ndarray,
    query_indices: np.ndarray,
    radius: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of (query, site) pairs where the site is in the time window and may be the nearest."""
    first_root = np.searchsorted(levels[0].last, window_start[query_indices])
    root_count = (
        np.searchsorted(levels[0].first, window_end[query_indices], "right")
        - first_root
    )
    stack = [
        (0, query_indices[root_count > i], first_root[root_count > i] + i)
        for i in range(root_count.max(initial=0))
    ]
    upper_bound = np.full(len(window_start), radius)
    while stack:
        depth, query_idx, node_idx = stack.pop()
        if len(query_idx) > _MAX_PAIRS_PER_BATCH:
            stack += [
                (depth, *pairs)
                for pairs in zip(
                    np.array_split(query_idx, 2), np.array_split(node_idx, 2)
                )
            ]
            continue
        level = levels[depth]
        overlaps_window = (level.first[node_idx] <= window_end[query_idx]) & (
            level.last[node_idx] >= window_start[query_idx]
        )
        query_idx, node_idx = query_idx[overlaps_window], node_idx[overlaps_window]
        query_xyz = xyz.take(query_idx, axis=1)
        below = level.low.take(node_idx, axis=1) - query_xyz
        above = query_xyz - level.high.take(node_idx, axis=1)
        np.minimum.at(
            upper_bound, query_idx, np.linalg.norm(np.minimum(below, above), axis=0)
        )
        within_bound = (
            np.linalg.norm(np.maximum(below, above).clip(0), axis=0)
            <= upper_bound[query_idx] + _EPSILON
        )
        query_idx, node_idx = query_idx[within_bound], node_idx[within_bound]
        is_leaf = level.half[node_idx] < 0
        if is_leaf.any():
            yield query_idx[is_leaf], level.site[node_idx[is_leaf]]
        if not is_leaf.all():
            children = level.half[node_idx[~is_leaf], None] + [0, 1]
            stack.append((depth + 1, query_idx[~is_leaf].repeat(2), children.ravel()))


def _miles_between(
    lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray
) -> np.ndarray:
    """Return the haversine distance in miles, using the same sequence of operations as `sphere.miles_between`."""
    lat_term, lon_term = (
        np.sin(np.radians(delta) / 2) ** 2 for delta in (lat2 - lat1, lon2 - lon1)
    )
    haversine = (
        lat_term + np.cos(np.radians(lat1)) * np.cos(np.radians(lat2)) * lon_term
    )
    return 2 * EARTH_RADIUS_MILES * np.arcsin(np.sqrt(haversine).clip(max=1))
