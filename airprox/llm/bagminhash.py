"""Task-local BagMinHash signatures (Ertl, 2018) and exact weighted Jaccard similarity for bags of word shingles.

Each unit of an element's weight is a level with a unit-rate Poisson process, whose points are assigned to random
signature components. Each component stores its minimum arrival time. That point is equally likely to come from any
level in either of two bags, so their components match with probability sum(min weight) / sum(max weight).

To avoid iterating over every level, a single process represents an octave (a power-of-two range) of levels. It is
bisected only while its first arrival is within the time horizon and some of its levels lie within the weight.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airprox.llm.arrays import (
    GOLDEN_GAMMA,
    RollingHash,
    sizes_to_offsets,
    flatten_bytes,
    iter_group_indices,
    mix64,
    dictionary_encode,
    sizes_to_group_ids,
    concat_ranges,
    find_run_offsets,
)
from airprox.llm.words import word_spans


@dataclass(frozen=True)
class Bags:
    """Non-empty multisets. Bag `i` has distinct `elements[bounds[i]:bounds[i + 1]]` with positive integer `weights`."""

    elements: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_shingles(cls, texts: pa.Array, shingle_size: int) -> Bags:
        """Hash each text's lowercased word shingles to 64 bits. A text shorter than `shingle_size` is one shingle."""
        data, byte_offsets = flatten_bytes(pc.utf8_lower(texts))
        starts, stops = word_spans(data, byte_offsets)
        word_offsets = np.searchsorted(starts, byte_offsets)
        counts = np.maximum(np.diff(word_offsets) - shingle_size + 1, 1)
        text_ids = sizes_to_group_ids(counts)
        first_word = concat_ranges(word_offsets[:-1], counts)
        hasher = RollingHash(mix64(RollingHash(data)(starts, stops)))
        shingles = hasher(
            first_word,
            np.minimum(first_word + shingle_size, word_offsets[1:][text_ids]),
        )
        text_offsets = sizes_to_offsets(counts)
        for text_shingles in np.split(shingles, text_offsets[1:-1]):
            text_shingles.sort()
        run_offsets = find_run_offsets(text_ids, shingles)
        return cls(
            shingles[run_offsets[:-1]],
            np.diff(run_offsets),
            np.searchsorted(run_offsets, text_offsets),
        )

    @property
    def totals(self) -> np.ndarray:
        return np.diff(sizes_to_offsets(self.weights)[self.bounds])

    def similarities(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the exact weighted Jaccard similarity of each pair of bags."""
        dictionary, codes = dictionary_encode(self.elements)
        sizes, totals = np.diff(self.bounds), self.totals
        left_weights = np.zeros(len(dictionary), np.int64)
        intersection = np.zeros(len(left), np.int64)
        for bag_id, pair_indices in iter_group_indices(left):
            left_slice = slice(*self.bounds[bag_id : bag_id + 2])
            right_bags = right[pair_indices]
            right_indices = concat_ranges(self.bounds[right_bags], sizes[right_bags])
            left_weights[codes[left_slice]] = self.weights[left_slice]
            min_weights = np.minimum(
                left_weights[codes[right_indices]], self.weights[right_indices]
            )
            left_weights[codes[left_slice]] = 0
            intersection[pair_indices] = np.add.reduceat(
                min_weights, sizes_to_offsets(sizes[right_bags])[:-1]
            )
        return intersection / (totals[left] + totals[right] - intersection)


def compute_signatures(bags: Bags, signature_size: int) -> np.ndarray:
    """Return each bag's minimum arrival time for each of `signature_size` components.

    Points are sampled up to a time horizon that usually fills every component. Bags with an empty component are
    retried with a larger horizon.
    """
    signatures = np.full((len(bags.bounds) - 1, signature_size), np.inf)
    horizon = signature_size * (np.log(signature_size) + 2) / bags.totals
    bag_sizes = np.diff(bags.bounds)
    pending = np.arange(len(signatures))
    while len(pending):
        indices = concat_ranges(bags.bounds[pending], bag_sizes[pending])
        bag_ids = np.repeat(pending, bag_sizes[pending])
        element_idx, seed, time = _find_levels_before_horizon(
            bags.elements[indices], bags.weights[indices], horizon[bag_ids]
        )
        _record_points(signatures, bag_ids[element_idx], seed, time, horizon)
        pending = pending[np.isinf(signatures[pending]).any(axis=1)]
        horizon *= 1.5
    return signatures


def _random_draw(seed: np.ndarray, index: np.ndarray | int) -> np.ndarray:
    """Return the value at `index` in each seed's pseudorandom stream."""
    return mix64(seed + GOLDEN_GAMMA * np.atleast_1d(index).astype(np.uint64))


def _to_exponential(draws: np.ndarray) -> np.ndarray:
    return -np.log(((draws >> 11).view(np.int64) + 1) * 2.0**-53)


def _find_levels_before_horizon(
    elements: np.ndarray, weights: np.ndarray, horizon: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the element index, seed and first arrival time of each level within both the weight and the horizon."""
    num_octaves = np.frexp(weights - 1)[1] + 1
    element_idx = sizes_to_group_ids(num_octaves)
    octave = concat_ranges(0, num_octaves)
    lower_bound = (1 << octave) >> 1
    width = np.maximum(lower_bound, 1)
    seed = _random_draw(elements[element_idx], octave + 1)
    time, levels = _to_exponential(seed) / width, []
    while len(element_idx):
        in_range = (time <= horizon[element_idx]) & (lower_bound < weights[element_idx])
        leaves = np.flatnonzero(in_range & (width == 1))
        to_split = np.flatnonzero(in_range & (width > 1))
        levels.append((element_idx[leaves], seed[leaves], time[leaves]))
        element_idx = element_idx[to_split]
        lower_bound = lower_bound[to_split]
        half_width = width[to_split] // 2
        seed = seed[to_split]
        time = time[to_split]

        # Each half is equally likely to inherit the first point. The other half's first point arrives later.
        is_upper = (seed & 1).astype(bool)
        child_seed = _random_draw(seed, 1)
        sibling_seed = _random_draw(seed, 2)
        element_idx = np.tile(element_idx, 2)
        width = np.tile(half_width, 2)
        seed = np.concatenate([child_seed, sibling_seed])
        lower_bound = np.concatenate(
            [lower_bound + half_width * is_upper, lower_bound + half_width * ~is_upper]
        )
        time = np.concatenate([time, time + _to_exponential(sibling_seed) / half_width])
    return tuple(map(np.concatenate, zip(*levels)))


def _record_points(
    signatures: np.ndarray,
    bag_ids: np.ndarray,
    seed: np.ndarray,
    time: np.ndarray,
    horizon: np.ndarray,
) -> None:
    """Update `signatures` in place with each level's points up to its bag's horizon.

    The batch size grows so that small bags need few iterations.
    """
    signature_size, num_drawn = signatures.shape[1], 0
    while len(bag_ids):
        batch_size = 1 + num_drawn // 3
        draws = _random_draw(
            seed, np.arange(num_drawn + 1, num_drawn + batch_size + 1)[:, None]
        )
        times = np.vstack([time, _to_exponential(draws)])
        for step in range(batch_size):
            times[step + 1] += times[step]
        component = ((draws & 0xFFFFFF) * signature_size >> 24).view(np.int64)
        points = np.where(times[:-1] <= horizon[bag_ids], times[:-1], np.inf)
        np.minimum.at(
            signatures.reshape(-1),
            (bag_ids * signature_size + component).ravel(),
            points.ravel(),
        )
        active = np.flatnonzero(times[-1] <= horizon[bag_ids])
        bag_ids = bag_ids[active]
        seed = seed[active]
        time = times[-1, active]
        num_drawn = num_drawn + batch_size


def compute_sketches(bags: Bags, signature_size: int) -> np.ndarray:
    """Return signatures with each component hashed to one byte. Different components collide with probability 1/256."""
    return (
        mix64(compute_signatures(bags, signature_size).view(np.uint64)) >> 56
    ).astype(np.uint8)
