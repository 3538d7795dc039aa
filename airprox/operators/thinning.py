"""Simplify polylines to at most twice the minimum point count for a given tolerance, using Arrow batches.

Douglas-Peucker is vectorized over all lines in a batch, but does not bound the output size. Its result is accepted
where the bends it found prove that the bound holds. All other lines fall back to a shortest-path search over the
graph of valid shortcuts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_ITERATIONS = 100
_LOOK_AHEAD = 64
_CHECKS_PER_STEP = 1 << 18
_DIRECTIONS = np.exp(1j * np.pi * np.arange(4) / 4)[:, None]


def simplify_line(
    rows: DataFrame, line_col: str, tolerance: float, min_points: int = 2
) -> Column:
    """Simplify the polyline in `line_col`, a non-empty array of structs with `longitude` and `latitude`.

    Keeps both endpoints and at least `min_points` points in total. Each dropped point is within `tolerance` degrees
    of the segment between the surrounding kept points. If the structs have `seconds`, the tolerance applies to the
    position linearly interpolated at the point's time, and both endpoints of an antimeridian crossing are kept.
    """

    def simplify_batch(lines: pa.Array) -> pa.Array:
        points = lines.flatten()
        offsets = np.asarray(lines.offsets) - lines.offsets[0].as_py()
        coords = np.asarray(points.field("longitude")) + 1j * np.asarray(
            points.field("latitude")
        )
        seconds = (
            np.asarray(points.field("seconds"))
            if "seconds" in points.type.names
            else None
        )
        kept_indices = np.flatnonzero(
            _PolylineBatch(coords, seconds, tolerance).kept(
                offsets[:-1], offsets[1:] - 1, min_points
            )
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(kept_indices, offsets), points.take(kept_indices)
        )

    return F.arrow_udf(simplify_batch, rows.schema.toNullable()[line_col].dataType)(
        line_col
    )


@dataclass(frozen=True)
class _PolylineBatch:
    """The concatenated points of a batch of polylines, with coordinates stored as complex numbers."""

    place: np.ndarray
    seconds: np.ndarray | None
    tolerance: float

    def kept(
        self, line_starts: np.ndarray, line_ends: np.ndarray, min_points: int
    ) -> np.ndarray:
        keep_mask = np.zeros(len(self.place), bool)
        keep_mask[line_starts] = keep_mask[line_ends] = True
        if self.seconds is not None:
            interior = np.flatnonzero(~keep_mask)
            keep_mask[interior[self._is_bent(interior - 1, interior, interior + 1)]] = (
                True
            )
            antimeridian_crossings = np.flatnonzero(
                np.abs(np.diff(self.place.real)) > 180
            )
            keep_mask[antimeridian_crossings] = keep_mask[
                antimeridian_crossings + 1
            ] = True

        # Any valid simplification includes these points, so the sections between them can be solved independently.
        required_indices = np.flatnonzero(keep_mask)
        self._split_until_close(keep_mask)
        for i in range(1, min_points - 1):
            needs_more_points = np.add.reduceat(keep_mask, line_starts) < min_points
            keep_mask[
                (line_starts + (line_ends - line_starts) * i // (min_points - 1))[
                    needs_more_points
                ]
            ] = True
        self._split_until_close(keep_mask)
        for section in np.flatnonzero(
            ~self._is_proven(np.flatnonzero(keep_mask), required_indices, min_points)
        ):
            start = required_indices[section]
            end = required_indices[section + 1]
            keep_mask[start:end] = False
            keep_mask[self._fewest(start, end, min_points)] = True
        return keep_mask

    def _error(
        self, start: np.ndarray, point: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        segment = self.place[end] - self.place[start]
        offset = self.place[point] - self.place[start]
        if self.seconds is None:
            fraction = np.clip(
                (offset * segment.conj()).real
                / np.maximum(np.abs(segment) ** 2, 1e-300),
                0,
                1,
            )
        else:
            fraction = (self.seconds[point] - self.seconds[start]) / (
                self.seconds[end] - self.seconds[start]
            )
        return np.abs(offset - fraction * segment)

    def _is_bent(
        self, start: np.ndarray, point: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        """Check whether no shortcut is within tolerance of all three points, so an intermediate point must be kept."""
        deviation = self._error(start, point, end)
        if self.seconds is None:
            deviation = np.minimum(
                deviation,
                np.minimum(
                    self._error(point, start, end), self._error(start, end, point)
                ),
            )
        return deviation > 2 * self.tolerance

    def _split_until_close(self, keep_mask: np.ndarray) -> None:
        """Run Douglas-Peucker on all lines at once, splitting sections at their farthest point until within tolerance.

        A zigzag would need one iteration per point, so points still undecided after `_MAX_ITERATIONS` are kept
        and left to the shortest-path search.
        """
        undecided = np.flatnonzero(~keep_mask)
        for _ in range(_MAX_ITERATIONS):
            if not len(undecided):
                break
            kept_indices = np.flatnonzero(keep_mask)
            section_ids = np.searchsorted(kept_indices, undecided)
            error = self._error(
                kept_indices[section_ids - 1], undecided, kept_indices[section_ids]
            )
            max_error = np.zeros(len(kept_indices))
            np.maximum.at(max_error, section_ids, error)
            needs_split = max_error[section_ids] > self._limit
            farthest = np.flatnonzero(needs_split & (error == max_error[section_ids]))
            keep_mask[
                undecided[farthest[np.diff(section_ids[farthest], prepend=-1) > 0]]
            ] = True
            undecided = undecided[needs_split & ~keep_mask[undecided]]
        keep_mask[undecided] = True

    @property
    def _limit(self) -> float:
        return self.tolerance * (1 - 1e-9)

    def _is_proven(
        self, kept_indices: np.ndarray, required_indices: np.ndarray, min_points: int
    ) -> np.ndarray:
        """Check whether each section between required points has at most twice the segments its bends require."""
        section_offsets = np.searchsorted(kept_indices, required_indices)
        segment_counts = np.diff(section_offsets)
        section_ids = np.repeat(np.arange(len(segment_counts)), segment_counts)
        index_in_section = np.arange(len(section_ids)) - section_offsets[section_ids]
        middle = np.flatnonzero(index_in_section % 2 == 1)
        bends = middle[
            self._is_bent(
                kept_indices[middle - 1], kept_indices[middle], kept_indices[middle + 1]
            )
        ]
        return segment_counts <= 2 * np.maximum(
            np.bincount(section_ids[bends], minlength=len(segment_counts)) + 1,
            min_points - 1,
        )

    def _fewest(self, start: int, end: int, min_points: int) -> list[int]:
        """Find the path with the fewest points between `start` and `end` using breadth-first search."""
        levels: list[dict[int, int]] = [{start: start}]
        while end not in levels[-1]:
            # Until the path is long enough, exclude the endpoint and allow revisiting points reached by shorter paths.
            if len(levels) < max(min_points - 1, 2):
                is_unvisited = np.ones(end - start + 1, bool)
            is_unvisited[-1], predecessors = len(levels) >= min_points - 1, {}
            for point in sorted(levels[-1], reverse=True):
                targets = self._shortcuts(point, end, is_unvisited[point - start :])
                is_unvisited[targets - start] = False
                predecessors |= dict.fromkeys(targets.tolist(), point)
                if end in predecessors:
                    break
            levels.append(predecessors)
        path = [end]
        for level in reversed(levels[1:]):
            path.append(level[path[-1]])
        return path

    def _shortcuts(self, start: int, end: int, is_candidate: np.ndarray) -> np.ndarray:
        """Return the candidate points reachable from `start` by a single segment within tolerance.

        Each intermediate point narrows the feasible range of directions, or of velocities for timestamped lines.
        The search stops once that range is empty.
        """
        lookahead, is_feasible = 0, True
        while is_feasible and start + lookahead < end:
            lookahead = min(max(4 * lookahead, _LOOK_AHEAD), end - start)
            window = np.arange(start + 1, start + lookahead + 1)
            value, margin = self._confinement(start, window)
            low = np.maximum.accumulate(value - margin, axis=1)
            high = np.minimum.accumulate(value + margin, axis=1)
            is_feasible = (low[:, -1] <= high[:, -1]).all()
        targets = window[
            is_candidate[window - start]
            & ((low <= value) & (value <= high)).all(axis=0)
        ]

        valid_targets = []
        for chunk in np.array_split(
            targets[:, None], 1 + len(targets) * lookahead // _CHECKS_PER_STEP
        ):
            intermediate = np.minimum(
                np.arange(start + 1, chunk.max(initial=start) + 1), chunk
            )
            valid_targets.append(
                chunk[
                    (self._error(start, intermediate, chunk) <= self._limit).all(
                        axis=1
                    ),
                    0,
                ]
            )
        return np.concatenate(valid_targets)

    def _confinement(
        self, start: int, window: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        offset = self.place[window] - self.place[start]
        if self.seconds is not None:
            elapsed = self.seconds[window] - self.seconds[start]
            return (offset * _DIRECTIONS).real / elapsed, self.tolerance / elapsed
        exceeds_tolerance = (distance := np.abs(offset)) > self.tolerance
        margin = np.where(
            exceeds_tolerance,
            np.arcsin(self.tolerance / np.maximum(distance, self.tolerance)),
            np.inf,
        )
        return (
            np.angle(offset * offset[exceeds_tolerance.argmax()].conj())[None],
            margin,
        )
