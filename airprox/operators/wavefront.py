"""Shortest-path search on a global grid with blocked moves.

A search runs hundreds of iterations over an array whose size depends on the grid, not on traffic volume. Spark
therefore parallelizes across searches, and each search runs within a single task.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from airprox.operators.graphs import local_connected_components

# Moves as (row, column) offsets.
CARDINAL_MOVES = ((1, 0), (-1, 0), (0, 1), (0, -1))
MOVES = (*CARDINAL_MOVES, (1, 1), (1, -1), (-1, 1), (-1, -1))
OBSTACLE_BIT = 1 << len(MOVES)
FULLY_BLOCKED_MASK = 2 * OBSTACLE_BIT - 1


@dataclass(frozen=True)
class WorldGrid:
    """A grid of square cells of size `degrees`, with row-major IDs starting in the south-west. Longitude wraps."""

    degrees: float

    @property
    def columns(self) -> int:
        return round(360 / self.degrees)

    @property
    def rows(self) -> int:
        return self.columns // 2

    @property
    def number(self) -> str:
        """SQL expression for the ID of the cell at `cell_x` and `cell_y`; null outside the grid."""
        column = f"(bigint(cell_x) + {self.columns // 2})"
        row = f"(bigint(cell_y) + {self.rows // 2})"
        is_on_grid = f"{column} BETWEEN 0 AND {self.columns - 1} AND {row} BETWEEN 0 AND {self.rows - 1}"
        return f"IF({is_on_grid}, int({row} * {self.columns} + {column}), NULL)"

    def centre(self, cell_id: str) -> tuple[str, str]:
        """Return SQL expressions for the latitude and longitude of a cell's centre."""
        row = f"{cell_id} div {self.columns}"
        column = f"{cell_id} % {self.columns}"
        return (
            f"(({row} + 0.5D) * {self.degrees}D - 90)",
            f"(({column} + 0.5D) * {self.degrees}D - 180)",
        )

    def at(self, row: np.ndarray, column: np.ndarray) -> np.ndarray:
        return (
            np.minimum(np.maximum(row, 0), self.rows - 1) * self.columns
            + column % self.columns
        )


@dataclass(frozen=True)
class ObstacleGrid:
    """A grid with a bitmask in `walls` for each of `cells`: bit `n` blocks `MOVES[n]`, `OBSTACLE_BIT` marks an obstacle.

    The grid is serialized in sparse form, and each task expands it to a dense array once.
    """

    grid: WorldGrid
    cells: np.ndarray
    walls: np.ndarray

    def step_counts(self, source: int, targets: np.ndarray) -> np.ndarray:
        """Return the minimum number of cardinal moves to each target, or infinity if it is unreachable or an obstacle."""
        steps, _ = self._spread(
            source, targets, np.ones((self.grid.rows, len(CARDINAL_MOVES)))
        )
        return np.where(self._walls[targets] & OBSTACLE_BIT, np.inf, steps[targets])

    def regions(self) -> np.ndarray:
        """Return the connected component label of every cell."""
        cell, move = np.nonzero(self._walls[:, None] >> np.arange(len(MOVES)) & 1 == 0)
        (row, column), (north, east) = np.divmod(cell, self.grid.columns), np.transpose(
            MOVES
        )
        return local_connected_components(
            len(self._walls), cell, self.grid.at(row + north[move], column + east[move])
        )

    def shortest_routes(self, starts: np.ndarray, goal: int) -> list[list[int]]:
        """Return the waypoint cells of a short route from each start to `goal`, including both endpoints.

        Every start must be in the same connected component as `goal`.
        """
        _, next_hop = self._spread(goal, starts, self._true_lengths)

        def build_route(start: int) -> list[int]:
            path = [start]
            while path[-1] != goal:
                path.append(next_hop[path[-1]])
            return self._pulled_tight(np.array(path))

        return list(map(build_route, starts))

    @cached_property
    def _walls(self) -> np.ndarray:
        return np.bincount(
            self.cells, self.walls, self.grid.rows * self.grid.columns
        ).astype(np.int16)

    @cached_property
    def _true_lengths(self) -> np.ndarray:
        north, east = np.transpose(MOVES)
        latitude = (
            np.arange(self.grid.rows)[:, None] + 0.5 + north / 2
        ) * self.grid.degrees - 90
        return np.hypot(north, east * np.cos(np.radians(latitude)))

    def _spread(
        self, source: int, targets: np.ndarray, move_costs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each cell's path cost and predecessor. Values are only guaranteed to be final for `targets`."""
        moves, (north, east) = np.arange(move_costs.shape[1]), np.transpose(
            MOVES[: move_costs.shape[1]]
        )
        cost = np.full(len(self._walls), np.inf)
        predecessors = np.empty(len(self._walls), np.int32)
        frontier, cost[source] = np.array([source]), 0
        while len(frontier):
            row, column = np.divmod(frontier, self.grid.columns)
            neighbours = self.grid.at(row[:, None] + north, column[:, None] + east)
            new_cost = cost[frontier, None] + move_costs[row]
            origin, move = np.nonzero(
                (new_cost < cost[neighbours] - 1e-9)
                & (self._walls[frontier, None] >> moves & 1 == 0)
            )
            neighbours = neighbours[origin, move]
            new_cost = new_cost[origin, move]
            origin = frontier[origin]
            np.minimum.at(cost, neighbours, new_cost)
            is_best = new_cost == cost[neighbours]
            predecessors[neighbours[is_best]] = origin[is_best]
            frontier = neighbours[
                is_best
                & (predecessors[neighbours] == origin)
                & (new_cost < cost[targets].max())
            ]
        return cost, predecessors

    def _pulled_tight(self, path: np.ndarray) -> list[int]:
        """Smooth the path by skipping ahead from each waypoint for as long as there is line of sight."""
        columns = self.grid.columns
        coords = (
            path // columns
            + 0.5
            + 1j * (np.unwrap(path % columns, period=columns) + 0.5)
        )

        def is_obstructed(index: int) -> bool:
            samples = coords[waypoints[-1]] + (
                coords[index] - coords[waypoints[-1]]
            ) * np.arange(index + 2) / (index + 1)
            row_offset = np.floor(samples.real).astype(int) * columns
            column = np.floor(samples.imag).astype(int) % columns
            crossed_cells = np.concatenate(
                [
                    row_offset + column,
                    row_offset[1:] + column[:-1],
                    row_offset[:-1] + column[1:],
                ]
            )
            return (self._walls[crossed_cells] & OBSTACLE_BIT).any()

        waypoints = [0]
        while waypoints[-1] < len(path) - 1:
            waypoints.append(
                bisect_left(
                    range(len(path)), True, lo=waypoints[-1] + 2, key=is_obstructed
                )
                - 1
            )
        return path[waypoints].tolist()
