"""Compute the exact distance from a point to the nearest edge of a shape, treating edges as great-circle arcs.

Each point is joined to the candidate arcs of its grid cell, and an anti-join keeps only the nearest arc.
Both joins use whole-stage codegen and, unlike a grouped minimum, avoid shuffling the traffic data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from airprox.functions import sphere
from airprox.functions.plane import Rectangle
from airprox.operators.grid import CELL_KEY, cell_index
from airprox.operators.lookup import Lookup
from airprox.operators.shortlists import PARTS, shortlist_edges
from airprox.operators.staging import with_columns_evaluated_once

MAX_DISTANCE_DEGREES = 180.0
GLOBAL_BOUNDS = ("-90", "90", "-180", "180")

# Closeness is the cosine of the angular distance from the point `at_` to an arc: to the arc's plane if the point
# projects onto the arc, otherwise to its start vertex. Points past the end vertex can be skipped, because in a
# closed ring that vertex is the start of the next arc.
_TO_MIDDLE = sphere.dot("middle_", "at_")
_ALONG = sphere.dot("along_", "at_")
_IS_CANDIDATE = f"(parts & part) != 0 AND {_ALONG} <= sin_half"
_CLOSENESS = f"""
    IF(abs({_ALONG}) * cos_half < {_TO_MIDDLE} * sin_half,
       sqrt({_TO_MIDDLE} * {_TO_MIDDLE} + {_ALONG} * {_ALONG}),
       {_TO_MIDDLE} * cos_half - {_ALONG} * sin_half)"""
_IS_NEARER = (
    f"IF(arc_no < offer_no, {_CLOSENESS} >= closeness, {_CLOSENESS} > closeness)"
)


@dataclass(frozen=True)
class EdgeIndex:
    """A spatial index of candidate arcs per shape and cell. Its size depends on the geometry, not on traffic volume."""

    arcs: Lookup
    cell_degrees: float
    carried: Sequence[str]

    @classmethod
    def build(
        cls,
        edges: DataFrame,
        bounds: Rectangle = GLOBAL_BOUNDS,
        cell_degrees: float = 1.0,
        carried: Sequence[str] = (),
        with_places: bool = False,
    ) -> EdgeIndex:
        """Index the edges of closed rings by their numeric `shape` ID, for query points within `bounds`.

        Distances are exact up to the shape's `reach`, in degrees of arc. `measure` passes through the `carried`
        columns of the nearest edge. `with_places` is required by `cells` and makes the index a third larger.
        """
        endpoints = shortlist_edges(
            edges.filter("reach > 0"), cell_degrees, bounds
        ).selectExpr(
            "*",
            *sphere.unit_vector("start_", "lat1", "lon1"),
            *sphere.unit_vector("end_", "lat2", "lon2"),
        )
        half_chords = endpoints.selectExpr(
            "*",
            *(f"(start_{axis} + end_{axis}) / 2 AS middle_{axis}" for axis in "xyz"),
            *(f"(end_{axis} - start_{axis}) / 2 AS along_{axis}" for axis in "xyz"),
        ).selectExpr(
            "*",
            f"greatest(sqrt({sphere.dot('middle_', 'middle_')}), 1e-300) AS cos_half",
            f"greatest(sqrt({sphere.dot('along_', 'along_')}), 1e-300) AS sin_half",
        )
        arcs = half_chords.selectExpr(
            *["struct(shape, cell_x, cell_y) AS place"] * with_places,
            "xxhash64(shape, cell_x, cell_y) AS shortlist",
            "monotonically_increasing_id() AS arc_no",
            *(
                f"coalesce(middle_{axis} / cos_half, 0) AS middle_{axis}"
                for axis in "xyz"
            ),
            *(
                f"coalesce(along_{axis} / sin_half, 0) AS along_{axis}"
                for axis in "xyz"
            ),
            *("cos_half", "sin_half", "parts", *carried),
        )
        return cls(Lookup.of(arcs), cell_degrees, carried)

    def cells(self) -> DataFrame:
        """Return the `shape`, `cell_x` and `cell_y` of every indexed cell. May contain duplicates."""
        return self.arcs.rows.select(
            "place.shape", *(f"place.{name}" for name in CELL_KEY)
        )

    def measure(self, points: DataFrame, wanted: str = "true") -> DataFrame:
        """Add `radians`, the angular distance from each point to the nearest edge of its `shape`.

        The distance is null where the `wanted` predicate is not true. Beyond `reach` it is null or overestimated.
        """
        x, y = (
            cell_index(coord, self.cell_degrees) for coord in ("longitude", "latitude")
        )
        subcell_x, subcell_y = (
            cell_index(coord, self.cell_degrees / PARTS)
            for coord in ("longitude", "latitude")
        )
        keyed_points = with_columns_evaluated_once(
            points,
            f"IF({wanted}, xxhash64(shape, {x}, {y}), NULL) AS shortlist",
            f"shiftleft(1L, pmod({subcell_x}, {PARTS}) * {PARTS} + pmod({subcell_y}, {PARTS})) AS part",
            *sphere.unit_vector("at_"),
        )
        candidates = self.arcs.attach(
            keyed_points, ["shortlist"], "left", _IS_CANDIDATE
        ).selectExpr(
            *keyed_points.columns,
            *self.carried,
            "arc_no AS offer_no",
            f"{_CLOSENESS} AS closeness",
        )
        nearest = self.arcs.attach(
            candidates, ["shortlist"], "left_anti", f"{_IS_CANDIDATE} AND {_IS_NEARER}"
        )
        distances = with_columns_evaluated_once(
            nearest, "nanvl(acos(closeness), 0D) AS radians"
        )
        return distances.selectExpr(*points.columns, *self.carried, "radians")
