"""Two-dimensional range join between points and latitude/longitude bounding boxes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airprox.functions import plane, sphere
from airprox.functions.plane import Rectangle
from airprox.operators.grid import CELL_KEY, explode_box_cells, with_cell
from airprox.operators.lookup import Lookup

CELL_DEGREES = 4.0


def box_cells(boxes: DataFrame, margin: float = 0.0) -> Lookup:
    """Build a lookup with one row per box and overlapping grid cell, padding each box by `margin` degrees per side."""
    return Lookup.of(explode_box_cells(boxes, CELL_DEGREES, *plane.box_bounds(margin)))


def join_boxes(points: DataFrame, boxes: DataFrame, margin: float = 0.0) -> DataFrame:
    """Join each point to every box that contains it after padding by `margin` degrees."""
    points_with_cell = with_cell(points, CELL_DEGREES)
    return (
        box_cells(boxes, margin)
        .attach(points_with_cell, CELL_KEY, where=plane.in_box(margin))
        .drop(*CELL_KEY)
    )


@dataclass(frozen=True)
class BoxIndex:
    """Spatial index for finding the named boxes that contain a point, without shuffling or duplicating the points."""

    cells: Lookup
    holds: str

    @classmethod
    def of_rectangles(cls, boxes: DataFrame) -> BoxIndex:
        """Index rows with a `name` and a box, treating each box as plain latitude and longitude bounds."""
        return cls(
            _group_boxes_by_cell(boxes, plane.box_bounds()), plane.in_box(box="box.")
        )

    @classmethod
    def of_arcs(cls, boxes: DataFrame) -> BoxIndex:
        """Index rows with a `name` and a box, treating each box as the area bounded by great-circle arcs."""
        return cls(
            _group_boxes_by_cell(boxes, sphere.arc_box_bounds()),
            sphere.in_arc_box("box."),
        )

    def locate(self, points: DataFrame, output_col: str) -> DataFrame:
        """Add `output_col`, an array of the names of the boxes containing each point (empty if there are none)."""
        joined = self.cells.attach(with_cell(points, CELL_DEGREES), CELL_KEY, "left")
        names_sql = f"filter(listed, box -> {self.holds}).name"
        return joined.selectExpr(
            *points.columns, f"coalesce({names_sql}, array()) AS {output_col}"
        )


def _group_boxes_by_cell(boxes: DataFrame, bounds: Rectangle) -> Lookup:
    cells = explode_box_cells(boxes, CELL_DEGREES, *bounds).groupBy(*CELL_KEY)
    return Lookup.of(
        cells.agg(F.collect_set(F.struct("name", *plane.BBOX_COLUMNS)).alias("listed"))
    )
