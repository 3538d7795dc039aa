"""A grid of square latitude/longitude cells for turning spatial predicates into equi-joins.

Shapes are replicated to every relevant cell. A point lies in exactly one cell, so joining on the cell key
never produces duplicate pairs and needs no deduplication afterwards. The grid does not wrap at the antimeridian.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from airprox.functions.plane import Segment

CELL_KEY = ["cell_x", "cell_y"]


def cell_index(degrees: str, size: float) -> str:
    """Build a SQL expression for a coordinate's grid column or row. It is null if the index overflows an int."""
    return f"try_cast(floor(({degrees}) / {size}D) AS int)"


def with_cell(
    points: DataFrame, size: float, lat: str = "latitude", lon: str = "longitude"
) -> DataFrame:
    return points.selectExpr(
        "*", f"{cell_index(lon, size)} AS cell_x", f"{cell_index(lat, size)} AS cell_y"
    )


def explode_box_cells(
    shapes: DataFrame, size: float, south: str, north: str, west: str, east: str
) -> DataFrame:
    """Explode each shape into one row per grid cell that its bounding box overlaps."""
    with_x = shapes.selectExpr(
        "*",
        f"explode(sequence({cell_index(west, size)}, {cell_index(east, size)})) AS cell_x",
    )
    return with_x.selectExpr(
        "*",
        f"explode(sequence({cell_index(south, size)}, {cell_index(north, size)})) AS cell_y",
    )


def overlaps_box(size: float, south: str, north: str, west: str, east: str) -> str:
    """Build a SQL predicate that checks whether a row's cell overlaps a bounding box."""
    return (
        f"cell_y >= {cell_index(south, size)} AND cell_y <= {cell_index(north, size)}"
        f" AND cell_x >= {cell_index(west, size)} AND cell_x <= {cell_index(east, size)}"
    )


def explode_segment_cells(shapes: DataFrame, size: str, segment: Segment) -> DataFrame:
    """Explode each shape into one row per cell along its line segment. `size` is a SQL expression and may vary by row.

    The segment is traversed one grid column at a time, so the cost of a long diagonal scales with its length rather
    than its bounding box area. A row with a missing endpoint is kept once, with a null `cell_y`.
    """
    (x1, y1), (x2, y2) = segment
    west = f"least({x1}, {x2})"
    east = f"greatest({x1}, {x2})"

    def interpolate_y(x: str, y_if_vertical: str) -> str:
        return f"IF({x1} = {x2}, {y_if_vertical}, {y1} + ({y2} - {y1}) * ({x} - {x1}) / ({x2} - {x1}))"

    entry_y = interpolate_y(f"greatest({west}, (cell_x - 1e-6) * {size})", y1)
    exit_y = interpolate_y(f"least({east}, (cell_x + 1 + 1e-6) * {size})", y2)
    min_cell_y = f"floor(least({entry_y}, {exit_y}) / {size} - 1e-6)"
    max_cell_y = f"floor(greatest({entry_y}, {exit_y}) / {size} + 1e-6)"
    return shapes.selectExpr(
        "*",
        f"explode_outer(sequence(int(floor({west} / {size})), int(floor({east} / {size})))) AS cell_x",
    ).selectExpr(
        "*", f"explode_outer(sequence(int({min_cell_y}), int({max_cell_y}))) AS cell_y"
    )
