"""Spark SQL expressions for planar geometry. A point is a (longitude, latitude) pair."""

from __future__ import annotations

Point = tuple[str, str]
Segment = tuple[Point, Point]

# Bounds in (south, north, west, east) order.
Rectangle = tuple[str, str, str, str]

BBOX_COLUMNS = ["min_lat", "max_lat", "min_lon", "max_lon"]


def segment(prefix: str = "") -> Segment:
    """Build a segment from the `lon1`, `lat1`, `lon2` and `lat2` columns, with an optional prefix such as `edge.`."""
    return (f"{prefix}lon1", f"{prefix}lat1"), (f"{prefix}lon2", f"{prefix}lat2")


def orientation(line: Segment, point: Point) -> str:
    """Return the cross product: positive if the point is left of the line, negative if right, zero if collinear."""
    (x1, y1), (x2, y2) = line
    x, y = point
    return f"(({x2} - {x1}) * ({y} - {y1}) - ({y2} - {y1}) * ({x} - {x1}))"


def on_segment(line: Segment, point: Point) -> str:
    """Test whether the point lies on the segment, including its endpoints."""
    (x1, y1), (x2, y2) = line
    x, y = point
    return f"(({y} - {y1}) * ({y} - {y2}) <= 0 AND ({x} - {x1}) * ({x} - {x2}) <= 0 AND {orientation(line, point)} = 0)"


def crosses_ray(line: Segment, point: Point) -> str:
    """Test whether a ray cast due east from the point crosses the segment. A crossing at a shared vertex counts once."""
    (x1, y1), (x2, y2) = line
    x, y = point
    return f"IF(({y1} > {y}) = ({y2} > {y}), false, {x} < ({x2} - {x1}) * ({y} - {y1}) / ({y2} - {y1}) + {x1})"


def crosses(line_a: Segment, line_b: Segment) -> str:
    """Test whether two segments intersect at exactly one point that is not an endpoint of either."""
    return (
        f"(sign({orientation(line_a, line_b[0])}) * sign({orientation(line_a, line_b[1])}) < 0"
        f" AND sign({orientation(line_b, line_a[0])}) * sign({orientation(line_b, line_a[1])}) < 0)"
    )


def intersects(line_a: Segment, line_b: Segment) -> str:
    """Test whether two segments have any point in common."""
    conditions = []
    for line, (start, end) in ((line_a, line_b), (line_b, line_a)):
        conditions.append(
            f"sign({orientation(line, start)}) * sign({orientation(line, end)}) <= 0"
        )
        conditions += [
            f"least({a}, {b}) <= greatest({c}, {d})"
            for a, b, c, d in zip(*line, start, end)
        ]
    return f"({' AND '.join(conditions)})"


def box_bounds(margin: float = 0.0, box: str = "") -> Rectangle:
    """Return the bounding box padded by `margin` degrees on each side."""
    return (
        f"{box}min_lat - {margin}D",
        f"{box}max_lat + {margin}D",
        f"{box}min_lon - {margin}D",
        f"{box}max_lon + {margin}D",
    )


def in_box(margin: float = 0.0, box: str = "") -> str:
    """Test whether the padded box contains `latitude` and `longitude` (inclusive bounds, no antimeridian wrapping)."""
    south, north, west, east = box_bounds(margin, box)
    return f"(latitude >= {south} AND latitude <= {north} AND longitude >= {west} AND longitude <= {east})"
