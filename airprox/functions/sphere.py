"""Composable Spark SQL expressions for spherical geometry."""

from __future__ import annotations

from airprox.functions.plane import Rectangle

EARTH_RADIUS_METRES = 6371008.8
MILES_PER_METRE = 0.000621371
EARTH_RADIUS_MILES = 3958.760109
METRES_PER_NAUTICAL_MILE = 1852


def is_valid_coordinate(lat: str = "latitude", lon: str = "longitude") -> str:
    """Test whether latitude and longitude are within their valid ranges."""
    return f"({lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180)"


def unit_vector(
    prefix: str, lat: str = "latitude", lon: str = "longitude"
) -> list[str]:
    """Return a point's geocentric unit vector as three columns named `prefix` plus x, y and z.

    The columns are non-nullable, so generated code can skip a null check on every access.
    """
    return [
        f"coalesce(cos(radians({lat})) * cos(radians({lon})), 0) AS {prefix}x",
        f"coalesce(cos(radians({lat})) * sin(radians({lon})), 0) AS {prefix}y",
        f"coalesce(sin(radians({lat})), 0) AS {prefix}z",
    ]


def dot(prefix_a: str, prefix_b: str) -> str:
    """Return the dot product (cosine of the angle) of two unit vectors, identified by column prefix."""
    return f"({prefix_a}x * {prefix_b}x + {prefix_a}y * {prefix_b}y + {prefix_a}z * {prefix_b}z)"


def rounded_miles(radians: str) -> str:
    """Convert a central angle to great-circle miles, rounded half up to one decimal place."""
    return f"(floor({radians} * {EARTH_RADIUS_METRES}D * {MILES_PER_METRE}D * 10 + 0.5D) / 10D)"


def in_arc_box(box: str = "") -> str:
    """Test whether `latitude` and `longitude` lie in the area enclosed by great-circle arcs between a box's corners.

    The northern and southern edges curve towards the pole, increasingly so for wider boxes.
    """
    arc_factor = f"cos(radians(longitude - ({box}min_lon + {box}max_lon) / 2)) / {_cos_half_width(box)}"
    south, north = (
        f"tan(radians({box}{lat_col})) * {arc_factor}"
        for lat_col in ("min_lat", "max_lat")
    )
    return f"({arc_factor} >= 1 AND tan(radians(latitude)) >= {south} AND tan(radians(latitude)) <= {north})"


def arc_box_bounds() -> Rectangle:
    """Return the bounding box of the area tested by `in_arc_box`."""
    south, north = (
        f"degrees(atan(tan(radians({lat_col})) / {_cos_half_width('')}))"
        for lat_col in ("min_lat", "max_lat")
    )
    return (
        f"least(min_lat, {south})",
        f"greatest(max_lat, {north})",
        "min_lon",
        "max_lon",
    )


def _cos_half_width(box: str) -> str:
    return f"cos(radians({box}max_lon - {box}min_lon) / 2)"


def miles_between(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Return the great-circle distance using the haversine formula, which stays accurate over short distances."""
    haversine = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    )
    return f"(2 * {EARTH_RADIUS_MILES}D * nanvl(asin(sqrt({haversine})), pi() / 2))"


def radians_flown(knots: str, minutes: str) -> str:
    """Return the angular distance, in radians, covered at the given speed and duration."""
    return f"({knots} * {METRES_PER_NAUTICAL_MILE} * {minutes} / 60 / {EARTH_RADIUS_METRES}D)"


def destination(lat: str, lon: str, heading: str, radians: str) -> tuple[str, str]:
    """Return the latitude and wrapped longitude reached along a great circle with initial bearing `heading`."""
    north = f"sin({radians}) * cos(radians({heading}))"
    east = f"sin({radians}) * sin(radians({heading}))"
    axial = f"sin(radians({lat})) * cos({radians}) + cos(radians({lat})) * {north}"
    radial = f"cos(radians({lat})) * cos({radians}) - sin(radians({lat})) * {north}"
    return (
        f"degrees(asin(greatest(-1D, least(1D, {axial}))))",
        f"(pmod({lon} + degrees(atan2({east}, {radial})) + 180, 360) - 180)",
    )


def bearing(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Return the initial great-circle bearing from the first point to the second, in degrees."""
    east = f"sin(radians({lon2} - {lon1})) * cos(radians({lat2}))"
    radial = f"cos(radians({lon2} - {lon1})) * cos(radians({lat2}))"
    return f"degrees(atan2({east}, cos(radians({lat1})) * sin(radians({lat2})) - sin(radians({lat1})) * {radial}))"


def turn(from_heading: str, to_heading: str) -> str:
    """Return the signed heading change, between -180 and 180 degrees."""
    return f"(pmod({to_heading} - {from_heading} + 180, 360) - 180)"
