"""Screen filed flight plans against restricted airspace.

Each leg is split wherever it crosses a zone boundary. Each resulting segment is entirely inside or entirely
outside a zone, so a few probe points classify the whole segment. Crossings are found with a 3D grid of cubes, which
needs no special handling at the poles or the antimeridian. Waypoints are shuffled once, by plan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airprox.functions import classes, plane, sphere
from airprox.operators.containment import zone_borders
from airprox.operators.lookup import Lookup
from airprox.operators.rings import BOX_AS_BORDER, outline_edges
from airprox.operators.staging import (
    with_columns_evaluated_once,
    run_concurrently,
    repartition_for_parallelism,
)
from airprox.operators.zone_index import BAND_DEGREES, DistanceLimits, ZoneIndex

# At this length, a straight longitude/latitude edge stays within 0.01 miles of a great-circle arc.
_ARC_DEGREES = 0.2
_STEP_RADIANS = 0.008
_CUBE_RADIANS = 2 * _STEP_RADIANS

# Segments are classified by majority vote of probes at these fractions of their length, in case one lies on a boundary.
_PROBE_FRACTIONS = (0.23, 0.52, 0.79)

_PLAN_COLUMNS = ["plan_id", "icao24", "callsign"]
_LEG_COLUMNS = [
    *_PLAN_COLUMNS,
    "leg_no",
    "lat1",
    "lon1",
    "heading",
    "radians",
    "radians_before",
]


def screen_plans(plans: DataFrame, zones: DataFrame, borders: DataFrame) -> DataFrame:
    """Return the in-zone risk score, miles to entry and miles inside for each plan and zone its route passes through.

    Waypoints are connected by great-circle arcs. Waypoints with invalid coordinates are skipped.
    """
    score_expr = f"max({classes.risk_score('0', 'severity')}) OVER (PARTITION BY country) AS risk_score"
    index, arcs = run_concurrently(
        plans.sparkSession,
        lambda: ZoneIndex.build(
            zones.selectExpr("country", *plane.BBOX_COLUMNS, score_expr).distinct(),
            borders,
            DistanceLimits.NONE,
        ),
        lambda: _build_boundary_arc_lookup(zones, borders),
    )
    probes = _split_legs_at_crossings(_build_legs(plans), arcs).selectExpr(
        "*", f"posexplode(array{_PROBE_FRACTIONS}) AS (probe_no, share)"
    )
    lat, lon = sphere.destination(
        "lat1", "lon1", "heading", "(start + share * (end - start))"
    )
    points = with_columns_evaluated_once(
        probes, f"{lat} AS latitude", f"{lon} AS longitude"
    )
    contained_points = index.measure(points).filter("miles_from_zone = 0")
    votes = contained_points.groupBy(
        *_PLAN_COLUMNS, "country", "risk_score", "radians_before", "start", "end"
    ).agg(F.expr("bit_count(bit_or(shiftleft(1, probe_no))) AS votes"))
    inside = votes.filter(f"2 * votes > {len(_PROBE_FRACTIONS)}").withColumnRenamed(
        "country", "restricted_zone"
    )
    return inside.groupBy(*_PLAN_COLUMNS, "restricted_zone", "risk_score").agg(
        F.expr(
            f"min(radians_before + start) * {sphere.EARTH_RADIUS_MILES}D AS miles_to_entry"
        ),
        F.expr(f"sum(end - start) * {sphere.EARTH_RADIUS_MILES}D AS miles_inside"),
    )


def _build_legs(plans: DataFrame) -> DataFrame:
    plan_window = "OVER (PARTITION BY plan_id ORDER BY leg_no)"
    points = repartition_for_parallelism(plans, "plan_id").selectExpr(
        *_PLAN_COLUMNS, "posexplode(waypoints) AS (leg_no, point)"
    )
    valid_points = points.filter(
        sphere.is_valid_coordinate("point.latitude", "point.longitude")
    )
    endpoints = valid_points.selectExpr("*", f"lead(point) {plan_window} AS next")
    endpoint_coords = (
        "point.latitude",
        "point.longitude",
        "next.latitude",
        "next.longitude",
    )
    legs = endpoints.selectExpr(
        *_PLAN_COLUMNS,
        "leg_no",
        "point.latitude AS lat1",
        "point.longitude AS lon1",
        *_course_exprs(*endpoint_coords),
    )
    offset_expr = f"greatest(sum(radians) {plan_window} - radians, 0) AS radians_before"
    return legs.filter("radians > 1e-12").selectExpr("*", offset_expr)


def _course_exprs(*endpoint_coords: str) -> list[str]:
    radians = f"{sphere.miles_between(*endpoint_coords)} / {sphere.EARTH_RADIUS_MILES}D"
    return [f"{sphere.bearing(*endpoint_coords)} AS heading", f"{radians} AS radians"]


def _build_boundary_arc_lookup(zones: DataFrame, borders: DataFrame) -> Lookup:
    """Split borders, bands and boxes into short arcs from `p_` to `q_`, keyed by each cube whose leg steps can cross them."""
    bands = zones.selectExpr(
        *(
            f"{bound} AS {name}"
            for bound, name in zip(plane.box_bounds(BAND_DEGREES), plane.BBOX_COLUMNS)
        )
    )
    planar_edges = outline_edges(
        zone_borders(zones, borders)
        .select("border")
        .union(bands.selectExpr(BOX_AS_BORDER))
    )
    geodesic_edges = outline_edges(zones.selectExpr(f"{BOX_AS_BORDER} AS border"))
    geodesic_edges = geodesic_edges.selectExpr(
        "*", *_course_exprs("lat1", "lon1", "lat2", "lon2")
    )

    def interpolate_planar(fraction: str) -> tuple[str, str]:
        return (
            f"(lat1 + {fraction} * (lat2 - lat1))",
            f"(lon1 + {fraction} * (lon2 - lon1))",
        )

    def interpolate_geodesic(fraction: str) -> tuple[str, str]:
        return sphere.destination("lat1", "lon1", "heading", f"({fraction} * radians)")

    arcs = _subdivide_edges(
        planar_edges, "hypot(lon2 - lon1, lat2 - lat1)", interpolate_planar
    )
    arcs = arcs.union(
        _subdivide_edges(geodesic_edges, "degrees(radians)", interpolate_geodesic)
    )
    for axis in "xyz":
        endpoints = f"p_{axis}, q_{axis}"
        margin = 0.51 * _STEP_RADIANS
        low = f"least({endpoints}) - {margin}D"
        high = f"greatest({endpoints}) + {margin}D"
        arcs = arcs.selectExpr(
            "*",
            f"explode(sequence({_cube_index(low)}, {_cube_index(high)})) AS cube_{axis}",
        )
    return Lookup.of(
        arcs.selectExpr(
            "* EXCEPT (cube_x, cube_y, cube_z)",
            "xxhash64(cube_x, cube_y, cube_z) AS cube",
        )
    )


def _subdivide_edges(
    edges: DataFrame, length_degrees: str, interpolate: Callable[[str], tuple[str, str]]
) -> DataFrame:
    with_part_count = edges.selectExpr(
        "*", f"ceil({length_degrees} / {_ARC_DEGREES} + 1e-9) AS parts"
    )
    return with_part_count.selectExpr(
        "*", "explode(sequence(1, parts)) AS part"
    ).selectExpr(
        *sphere.unit_vector("p_", *interpolate("((part - 1) / parts)")),
        *sphere.unit_vector("q_", *interpolate("(part / parts)")),
    )


def _cube_index(coordinate: str) -> str:
    return f"floor(({coordinate}) / {_CUBE_RADIANS}D)"


def _split_legs_at_crossings(legs: DataFrame, arcs: Lookup) -> DataFrame:
    """Split each leg at its arc crossings into segments from `start` to `end`, in radians along the leg.

    A point on the leg is `from_ * cos(angle) + ahead_ * sin(angle)`, and `left_` is the normal of that plane.
    """
    orthogonal_point = sphere.destination("lat1", "lon1", "heading", "(pi() / 2)")
    with_basis = with_columns_evaluated_once(
        legs,
        *sphere.unit_vector("from_", "lat1", "lon1"),
        *sphere.unit_vector("ahead_", *orthogonal_point),
    )
    normal_exprs = (
        f"from_{b} * ahead_{c} - from_{c} * ahead_{b} AS left_{a}"
        for a, b, c in ("xyz", "yzx", "zxy")
    )
    with_basis = with_columns_evaluated_once(with_basis, *normal_exprs)
    steps = with_basis.selectExpr(
        "*", f"explode(sequence(0, int(radians / {_STEP_RADIANS}D))) AS step"
    )
    midpoint_angle = f"((step + 0.5D) * {_STEP_RADIANS}D)"
    cube_indices = ", ".join(
        _cube_index(
            f"from_{axis} * cos({midpoint_angle}) + ahead_{axis} * sin({midpoint_angle})"
        )
        for axis in "xyz"
    )

    p_side = sphere.dot("left_", "p_")
    q_side = sphere.dot("left_", "q_")
    keyed_steps = with_columns_evaluated_once(
        steps, f"xxhash64({cube_indices}) AS cube"
    )
    joined = arcs.attach(keyed_steps, ["cube"], "left", f"{p_side} * {q_side} <= 1e-18")

    def project_crossing(axis: str) -> str:
        return f"{sphere.dot(axis, 'p_')} * abs({q_side}) + {sphere.dot(axis, 'q_')} * abs({p_side})"

    angle_expr = (
        f"atan2({project_crossing('ahead_')}, {project_crossing('from_')}) AS angle"
    )
    crossings = joined.filter("step = 0 OR p_x IS NOT NULL").selectExpr(
        *_LEG_COLUMNS, angle_expr
    )
    split_points = crossings.groupBy(*_LEG_COLUMNS).agg(
        F.expr(
            "sort_array(collect_set(angle) FILTER (WHERE angle BETWEEN 0 AND radians)) AS cuts"
        )
    )
    segments_expr = "inline(arrays_zip(array_prepend(cuts, 0D), array_append(cuts, radians))) AS (start, end)"
    return (
        split_points.selectExpr(*_LEG_COLUMNS, segments_expr)
        .filter("end - start > 1e-10")
        .drop("radians")
    )
