"""Closed-airspace analytics: incursion depth, distance to the nearest zone and entry forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airprox.analytics.risk import AIRCRAFT_BATCH_KEY, POSITION_KEY
from airprox.functions import classes, plane, sphere
from airprox.operators.boxes import BoxIndex
from airprox.operators.containment import BorderIndex, zone_borders
from airprox.operators.nearest_edge import MAX_DISTANCE_DEGREES, EdgeIndex
from airprox.operators.rings import BOX_AS_BORDER, outline_edges
from airprox.operators.staging import with_columns_evaluated_once, run_concurrently

FORECAST_MINUTES = 10

# Points far from any border have few candidate edges, so the worldwide index can use larger cells.
_WORLDWIDE_CELL_DEGREES = 2.0


def get_closed_zone_borders(zones: DataFrame, borders: DataFrame) -> DataFrame:
    """Return each `border` of a closed zone with the zone's `name`."""
    return zone_borders(zones.filter(classes.IS_CLOSED), borders)


def compute_incursion_depths(
    flights: DataFrame, zones: DataFrame, borders: DataFrame
) -> DataFrame:
    """Return each position inside a closed zone's border with its distance to the zone's nearest edge."""
    closed_borders = get_closed_zone_borders(zones, borders)
    edges = outline_edges(closed_borders).selectExpr(
        "*",
        "xxhash64(name) AS shape",
        f"{MAX_DISTANCE_DEGREES}D AS reach",
        *(
            f"min({axis}1) OVER (PARTITION BY name) AS min_{axis}"
            for axis in ("lat", "lon")
        ),
        *(
            f"max({axis}1) OVER (PARTITION BY name) AS max_{axis}"
            for axis in ("lat", "lon")
        ),
    )
    border_index, edge_index = run_concurrently(
        flights.sparkSession,
        lambda: BorderIndex.build(closed_borders),
        lambda: EdgeIndex.build(edges, plane.box_bounds()),
    )
    inside = border_index.inside(flights.select(*POSITION_KEY), "zones").selectExpr(
        *POSITION_KEY, "explode(zones) AS restricted_zone"
    )
    distances = edge_index.measure(
        inside.selectExpr("*", "xxhash64(restricted_zone) AS shape")
    )
    return distances.selectExpr(
        *inside.columns, f"{sphere.rounded_miles('radians')} AS depth_miles"
    )


def find_nearest_closed_zone(
    flights: DataFrame, zones: DataFrame, borders: DataFrame
) -> DataFrame:
    """Return each valid position with its nearest closed zone and the `miles` to it, with no distance limit."""
    closed_borders = get_closed_zone_borders(zones, borders)
    bbox_zones = zones.filter(classes.IS_CLOSED).join(
        borders, F.expr("lower(country) = lower(country_name)"), "left_anti"
    )
    bbox_zones = bbox_zones.selectExpr("country AS name", *plane.BBOX_COLUMNS)
    edges = outline_edges(
        closed_borders.union(bbox_zones.selectExpr("name", BOX_AS_BORDER))
    )
    edges = edges.selectExpr("*", "0L AS shape", f"{MAX_DISTANCE_DEGREES}D AS reach")
    border_index, box_index, edge_index = run_concurrently(
        flights.sparkSession,
        lambda: BorderIndex.build(closed_borders),
        lambda: BoxIndex.of_arcs(bbox_zones),
        lambda: EdgeIndex.build(
            edges, cell_degrees=_WORLDWIDE_CELL_DEGREES, carried=["name"]
        ),
    )

    located = border_index.locate(
        flights.filter(sphere.is_valid_coordinate()).select(*POSITION_KEY), "borders"
    )
    with_containing_zone = box_index.locate(located, "boxes").selectExpr(
        *POSITION_KEY, "0L AS shape", "array_min(concat(borders, boxes)) AS holder"
    )
    return edge_index.measure(with_containing_zone, wanted="holder IS NULL").selectExpr(
        *POSITION_KEY,
        "coalesce(holder, name) AS restricted_zone",
        f"IF(holder IS NULL, radians * {sphere.EARTH_RADIUS_MILES}D, 0D) AS miles",
    )


def find_entering_positions(
    flights: DataFrame, border_index: BorderIndex, minutes: int = FORECAST_MINUTES
) -> DataFrame:
    """Return eligible positions with each `minute` at which they are projected to be in a new `restricted_zone`."""
    eligible = flights.filter(
        f"{classes.IS_ELIGIBLE} AND {sphere.is_valid_coordinate()}"
    ).select(*POSITION_KEY, "heading", "velocity")
    lat, lon = sphere.destination(
        "latitude", "longitude", "heading", sphere.radians_flown("velocity", "minute")
    )
    per_minute = border_index.locate(eligible, "now").selectExpr(
        "*", f"explode(sequence(1, {minutes})) AS minute"
    )
    projected = border_index.inside(
        with_columns_evaluated_once(per_minute, f"{lat} AS lat", f"{lon} AS lon"),
        "later",
        "lat",
        "lon",
    )
    entered_zone_expr = "explode(array_except(later, now)) AS restricted_zone"
    return projected.filter("later != now").selectExpr(
        *eligible.columns, "minute", entered_zone_expr
    )


def forecast_zone_entries(
    flights: DataFrame, zones: DataFrame, borders: DataFrame
) -> DataFrame:
    """Forecast closed-zone entries and the minutes until each, per aircraft and batch."""
    entering = find_entering_positions(
        flights, BorderIndex.build(get_closed_zone_borders(zones, borders))
    )
    return entering.groupBy(*AIRCRAFT_BATCH_KEY, "restricted_zone").agg(
        F.min("minute").alias("minutes_to_entry")
    )
