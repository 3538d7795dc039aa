"""Parse GeoJSON geometries and explode them into rows of rings, vertices and edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RING_TYPE = "array<array<double>>"
EDGE_COLUMNS = ["lon1", "lat1", "lon2", "lat2"]

BOX_AS_BORDER = """to_json(named_struct('type', 'Polygon', 'coordinates', array(array(
    array(min_lon, min_lat), array(max_lon, min_lat), array(max_lon, max_lat), array(min_lon, max_lat)))))"""


def parse_polygons(geometry_col: str) -> Column:
    """Parse a GeoJSON Polygon or MultiPolygon into polygons, each an array of rings. Other types return null."""
    return F.expr(f"""
        CASE get_json_object({geometry_col}, '$.type')
            WHEN 'Polygon' THEN array_compact(array(
                from_json({geometry_col}, 'coordinates array<{RING_TYPE}>').coordinates))
            WHEN 'MultiPolygon' THEN from_json({geometry_col}, 'coordinates array<array<{RING_TYPE}>>').coordinates
        END""")


def as_geojson(polygons: str, is_single: str) -> str:
    """Return SQL that converts an array of polygons to GeoJSON: a Polygon if `is_single`, otherwise a MultiPolygon."""
    return f"""
        CASE WHEN {polygons} IS NULL THEN NULL
             WHEN {is_single} THEN to_json(named_struct('type', 'Polygon', 'coordinates', get({polygons}, 0)))
             ELSE to_json(named_struct('type', 'MultiPolygon', 'coordinates', {polygons})) END"""


def is_closed(ring: str) -> str:
    """Return a SQL predicate for whether a ring's first and last vertices match. It is null for an empty ring."""
    return f"(slice(get({ring}, 0), 1, 2) = slice(try_element_at({ring}, -1), 1, 2))"


def close_ring(ring: str) -> str:
    """Return SQL that closes a ring by appending its first vertex, unless it is already closed."""
    return f"IF(NOT {is_closed(ring)}, concat({ring}, slice({ring}, 1, 1)), {ring})"


def explode_rings(shapes: DataFrame, geometry_col: str = "border") -> DataFrame:
    """Explode `geometry_col` into one row per `ring`, with `polygon_no` and `ring_no` (0 is the exterior ring)."""
    other_cols = [name for name in shapes.columns if name != geometry_col]
    return shapes.select(
        *other_cols,
        F.posexplode(parse_polygons(geometry_col)).alias("polygon_no", "polygon"),
    ).selectExpr(*other_cols, "polygon_no", "posexplode(polygon) AS (ring_no, ring)")


def explode_vertices(rings: DataFrame) -> DataFrame:
    """Explode `ring` as is into one row per vertex, with `vertex_no`, `longitude` and `latitude`."""
    other_cols = [name for name in rings.columns if name != "ring"]
    return rings.selectExpr(
        *other_cols, "posexplode(ring) AS (vertex_no, vertex)"
    ).selectExpr(
        *other_cols, "vertex_no", "vertex[0] AS longitude", "vertex[1] AS latitude"
    )


def explode_edges(rings: DataFrame) -> DataFrame:
    """Explode `ring` into one row per edge, closing open rings and dropping zero-length edges.

    `edge_no` is the index of the edge's start vertex.
    """
    other_cols = [name for name in rings.columns if name != "ring"]
    return (
        rings.selectExpr(
            *other_cols,
            "ring",
            "concat(slice(ring, 2, size(ring)), slice(ring, 1, 1)) AS next",
        )
        .selectExpr(
            *other_cols, "posexplode_outer(arrays_zip(ring, next)) AS (edge_no, ends)"
        )
        .selectExpr(
            *other_cols,
            "edge_no",
            "ends.ring[0] AS lon1",
            "ends.ring[1] AS lat1",
            "ends.next[0] AS lon2",
            "ends.next[1] AS lat2",
        )
        .filter("lon1 != lon2 OR lat1 != lat2")
    )


def outline_edges(borders: DataFrame) -> DataFrame:
    """Deduplicate rows and explode each GeoJSON `border` into edges.

    `outline` is a hash that distinguishes multiple borders of the same entity.
    """
    rings = explode_rings(
        borders.distinct().withColumn("outline", F.xxhash64("border"))
    )
    return explode_edges(rings.drop("polygon_no", "ring_no")).drop("edge_no")
