"""Point-in-polygon as an equi-join: each grid cell stores only the edges needed to test its points.

Uses ray casting with the even-odd rule in the longitude/latitude plane; a point on an edge is outside. A ray cast due
east from a point crosses edges in the point's cell, and chains of edges that lie entirely east of it. Such a
chain is crossed an odd number of times if and only if exactly one of its endpoints is north of the point.
Chains end only at *gates*, the edges that cross the cell's eastern meridian. A cell therefore needs only
its own edges and the parity of the number of gates north of it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airprox.functions import plane
from airprox.operators.grid import CELL_KEY, cell_index, explode_box_cells, with_cell
from airprox.operators.lookup import Lookup
from airprox.operators.rings import outline_edges
from airprox.operators.staging import (
    with_columns_evaluated_once,
    repartition_for_parallelism,
)

CELL_DEGREES = 0.5


def split_outlines_by_cell(edges: DataFrame, key_col: str) -> DataFrame:
    """Return `edges` and `odd_gates` per `key_col`, outline and cell. Null `edges` means the cell is fully inside."""
    edges_with_bounds = edges.selectExpr(
        "*",
        "least(lat1, lat2) AS south",
        "greatest(lat1, lat2) AS north",
        f"{cell_index('greatest(lon1, lon2)', CELL_DEGREES)} AS last_x",
    )
    edge_cells = explode_box_cells(
        edges_with_bounds,
        CELL_DEGREES,
        "south",
        "north",
        "least(lon1, lon2)",
        "greatest(lon1, lon2)",
    )
    gate_lat = (
        "IF(cell_x < last_x, IF(lon1 > lon2, lat1, lat2), double('-inf')) AS gate_lat"
    )
    boundary_cells = (
        repartition_for_parallelism(edge_cells, "cell_x")
        .groupBy(key_col, "outline", *CELL_KEY)
        .agg(
            F.expr(
                f"collect_list(struct(lon1, lat1, lon2, lat2, south, north, {gate_lat})) AS edges"
            ),
            F.expr(
                f"count_if(cell_x < last_x AND cell_y = {cell_index('south', CELL_DEGREES)}) AS gates"
            ),
        )
    )
    window = f"OVER (PARTITION BY cell_x, outline, {key_col} ORDER BY cell_y DESC)"
    gate_counts = boundary_cells.selectExpr(
        "*", f"sum(gates) {window} AS passed", f"lead(cell_y) {window} AS next_y"
    )

    # When the running gate count is odd, all cells between this boundary cell and the next one south are interior.
    filled = gate_counts.selectExpr(
        "*",
        "explode(sequence(IF(passed % 2 = 1, next_y + 1, cell_y), cell_y)) AS filled_y",
    )
    return filled.selectExpr(
        key_col,
        "cell_x",
        "filled_y AS cell_y",
        "IF(filled_y = cell_y, edges, NULL) AS edges",
        "(passed - gates) % 2 = 1 AS odd_gates",
    )


def holds(piece: str, lat: str = "latitude", lon: str = "longitude") -> str:
    """Build a point-in-polygon SQL predicate. `piece` is the outline's struct for the point's grid cell."""
    edge, point = plane.segment("edge."), (lon, lat)
    crosses_ray = f"""CASE WHEN {lat} < edge.south OR {lat} > edge.north THEN false
                       WHEN NOT {plane.on_segment(edge, point)} THEN {plane.crosses_ray(edge, point)} END"""
    update_parity = (
        f"(inside, edge) -> (inside != (edge.gate_lat > {lat})) != {crosses_ray}"
    )
    return f"(aggregate({piece}.edges, {piece}.odd_gates, {update_parity}) IS TRUE)"


def zone_borders(zones: DataFrame, borders: DataFrame) -> DataFrame:
    """Join distinct zone names to borders on case-insensitive country name, returning `name` and `border`."""
    names = repartition_for_parallelism(
        zones.selectExpr("country AS name"), "name"
    ).distinct()
    return names.join(borders, F.expr("lower(name) = lower(country_name)")).select(
        "name", "border"
    )


@dataclass(frozen=True)
class BorderIndex:
    """Spatial index for finding the named borders that contain a point, without shuffling the points."""

    cells: Lookup

    @classmethod
    def build(cls, borders: DataFrame) -> BorderIndex:
        """Index rows with a `name` and a GeoJSON `border`. A name may have several borders."""
        pieces = split_outlines_by_cell(
            outline_edges(repartition_for_parallelism(borders, "name")), "name"
        )
        cells = pieces.groupBy(*CELL_KEY).agg(
            F.expr("collect_set(name) FILTER (WHERE edges IS NULL) AS covering"),
            F.expr(
                "collect_list(struct(name, edges, odd_gates)) FILTER (WHERE edges IS NOT NULL) AS pieces"
            ),
        )
        return cls(Lookup.of(cells))

    def locate(
        self,
        points: DataFrame,
        output_col: str,
        lat: str = "latitude",
        lon: str = "longitude",
    ) -> DataFrame:
        """Add `output_col`, an array of the distinct names of the borders containing each point (empty if none)."""
        return self._located(points, output_col, lat, lon, "left")

    def inside(
        self,
        points: DataFrame,
        output_col: str,
        lat: str = "latitude",
        lon: str = "longitude",
    ) -> DataFrame:
        """Like `locate`, but keep only the points inside at least one border."""
        return self._located(points, output_col, lat, lon, "inner").filter(
            f"size({output_col}) > 0"
        )

    def _located(
        self, points: DataFrame, output_col: str, lat: str, lon: str, how: str
    ) -> DataFrame:
        joined = self.cells.attach(
            with_cell(points, CELL_DEGREES, lat, lon), CELL_KEY, how
        )
        names_sql = f"array_union(covering, filter(pieces, piece -> {holds('piece', lat, lon)}).name)"
        with_names = joined.selectExpr(
            *points.columns, f"IF(size(pieces) > 0, {names_sql}, covering) AS holders"
        )
        return with_columns_evaluated_once(
            with_names, f"coalesce(holders, array()) AS {output_col}"
        ).drop("holders")
