"""The core spatial join of positions to restricted zones, using borders with a bounding box fallback."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airprox.functions import plane, sphere
from airprox.functions.plane import Rectangle
from airprox.operators import boxes, containment
from airprox.operators.grid import CELL_KEY, cell_index, with_cell
from airprox.operators.lookup import Lookup
from airprox.operators.nearest_edge import (
    MAX_DISTANCE_DEGREES,
    GLOBAL_BOUNDS,
    EdgeIndex,
)
from airprox.operators.rings import BOX_AS_BORDER, outline_edges
from airprox.operators.staging import (
    run_concurrently,
    repartition_for_parallelism,
    materialize,
)

# A position is a candidate for a zone if it is in the zone's band: the bounding box buffered by this many degrees.
BAND_DEGREES = 2.0

# Maximum distance measured to a border, in degrees of arc: just over 138 miles.
REACH_DEGREES = 2.01

# Distances under 0.05 miles round to 0 and therefore count as inside.
ROUNDING_DEGREES = 0.001

# Halving the cell size doubles the index size and halves the work per position. Must be a power of two.
CELL_DEGREES = 1.0

# Zones with the same name and bounding box share a shape, which is indexed once.
_SHAPE_HASH_SQL = (
    "xxhash64(lower(country), min_lat, max_lat, min_lon, max_lon) AS shape"
)
_OUTLINE_COLUMNS = ["shape", *plane.BBOX_COLUMNS, "has_border"]


class DistanceLimits(Enum):
    """Maximum distances measured to borders and bounding boxes, in degrees of arc. Lower limits greatly shrink the index."""

    FULL = REACH_DEGREES, MAX_DISTANCE_DEGREES
    NEARBY = REACH_DEGREES, REACH_DEGREES
    BOXES_ONLY = 0, MAX_DISTANCE_DEGREES
    INSIDE = ROUNDING_DEGREES, ROUNDING_DEGREES
    NONE = 0, 0


@dataclass(frozen=True)
class ZoneIndex:
    """A grid-based spatial index of zones and their outlines. Build it once and reuse it for any number of positions.

    Its size depends on the zones and borders, not on traffic volume, so positions are normally joined in
    the task that reads them, without a shuffle.
    """

    zones: Lookup
    shapes: Lookup
    pieces: Lookup
    edges: EdgeIndex
    pairs_if: str

    @classmethod
    def build(
        cls,
        zones: DataFrame,
        borders: DataFrame,
        limits: DistanceLimits = DistanceLimits.FULL,
        cell_degrees: float = CELL_DEGREES,
    ) -> ZoneIndex:
        """Build an index that matches `zones` to positions within their bands."""
        shapes = _build_zone_shapes(zones, borders, limits)
        zone_lookup, shape_lookup, outline_indexes = run_concurrently(
            zones.sparkSession,
            lambda: Lookup.of(zones.selectExpr("*", _SHAPE_HASH_SQL)),
            lambda: boxes.box_cells(
                shapes.select(*_OUTLINE_COLUMNS).distinct(), BAND_DEGREES
            ),
            lambda: _index_outlines(
                shapes, plane.box_bounds(BAND_DEGREES), cell_degrees
            ),
        )
        return cls(
            zone_lookup,
            shape_lookup,
            *outline_indexes,
            pairs_if=plane.in_box(BAND_DEGREES),
        )

    @classmethod
    def beyond_bands(cls, zones: DataFrame, borders: DataFrame) -> ZoneIndex:
        """Build an index that matches `zones` to positions outside their bands but within the distance limit."""
        shapes = _build_zone_shapes(zones, borders, DistanceLimits.NEARBY)
        zone_lookup, (piece_lookup, edge_index) = run_concurrently(
            zones.sparkSession,
            lambda: Lookup.of(zones.selectExpr("*", _SHAPE_HASH_SQL)),
            lambda: _index_outlines(
                shapes, GLOBAL_BOUNDS, CELL_DEGREES, with_places=True
            ),
        )
        covered_cells = _to_box_grid(piece_lookup.rows, containment.CELL_DEGREES)
        by_grid_column = covered_cells.union(
            _to_box_grid(edge_index.cells(), edge_index.cell_degrees)
        ).groupBy("shape", "cell_x")
        cells = by_grid_column.agg(
            F.expr("explode(sequence(min(cell_y), max(cell_y))) AS cell_y")
        )
        shape_lookup = Lookup.of(
            shapes.select(*_OUTLINE_COLUMNS).distinct().join(cells, "shape")
        )
        return cls(
            zone_lookup,
            shape_lookup,
            piece_lookup,
            edge_index,
            pairs_if=f"NOT {plane.in_box(BAND_DEGREES)}",
        )

    def measure(
        self,
        positions: DataFrame,
        where: str = "true",
        matching: Sequence[str] = (),
        keep_all: bool = False,
    ) -> DataFrame:
        """Join positions to zones, returning the columns of both plus `contained` and `miles_from_zone`.

        `contained` is null for a zone without a border. Beyond the index's distance limit, the distance is null or
        overestimated. Positions must satisfy `where`, and `matching` lists additional join keys. With
        `keep_all`, left joins preserve every position at least once, with nulls in unmatched rows.
        """
        gridded_positions = with_cell(positions, boxes.CELL_DEGREES)
        join_type = "left" if keep_all else "inner"
        candidates = self.shapes.attach(
            gridded_positions, CELL_KEY, join_type, f"{self.pairs_if} AND ({where})"
        ).drop(*CELL_KEY)
        with_containment = self.pieces.attach(
            with_cell(candidates, containment.CELL_DEGREES),
            ["shape", *CELL_KEY],
            "left",
        ).selectExpr(
            *positions.columns,
            "shape",
            "has_border",
            f"""CASE WHEN has_border THEN (is_covered OR exists(pieces, piece -> {containment.holds("piece")})) IS TRUE
                     WHEN NOT has_border THEN {sphere.in_arc_box()} END AS inside""",
        )
        # Join the zone attributes last to avoid carrying their string columns through the geometry steps.
        return self.zones.attach(
            self.edges.measure(with_containment, wanted="NOT inside"),
            ["shape", *matching],
            join_type,
        ).selectExpr(
            "* EXCEPT (shape, has_border, inside, radians)",
            "IF(has_border AND country IS NOT NULL, inside, NULL) AS contained",
            f"IF(country IS NULL, NULL, IF(inside, 0D, {sphere.rounded_miles('radians')})) AS miles_from_zone",
        )


def _build_zone_shapes(
    zones: DataFrame, borders: DataFrame, limits: DistanceLimits
) -> DataFrame:
    """Join each distinct zone name and bounding box to its borders by lower-cased name, falling back to the box."""
    border_limit, box_limit = limits.value
    distinct_shapes = repartition_for_parallelism(
        zones.selectExpr(
            _SHAPE_HASH_SQL, "lower(country) AS name", *plane.BBOX_COLUMNS
        ),
        "shape",
    ).distinct()
    return distinct_shapes.join(
        borders, F.expr("name = lower(country_name)"), "left"
    ).selectExpr(
        "shape",
        *plane.BBOX_COLUMNS,
        "border IS NOT NULL AS has_border",
        f"IF(border IS NULL, {box_limit}D, {border_limit}D) AS reach",
        f"coalesce(border, {BOX_AS_BORDER}) AS border",
    )


def _index_outlines(
    shapes: DataFrame, bounds: Rectangle, cell_degrees: float, with_places: bool = False
) -> tuple[Lookup, EdgeIndex]:
    edges = materialize(outline_edges(shapes))

    def build_piece_lookup() -> Lookup:
        by_cell = containment.split_outlines_by_cell(
            edges.filter("has_border"), "shape"
        ).groupBy("shape", *CELL_KEY)
        pieces = F.expr("collect_list(struct(edges, odd_gates)) AS pieces")
        return Lookup.of(
            by_cell.agg(F.expr("any(edges IS NULL) AS is_covered"), pieces)
        )

    def build_edge_index() -> EdgeIndex:
        return EdgeIndex.build(edges, bounds, cell_degrees, with_places=with_places)

    return run_concurrently(shapes.sparkSession, build_piece_lookup, build_edge_index)


def _to_box_grid(cells: DataFrame, cell_degrees: float) -> DataFrame:
    return cells.selectExpr(
        "shape",
        *(
            f"{cell_index(f'{column} * {cell_degrees}D', boxes.CELL_DEGREES)} AS {column}"
            for column in CELL_KEY
        ),
    )
