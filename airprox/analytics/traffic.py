"""Zone-independent traffic analytics: country lookups, border crossings and hotspots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airprox.analytics.risk import AIRCRAFT_BATCH_KEY, POSITION_KEY
from airprox.analytics.tracks import CONTACT_GAP, fixes, steps
from airprox.functions import sphere
from airprox.operators.containment import BorderIndex
from airprox.operators.graphs import connected_components
from airprox.operators.grid import with_cell
from airprox.operators.staging import materialize, materialize_with_aggregate

BUSY_CELL_DEGREES = 0.5
BUSY_THRESHOLD_DIVISOR = 1000

HOTSPOT_CELL_DEGREES = 0.25
HOTSPOT_DENSITY_FACTOR = 2


def build_world_map(borders: DataFrame) -> BorderIndex:
    return BorderIndex.build(borders.selectExpr("country_name AS name", "border"))


def lookup_countries(flights: DataFrame, border_index: BorderIndex) -> DataFrame:
    """Return one row per position and containing country. Unmatched positions get one row with a null country."""
    located = border_index.locate(flights.select(*POSITION_KEY), "countries")
    return located.selectExpr(*POSITION_KEY, "explode_outer(countries) AS country_name")


def compute_country_flows(flights: DataFrame, border_index: BorderIndex) -> DataFrame:
    """Count border crossings per country pair. Null means outside every country, such as over the sea."""
    located = border_index.locate(fixes(flights), "countries").selectExpr(
        *AIRCRAFT_BATCH_KEY, "array_min(countries) AS country"
    )
    crossings = steps(located, CONTACT_GAP).filter(
        "country IS DISTINCT FROM previous.country"
    )
    flows = crossings.groupBy(
        F.col("previous.country").alias("from_country"),
        F.col("country").alias("to_country"),
    )
    return flows.agg(
        F.count("*").alias("crossings"), F.countDistinct("icao24").alias("aircraft")
    )


def count_positions_by_cell(flights: DataFrame, cell_degrees: float) -> DataFrame:
    """Count `positions` per grid cell. The cell count bounds each task's shuffle output, regardless of input size."""
    gridded = with_cell(flights.filter(sphere.is_valid_coordinate()), cell_degrees)
    return gridded.groupBy("cell_y", "cell_x").agg(F.count("*").alias("positions"))


def find_busy_cells(flights: DataFrame) -> DataFrame:
    """Return the cells that contain at least 1 / `BUSY_THRESHOLD_DIVISOR` of all positions.

    Counts are exact because the grid is too small to benefit from an approximate sketch.
    """
    counts = count_positions_by_cell(flights, BUSY_CELL_DEGREES)
    with_total = counts.withColumn("total", counts.agg(F.sum("positions")).scalar())
    return with_total.filter(f"positions * {BUSY_THRESHOLD_DIVISOR} >= total")


def find_hotspots(flights: DataFrame) -> DataFrame:
    """Return the dense cells, each labelled with its hotspot (a connected component of dense cells)."""
    counts, mean = materialize_with_aggregate(
        count_positions_by_cell(flights, HOTSPOT_CELL_DEGREES),
        "sum(positions) / count(*)",
    )
    row_stride = round(720 / HOTSPOT_CELL_DEGREES)
    dense_cells = counts.filter(
        F.col("positions") >= HOTSPOT_DENSITY_FACTOR * (mean or 0)
    )
    dense_cells = dense_cells.selectExpr("*", f"cell_y * {row_stride} + cell_x AS node")

    # Each cell has candidate edges to itself, its eastern neighbour and its three northern neighbours.
    offsets = F.lit([0, 1, row_stride - 1, row_stride, row_stride + 1])
    candidate_edges = dense_cells.withColumn("offset", F.explode(offsets)).selectExpr(
        "node AS one", "node + offset AS other"
    )
    edges = candidate_edges.join(
        dense_cells.selectExpr("node AS other"), "other", "left_semi"
    )
    labelled = materialize(dense_cells.join(connected_components(edges), "node"))
    hotspots = labelled.groupBy("component").agg(
        F.min_by("cell_y", "node").alias("hotspot_y"),
        F.min_by("cell_x", "node").alias("hotspot_x"),
        F.count("*").alias("hotspot_cells"),
        F.sum("positions").alias("hotspot_positions"),
    )
    return labelled.join(hotspots, "component").drop("component", "node")
