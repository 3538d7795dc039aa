"""Rerouting around closed airspace: detour costs between airfields and avoidance routes for individual aircraft."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airprox.analytics.closed_airspace import (
    get_closed_zone_borders,
    find_entering_positions,
)
from airprox.analytics.risk import POSITION_KEY
from airprox.functions import plane, sphere
from airprox.operators.containment import BorderIndex
from airprox.operators.crossings import clear_segments
from airprox.operators.grid import CELL_KEY, explode_segment_cells, with_cell
from airprox.operators.lookup import Lookup
from airprox.operators.rings import outline_edges
from airprox.operators.staging import (
    with_columns_evaluated_once,
    run_concurrently,
    repartition_for_parallelism,
    materialize,
    materialize_with_aggregate,
)
from airprox.operators.wavefront import (
    MOVES,
    OBSTACLE_BIT,
    FULLY_BLOCKED_MASK,
    ObstacleGrid,
    WorldGrid,
)

AIRFIELD_GRID = WorldGrid(1.0)

# A cell is an airfield if it contains at least 1/200 of all ground positions, so there are at most 200 airfields.
AIRFIELD_THRESHOLD_DIVISOR = 200

ROUTE_CELL_DEGREES = 0.5
SNAP_RADIUS_CELLS = 2


def compute_airfield_detours(
    flights: DataFrame, zones: DataFrame, borders: DataFrame
) -> DataFrame:
    """Compute the shortest path length in grid steps for each airfield pair, with and without avoiding closed airspace."""
    grid, spark = AIRFIELD_GRID, flights.sparkSession
    ground_positions = (
        with_cell(flights.where("altitude = 0"), grid.degrees)
        .selectExpr(f"{grid.number} AS cell")
        .dropna()
    )
    counts, total = materialize_with_aggregate(
        ground_positions.groupBy("cell").count(), "sum(count)"
    )
    airfields = counts.where(
        F.col("count") * AIRFIELD_THRESHOLD_DIVISOR >= (total or 0)
    )

    lat, lon = grid.centre("cell")
    cells = spark.range(grid.rows * grid.columns).toDF("cell")
    centres = cells.selectExpr("cell", f"{lat} AS latitude", f"{lon} AS longitude")
    closed_cells = _collect_cell_ids(
        BorderIndex.build(get_closed_zone_borders(zones, borders)).inside(
            centres, "zones"
        )
    )
    graph = ObstacleGrid(
        grid, closed_cells, np.full(len(closed_cells), FULLY_BLOCKED_MASK)
    )
    targets = _collect_cell_ids(airfields)

    def compute_path_lengths(airfield: pd.DataFrame) -> pd.DataFrame:
        source = airfield.cell.iloc[0]
        steps = graph.step_counts(source, targets)
        return pd.DataFrame({"source": source, "target": targets, "steps": steps})[
            targets > source
        ]

    path_lengths = (
        repartition_for_parallelism(airfields, "cell")
        .groupBy("cell")
        .applyInPandas(compute_path_lengths, "source int, target int, steps double")
    )
    endpoint_coords = zip(
        ("from_lat", "from_lon", "to_lat", "to_lon"),
        grid.centre("source") + grid.centre("target"),
    )
    return path_lengths.selectExpr(
        *(f"int(floor({degrees})) AS {name}" for name, degrees in endpoint_coords),
        "to_lat - from_lat + 180 - abs(180 - abs(to_lon - from_lon)) AS direct_steps",
        "try_cast(steps AS int) AS open_steps",
    )


def find_avoidance_routes(
    flights: DataFrame,
    zones: DataFrame,
    borders: DataFrame,
    cell_degrees: float = ROUTE_CELL_DEGREES,
    snap_radius_cells: int = SNAP_RADIUS_CELLS,
) -> DataFrame:
    """Route each position that is about to enter closed airspace to a point where its course is clear again.

    The route snaps to a grid of `cell_degrees`, which must divide 90, within `snap_radius_cells` of the aircraft. Its legs
    are straight in the longitude/latitude plane, and a move is blocked only if it intersects a closed border, so every
    gap wider than a cell diagonal is found. Compared with the shortest path that keeps that clearance from
    closed airspace, a route is longer by at most one diagonal at each end and per turn, and by 9 percent at the
    equator, 18 percent at latitude 60 and never more than 42 percent.

    If no route exists, `outcome` is 'no_way_out' when the aircraft is already in closed airspace or cannot reach the
    grid, and 'no_way_around' when no clear cell within 180 degrees along its course is reachable.
    """
    if not (90 / cell_degrees).is_integer():
        raise ValueError("cell_degrees must divide 90")
    grid = WorldGrid(cell_degrees)
    closed_borders = get_closed_zone_borders(zones, borders)
    border_index, graph = run_concurrently(
        flights.sparkSession,
        lambda: BorderIndex.build(closed_borders),
        lambda: _build_routing_graph(grid, closed_borders),
    )
    entering = find_entering_positions(flights, border_index).groupBy(
        *POSITION_KEY, "heading", "velocity"
    )
    entering = repartition_for_parallelism(
        entering.agg(F.expr("min(struct(minute, restricted_zone)) AS entry")),
        *POSITION_KEY,
    )
    open_cells = _build_open_cell_lookup(graph, border_index)
    with_start = _with_start_cell(
        entering, grid, snap_radius_cells, open_cells, border_index, closed_borders
    )
    requests = materialize(_with_goal_cell(with_start, grid, open_cells))

    def find_routes_to_goal(group: pd.DataFrame) -> pd.DataFrame:
        return group.assign(
            turns=graph.shortest_routes(group.start.to_numpy(), group.goal.iloc[0])
        )

    # One search covers all routes to the same goal, and the grid size bounds their number.
    start_goal_pairs = repartition_for_parallelism(
        requests.select("start", "goal").dropna().distinct(), "goal"
    )
    routes = Lookup.of(
        start_goal_pairs.groupBy("goal").applyInPandas(
            find_routes_to_goal, "start int, goal int, turns array<int>"
        )
    )

    (turn_lat, turn_lon), (goal_lat, goal_lon) = grid.centre("turn"), grid.centre(
        "goal"
    )
    line_expr = f"array_prepend(transform(turns, turn -> array({turn_lon}, {turn_lat})), array(longitude, latitude))"
    leg_miles = sphere.miles_between(
        "line[no - 1][1]", "line[no - 1][0]", "line[no][1]", "line[no][0]"
    )
    return with_columns_evaluated_once(
        routes.attach(requests, ["start", "goal"], "left"), f"{line_expr} AS line"
    ).selectExpr(
        *POSITION_KEY,
        "entry.restricted_zone",
        "entry.minute AS minutes_to_entry",
        """CASE WHEN start IS NULL THEN 'no_way_out' WHEN turns IS NULL THEN 'no_way_around'
                ELSE 'routed' END AS outcome""",
        f"{goal_lat} AS rejoin_latitude",
        f"{goal_lon} AS rejoin_longitude",
        f"{sphere.miles_between('latitude', 'longitude', goal_lat, goal_lon)} AS direct_miles",
        f"aggregate(sequence(1, array_size(turns)), 0D, (miles, no) -> miles + {leg_miles}) AS route_miles",
        "IF(line IS NULL, NULL, to_json(named_struct('type', 'LineString', 'coordinates', line))) AS route",
    )


def _collect_cell_ids(cells: DataFrame) -> np.ndarray:
    """Collect the sorted, distinct `cell` values to the driver. The result is bounded by the grid size."""
    return np.sort(np.array(cells.agg(F.collect_set("cell")).first()[0], np.int32))


def _build_routing_graph(grid: WorldGrid, closed_borders: DataFrame) -> ObstacleGrid:
    """Block moves that intersect a closed border and flag the cells it crosses. The result is bounded by the grid size."""
    cell_size = f"{grid.degrees}D"
    neighbours = explode_segment_cells(
        outline_edges(closed_borders), cell_size, plane.segment()
    )
    for axis in CELL_KEY:
        neighbours = neighbours.withColumn(f"from_{axis}", F.explode(F.lit([-1, 0, 1])))
        neighbours = neighbours.withColumn(axis, F.expr(f"{axis} + from_{axis}"))

    def is_blocked(north: int, east: int) -> str:
        """Test whether a move intersects the edge. Endpoints are sorted so rounding is the same in both directions."""
        offsets = sorted([(0.5, 0.5), (east + 0.5, north + 0.5)])
        endpoints = (
            (f"((cell_x + {x}D) * {cell_size})", f"((cell_y + {y}D) * {cell_size})")
            for x, y in offsets
        )
        return plane.intersects(tuple(endpoints), plane.segment())

    bit_exprs = [
        f"IF({is_blocked(*move)}, {1 << i}, 0)" for i, move in enumerate(MOVES)
    ]
    bit_exprs.append(f"IF(from_cell_x = 0 AND from_cell_y = 0, {OBSTACLE_BIT}, 0)")
    wrapped_x_expr = (
        f"pmod(cell_x + {grid.rows}, {grid.columns}) - {grid.rows} AS cell_x"
    )
    cell_masks = neighbours.selectExpr(
        f"{' | '.join(bit_exprs)} AS walls", wrapped_x_expr, "cell_y"
    )
    cell_masks = cell_masks.selectExpr(f"{grid.number} AS cell", "walls")
    cells, masks = (
        cell_masks.dropna().groupBy("cell").agg(F.bit_or("walls")).toArrow().columns
    )
    return ObstacleGrid(grid, cells.to_numpy(), masks.to_numpy())


def _build_open_cell_lookup(graph: ObstacleGrid, border_index: BorderIndex) -> Lookup:
    """Map each `cell` centred in open airspace to its connected `region` (numbered largest first) and `all_open` flag."""
    _, region_ids, region_sizes = np.unique(
        graph.regions(), return_inverse=True, return_counts=True
    )
    cell_ids = np.arange(len(region_ids), dtype=np.int32)
    size_ranks = np.argsort(np.argsort(-region_sizes, kind="stable"))
    all_open = ~np.isin(cell_ids, graph.cells[graph.walls & OBSTACLE_BIT > 0])
    table = pa.table(
        {"cell": cell_ids, "region": size_ranks[region_ids], "all_open": all_open}
    )
    lat, lon = graph.grid.centre("cell")
    cells = border_index.cells.rows.sparkSession.createDataFrame(table)
    centres = cells.selectExpr("*", f"{lat} AS latitude", f"{lon} AS longitude")
    return Lookup.of(
        border_index.locate(centres, "zones")
        .where("size(zones) = 0")
        .select(*table.column_names)
    )


def _with_start_cell(
    positions: DataFrame,
    grid: WorldGrid,
    snap_radius_cells: int,
    open_cells: Lookup,
    border_index: BorderIndex,
    closed_borders: DataFrame,
) -> DataFrame:
    """Add `start` and its `own_region`, choosing among cell centres in line of sight by largest region, then distance."""
    neighbours = with_cell(border_index.locate(positions, "zones"), grid.degrees)
    for axis in CELL_KEY:
        neighbours = neighbours.withColumn(
            axis,
            F.explode(
                F.sequence(
                    F.col(axis) - snap_radius_cells, F.col(axis) + snap_radius_cells
                )
            ),
        )
    with_cell_id = neighbours.selectExpr(
        "*", f"IF(size(zones) = 0, {grid.number}, NULL) AS cell"
    )
    neighbours = open_cells.attach(with_cell_id, ["cell"], "left")
    lat, lon = grid.centre("IF(region IS NULL, NULL, cell)")
    # Offset the start of the leg slightly, since the aircraft may be exactly on a border.
    endpoints = {"lon": ("longitude", lon), "lat": ("latitude", lat)}
    legs = neighbours.selectExpr(
        *positions.columns,
        "cell",
        "region",
        *(
            f"{origin} + 1e-9 * ({centre} - {origin}) AS {axis}1"
            for axis, (origin, centre) in endpoints.items()
        ),
        *(f"{centre} AS {axis}2" for axis, (_, centre) in endpoints.items()),
    )
    best_cell_expr = f"min(IF(is_clear, struct(region, {sphere.miles_between('lat1', 'lon1', 'lat2', 'lon2')}, cell), NULL))"
    best_cells = (
        clear_segments(legs, closed_borders)
        .groupBy(*positions.columns)
        .agg(F.expr(f"{best_cell_expr} AS choice"))
    )
    return best_cells.selectExpr(
        *positions.columns, "choice.cell AS start", "choice.region AS own_region"
    )


def _with_goal_cell(
    positions: DataFrame, grid: WorldGrid, open_cells: Lookup
) -> DataFrame:
    """Add `goal`: the first fully open cell on the course, past the entry point, that is reachable from `start`."""
    probes = positions.selectExpr(
        "*", f"explode(sequence(1, IF(start IS NULL, 1, {grid.rows}))) AS probe"
    )
    distance_expr = f"{sphere.radians_flown('velocity', 'entry.minute')} + probe * radians({grid.degrees}D) AS flown"
    lat, lon = sphere.destination("latitude", "longitude", "heading", "flown")
    points = with_columns_evaluated_once(
        with_columns_evaluated_once(probes, distance_expr),
        f"{lat} AS lat",
        f"{lon} AS lon",
    )
    with_cell_id = with_cell(points, grid.degrees, "lat", "lon").selectExpr(
        "*", f"{grid.number} AS cell"
    )
    candidates = open_cells.attach(
        with_cell_id, ["cell"], "left", "all_open AND region = own_region"
    )
    return candidates.groupBy(*positions.columns).agg(
        F.expr("min_by(cell, IF(all_open, probe, NULL)) AS goal")
    )
