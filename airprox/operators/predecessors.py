"""An exact spatiotemporal nearest-neighbour join that scales linearly even where reports are dense.

Data is partitioned into regions: large 3D cubes, each for one ICAO address and time interval. Cubes need no special
handling at the poles or the antimeridian. Each point is a query in its own region and is replicated as a candidate to
the other regions in range. Each region is searched within one task, so a point is shuffled little more than once,
regardless of traffic density.

A region too large for one task is instead joined on smaller cubes, with candidates replicated to every cube in range.
A cube with many queries and many candidates is subdivided, and each subcube keeps only the candidates that can still
be the nearest to some point in it. This keeps one side of the join small in every cube.

Subdivision cannot separate reports with identical coordinates. These are aggregated into one candidate per short time
slot, and an ordered window then selects the matching report from the best candidate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airprox.functions import clock, sphere
from airprox.operators.ordered import first_row_per_key
from airprox.operators.report_trees import find_nearest_predecessors
from airprox.operators.staging import (
    with_columns_evaluated_once,
    materialize,
    materialize_with_aggregate,
)

REPORTS_PER_REGION = 500_000
DENSE_CUBE_THRESHOLD = 32

_RANGES_PER_REGION = 48
_AGES_PER_REGION = 15
_RANGES_PER_CUBE = 12
_SPLIT_FACTOR = 4
_MIN_CUBE_SIZE = 1e-9

_REPORT_KEY = ["icao24", "created_at", "latitude", "longitude"]
_TREE_ORDER = ["slot", "latitude", "longitude", "created_at"]
_BUCKET_KEY = ["cube", "icao24", "moment"]
_SITE_KEY = ["icao24", "latitude", "longitude", "slot"]
_CUBE_HASH_SQL = "xxhash64(icao24, moment, cube_x, cube_y, cube_z) AS cube"
_DISTANCE_MILES_SQL = sphere.miles_between(
    "offer.latitude", "offer.longitude", "latitude", "longitude"
)


@dataclass(frozen=True)
class SearchRange:
    """The maximum distance and the minimum and maximum age of a predecessor. All bounds are inclusive."""

    miles: float
    least_earlier: timedelta
    most_earlier: timedelta

    @property
    def radians(self) -> float:
        return self.miles / sphere.EARTH_RADIUS_MILES

    @property
    def leeway(self) -> timedelta:
        return self.most_earlier - self.least_earlier

    def is_timely(
        self, old_enough_at: str = "created_at", young_enough_at: str = "created_at"
    ) -> str:
        """Return a SQL predicate for whether the candidate in `offer` contains a report within the age bounds.

        The candidate's time span must be shorter than `leeway`.
        """
        min_age = clock.interval_literal(self.least_earlier)
        max_age = clock.interval_literal(self.most_earlier)
        return f"{old_enough_at} - offer.created_at >= {min_age} AND {young_enough_at} - offer.last_at <= {max_age}"


def with_predecessor(
    points: DataFrame, within: SearchRange, reports_per_region: int = REPORTS_PER_REGION
) -> DataFrame:
    """Add `parent`: the `node` of the nearest in-range position with the same ICAO address, or null.

    Ties are broken by lowest time, latitude and longitude. `points` is read several times and should be materialized.
    """
    is_complete = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in _REPORT_KEY))
    results = [points.filter(~is_complete).withColumn("parent", F.lit(None))]
    region_points = _explode_nearby_regions(points.filter(is_complete), within)
    skewed_regions, skewed_count = materialize_with_aggregate(
        region_points.groupBy("region")
        .count()
        .filter(F.col("count") > reports_per_region)
    )
    if skewed_count:
        skewed_points = materialize(
            region_points.join(F.broadcast(skewed_regions), "region", "left_semi")
        )
        results.append(
            _join_by_cube(
                skewed_points.filter("seeks").select(*points.columns),
                skewed_points,
                within,
            )
        )
        region_points = region_points.join(
            F.broadcast(skewed_regions), "region", "left_anti"
        )
    return reduce(
        DataFrame.unionByName, results, _search_regions(region_points, within)
    )


def _explode_nearby_regions(points: DataFrame, within: SearchRange) -> DataFrame:
    """Replicate each point to its own `region`, flagged by `seeks`, and to any other where it may be a predecessor."""
    region_size = within.radians * _RANGES_PER_REGION
    region_duration = within.most_earlier * _AGES_PER_REGION
    own_slot = clock.slot_index("created_at", region_duration)
    last_slot = clock.slot_index(
        f"created_at + {clock.interval_literal(within.most_earlier)}", region_duration
    )
    region_points = with_columns_evaluated_once(points, *sphere.unit_vector(""))
    region_points = _explode_nearby_cubes(
        region_points.selectExpr(
            "*", f"explode(sequence({own_slot}, {last_slot})) AS moment"
        ),
        within,
        region_size,
    )
    is_own_region = " AND ".join(
        [
            f"moment = {own_slot}",
            *(f"cube_{axis} = floor({axis} / {region_size}D)" for axis in "xyz"),
        ]
    )
    region_sql = "hash(icao24, moment, cube_x, cube_y, cube_z) AS region"
    return region_points.selectExpr(
        *points.columns, region_sql, f"{is_own_region} AS seeks"
    )


def _search_regions(region_points: DataFrame, within: SearchRange) -> DataFrame:
    schema = (
        region_points.drop("region", "seeks")
        .withColumn("parent", F.col("node"))
        .schema.toNullable()
    )
    partitioned = region_points.repartition("region").selectExpr(
        "*", f"{clock.slot_index('created_at', within.leeway)} AS slot"
    )
    sorted_points = partitioned.sortWithinPartitions("region", "icao24", *_TREE_ORDER)
    return sorted_points.mapInArrow(partial(_search_batches, within=within), schema)


def _search_batches(
    batches: Iterator[pa.RecordBatch], within: SearchRange
) -> Iterator[pa.RecordBatch]:
    age_bounds = np.timedelta64(within.least_earlier), np.timedelta64(
        within.most_earlier
    )
    for batch in _rebatch_by_region(batches):
        # Also group by ICAO address, because region hashes can collide across addresses.
        is_group_start = pc.or_(
            *(
                pc.not_equal(batch[name][1:], batch[name][:-1])
                for name in ("region", "icao24")
            )
        )
        group_ids = np.cumsum(np.r_[False, is_group_start])
        query_indices = np.flatnonzero(batch["seeks"])
        nearest = find_nearest_predecessors(
            group_ids,
            *(np.asarray(batch[name]) for name in _TREE_ORDER),
            query_indices,
            within.miles,
            age_bounds,
        )
        parents = batch["node"].take(pa.array(nearest, mask=nearest < 0))
        yield batch.drop_columns(["region", "seeks", "slot"]).take(
            query_indices
        ).append_column("parent", parents)


def _rebatch_by_region(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no region is split across batches."""
    buffer = []
    for batch in batches:
        last_region = batch["region"][-1]
        split_idx = batch["region"].index(last_region).as_py()
        if split_idx or (buffer and buffer[-1]["region"][-1] != last_region):
            yield pa.concat_batches([*buffer, batch[:split_idx]])
            buffer = []
        buffer.append(batch[split_idx:])
    if buffer:
        yield pa.concat_batches(buffer)


def _join_by_cube(
    points: DataFrame, reports: DataFrame, within: SearchRange
) -> DataFrame:
    """Add each point's `parent` from `reports`, which may contain duplicates."""
    cube_size = within.radians * _RANGES_PER_CUBE
    slot_duration = within.least_earlier + within.most_earlier
    points_xyz = with_columns_evaluated_once(points, *sphere.unit_vector(""))
    queries = _with_cube_key(
        points_xyz, clock.slot_index("created_at", slot_duration), cube_size
    )
    slotted_reports = reports.selectExpr(
        "*", f"{clock.slot_index('created_at', within.leeway)} AS slot"
    )
    sites = slotted_reports.groupBy(*_SITE_KEY).agg(
        F.min("created_at").alias("created_at"),
        F.max("created_at").alias("last_at"),
        F.min_by("node", "created_at").alias("node"),
    )
    candidates = _candidates_by_cube(
        with_columns_evaluated_once(materialize(sites), *sphere.unit_vector("")),
        within,
        slot_duration,
        cube_size,
    )

    results = []
    while cube_size > _MIN_CUBE_SIZE:
        dense_cubes, dense_count = materialize_with_aggregate(
            _find_dense_cubes(queries, candidates)
        )
        if not dense_count:
            break
        results.append(
            _match_nearest_candidates(
                *(
                    df.join(dense_cubes, "cube", "left_anti")
                    for df in (queries, candidates)
                ),
                within,
            )
        )
        cube_size /= _SPLIT_FACTOR
        queries = queries.join(dense_cubes, "cube", "left_semi").selectExpr(
            *points_xyz.columns, "cube AS whole"
        )
        queries = materialize(
            _with_cube_key(
                queries,
                clock.slot_index("created_at", slot_duration / _SPLIT_FACTOR),
                cube_size,
            )
        )
        candidates = candidates.join(dense_cubes, "cube", "left_semi").selectExpr(
            "cube AS whole", "icao24", "offer"
        )
        subcubes = queries.groupBy(
            "whole", *_BUCKET_KEY, "cube_x", "cube_y", "cube_z"
        ).agg(
            F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at")
        )
        candidates = materialize(
            _prune_dominated_candidates(
                candidates.join(subcubes, ["whole", "icao24"]), within, cube_size
            )
        )
    results.append(_match_nearest_candidates(queries, candidates, within))
    nearest = (df.select(*points.columns, "offer", "is_settled") for df in results)
    nearest, unresolved_count = materialize_with_aggregate(
        reduce(DataFrame.union, nearest), "count_if(NOT is_settled)"
    )
    resolved = nearest.filter("is_settled").selectExpr(
        *points.columns, "offer.node AS parent"
    )
    if not unresolved_count:
        return resolved
    return resolved.union(
        _as_of_join_candidates(
            nearest.filter("NOT is_settled"), slotted_reports, within
        ).select(*resolved.columns)
    )


def _find_dense_cubes(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    combined = queries.selectExpr("cube", "true AS seeks").union(
        candidates.selectExpr("cube", "false")
    )
    cube_counts = combined.groupBy("cube").agg(
        F.expr("least(count_if(seeks), count_if(NOT seeks)) AS smaller")
    )
    return cube_counts.filter(F.col("smaller") > DENSE_CUBE_THRESHOLD).select("cube")


def _with_cube_key(points_xyz: DataFrame, slot_sql: str, cube_size: float) -> DataFrame:
    cube_coords = (f"floor({axis} / {cube_size}D) AS cube_{axis}" for axis in "xyz")
    return points_xyz.selectExpr("*", f"{slot_sql} AS moment", *cube_coords).selectExpr(
        "*", _CUBE_HASH_SQL
    )


def _candidates_by_cube(
    sites: DataFrame, within: SearchRange, slot_duration: timedelta, cube_size: float
) -> DataFrame:
    time_bounds = (
        f"created_at + {clock.interval_literal(age)}"
        for age in (within.least_earlier, within.most_earlier)
    )
    sites = sites.selectExpr(
        "*",
        f"explode(sequence({', '.join(clock.slot_index(t, slot_duration) for t in time_bounds)})) AS moment",
    )
    candidate_sql = "struct(created_at, latitude, longitude, node, last_at) AS offer"
    return _explode_nearby_cubes(sites, within, cube_size).selectExpr(
        _CUBE_HASH_SQL, "icao24", "moment", candidate_sql
    )


def _explode_nearby_cubes(
    points_xyz: DataFrame, within: SearchRange, cube_size: float
) -> DataFrame:
    for axis in "xyz":
        index_bounds = ", ".join(
            f"floor(({axis} {sign} {within.radians}D) / {cube_size}D)" for sign in "-+"
        )
        points_xyz = points_xyz.selectExpr(
            "*", f"explode(sequence({index_bounds})) AS cube_{axis}"
        )
    return points_xyz


def _match_nearest_candidates(
    queries: DataFrame, candidates: DataFrame, within: SearchRange
) -> DataFrame:
    """Match each query point to its nearest candidate. If that candidate's first report is too old, keep all ties."""
    conditions = [f"own.{name} = other.{name}" for name in _BUCKET_KEY]
    conditions += [
        f"abs(latitude - offer.latitude) <= {math.degrees(within.radians) * 1.01}D",
        within.is_timely(),
    ]
    join_condition = F.expr(
        " AND ".join([*conditions, f"{_DISTANCE_MILES_SQL} <= {within.miles}"])
    )
    pairs = (
        queries.alias("own")
        .join(candidates.alias("other"), join_condition, "left")
        .select("own.*", "offer")
    )
    query_window = f"PARTITION BY node, {', '.join(_BUCKET_KEY)}"
    nearest = pairs.selectExpr(
        "*", f"rank() OVER ({query_window} ORDER BY {_DISTANCE_MILES_SQL}) AS place"
    ).filter("place = 1")
    is_too_old = (
        f"created_at - best.created_at > {clock.interval_literal(within.most_earlier)}"
    )
    with_best = nearest.selectExpr("*", f"min(offer) OVER ({query_window}) AS best")
    flagged = with_best.selectExpr("*", f"({is_too_old}) IS NOT TRUE AS is_settled")
    return flagged.filter("offer <=> best OR NOT is_settled")


def _as_of_join_candidates(
    queries: DataFrame, slotted_reports: DataFrame, within: SearchRange
) -> DataFrame:
    """Use an as-of join to set `parent` to the earliest report within the maximum age across a query's candidates."""
    probes = queries.selectExpr(
        "icao24",
        "offer.latitude",
        "offer.longitude",
        f"{clock.slot_index('offer.created_at', within.leeway)} AS slot",
        f"created_at - {clock.interval_literal(within.most_earlier)} AS created_at",
        "struct(*) AS seeker",
    )
    reports = slotted_reports.selectExpr(
        *_SITE_KEY,
        "created_at",
        "struct(created_at, latitude, longitude, node) AS report",
    )
    descending_window = f"PARTITION BY {', '.join(_SITE_KEY)} ORDER BY created_at DESC, report IS NULL ROWS UNBOUNDED PRECEDING"
    combined = probes.unionByName(
        reports.join(probes.select(*_SITE_KEY).distinct(), _SITE_KEY),
        allowMissingColumns=True,
    )
    next_report_sql = f"last(report, true) OVER ({descending_window}) AS report"
    matched = combined.selectExpr("seeker", next_report_sql).filter(
        "seeker IS NOT NULL"
    )
    return first_row_per_key(
        matched.selectExpr("seeker.*", "report", "report.node AS parent"),
        ["node"],
        ["report"],
    )


def _prune_dominated_candidates(
    candidates: DataFrame, within: SearchRange, cube_size: float
) -> DataFrame:
    """Drop candidates that are out of range of their cube, or farther than its pivot from every point in it.

    The pivot is the candidate closest to the cube's centre among those within the age bounds of every query point.
    Coordinates are relative to the cube's centre and scaled by its side length.
    """
    in_time_range = candidates.filter(within.is_timely("last_at", "first_at"))
    candidates_xyz = in_time_range.selectExpr(
        "*", *sphere.unit_vector("", "offer.latitude", "offer.longitude")
    )
    centred = with_columns_evaluated_once(
        candidates_xyz,
        *(
            f"{axis} / {cube_size}D - cube_{axis} - 0.5D AS own_{axis}"
            for axis in "xyz"
        ),
    )
    squared_distance = " + ".join(
        f"pow(greatest(abs(own_{axis}) - 0.501D, 0), 2)" for axis in "xyz"
    )
    in_range = centred.filter(
        f"sqrt({squared_distance}) <= {within.radians / cube_size}D"
    )
    rank_sql = f"IF({within.is_timely('first_at', 'last_at')}, {sphere.dot('own_', 'own_')}, NULL) AS rank"
    in_range = materialize(
        in_range.selectExpr(*_BUCKET_KEY, "offer", "own_x", "own_y", "own_z", rank_sql)
    )
    pivots = in_range.groupBy(*_BUCKET_KEY).agg(
        *(F.min_by(f"own_{axis}", "rank").alias(f"rival_{axis}") for axis in "xyz")
    )
    squared_distance_diff = " + ".join(
        f"(own_{axis} - rival_{axis}) * (own_{axis} + rival_{axis})" for axis in "xyz"
    )
    l1_distance = " + ".join(f"abs(own_{axis} - rival_{axis})" for axis in "xyz")
    non_dominated = in_range.join(pivots, _BUCKET_KEY).filter(
        f"({squared_distance_diff} > 1.001 * ({l1_distance})) IS NOT TRUE"
    )
    return non_dominated.select(*_BUCKET_KEY, "offer")
