"""Traffic risk exposure, aggregated by time, operator, zone and location."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airprox.analytics import risk
from airprox.functions import classes, clock, sphere
from airprox.operators.containment import zone_borders
from airprox.operators.graphs import connected_components
from airprox.operators.lookup import Lookup
from airprox.operators.ordered import first_row_per_key
from airprox.operators.rings import explode_rings, explode_vertices
from airprox.operators.zone_index import ZoneIndex

# An airline's callsign starts with its three-letter code and a flight number.
OPERATOR_PATTERN = "^([A-Za-z]{3})[0-9]"

# The quantile sketch's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

SCORE_COUNTS = tuple(
    f"count_if(risk_score = {score}) AS score_{score}"
    for score in classes.SCORES_INSIDE
)


def compute_kpi_timeline(flights: DataFrame, index: ZoneIndex) -> DataFrame:
    """Compute the dashboard's headline KPIs for each batch."""
    highest_risk = first_row_per_key(
        risk.risk_pairs(flights, index),
        risk.AIRCRAFT_BATCH_KEY,
        [*risk.RISK_SORT_ORDER, "restricted_zone"],
    )
    flagged_counts = highest_risk.groupBy("created_at").agg(
        F.count("*").alias("flagged"),
        F.expr(
            f"count(DISTINCT IF(zone_status = '{classes.INSIDE}', restricted_zone, NULL)) AS active_conflict_zones"
        ),
        *map(F.expr, SCORE_COUNTS),
    )
    traffic_counts = flights.groupBy("created_at").agg(
        F.count("*").alias("positions"), F.countDistinct("icao24").alias("aircraft")
    )
    return traffic_counts.join(flagged_counts, "created_at", "left").fillna(0)


def compute_operator_exposure(flights: DataFrame, index: ZoneIndex) -> DataFrame:
    """Aggregate each operator's traffic and its exposure to high risk and closed airspace."""
    operator_expr = f"nullif(upper(regexp_extract(callsign, '{OPERATOR_PATTERN}')), '') AS operator_code"
    with_operator = flights.selectExpr("*", operator_expr)
    keys = ["operator_code", "icao24"]
    scored = risk.get_max_risk_scores(
        with_operator, index, keys, at_least=classes.HIGH_SCORE
    )
    per_aircraft = (
        with_operator.select(*keys)
        .unionByName(scored, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.expr("count_if(risk_score IS NULL) AS positions"),
            F.count("risk_score").alias("high_risk"),
            F.expr(f"count_if(risk_score = {classes.TOP_SCORE}) AS closed"),
        )
    )
    return per_aircraft.groupBy("operator_code").agg(
        F.sum("positions").alias("positions"),
        F.count("*").alias("aircraft"),
        F.sum("high_risk").alias("high_risk_positions"),
        F.expr("sum(high_risk) / sum(positions) AS high_risk_share"),
        F.sum("closed").alias("closed_positions"),
        F.expr("count_if(closed > 0) AS closed_aircraft"),
    )


def build_risk_heatmap(flights: DataFrame, index: ZoneIndex) -> DataFrame:
    """Aggregate traffic density and risk by one-degree grid cell and hour."""
    tile_columns = {
        "hour_start": F.expr(clock.slot_start("created_at", timedelta(hours=1))),
        "cell_lat": F.expr("int(floor(latitude))"),
        "cell_lon": F.expr("int(floor(longitude))"),
    }
    binned = flights.filter(sphere.is_valid_coordinate()).withColumns(tile_columns)
    scored = risk.get_max_risk_scores(binned, index, list(tile_columns))
    return (
        binned.select(*tile_columns, "icao24", "altitude")
        .unionByName(scored, allowMissingColumns=True)
        .groupBy(*tile_columns)
        .agg(
            F.count("icao24").alias("positions"),
            F.countDistinct("icao24").alias("aircraft"),
            F.avg("altitude").alias("mean_altitude"),
            F.expr("coalesce(max(risk_score), 0) AS max_risk_score"),
            F.expr("coalesce(sum(risk_score), 0) / count(icao24) AS mean_risk_score"),
        )
    )


def build_zone_traffic_rollup(pairs: DataFrame) -> DataFrame:
    """Count distinct aircraft in `risk_pairs` by status for each zone, day and hour, with subtotals.

    Each aircraft is pre-aggregated to one row of flags per group. This allows plain counts instead of four
    distinct counts, for which Spark would expand every input row.
    """
    levels = ["restricted_zone", "flight_date", "flight_hour"]
    flags = {
        status.lower(): f"zone_status = '{status}'" for status in classes.STATUS_MILES
    }
    max_aggs = [F.max(name).alias(name) for name in (*flags, "risk_score")]
    flagged = pairs.selectExpr(
        "*",
        "to_date(created_at) AS flight_date",
        "hour(created_at) AS flight_hour",
        *(f"{condition} AS {name}" for name, condition in flags.items()),
    )
    hourly = flagged.groupBy("icao24", *levels).agg(*max_aggs)
    per_aircraft = hourly.groupingSets(
        [["icao24", *levels[:depth]] for depth in range(4)], "icao24", *levels
    ).agg(*max_aggs)

    # Add an all-null placeholder row so the grand total appears even when the input is empty.
    with_placeholder = per_aircraft.unionByName(
        pairs.sparkSession.range(1).drop("id"), allowMissingColumns=True
    )
    totals = with_placeholder.groupBy(*levels).agg(
        F.count("icao24").alias("aircraft"),
        *(F.count_if(name).alias(f"{name}_aircraft") for name in flags),
        F.max("risk_score").alias("max_risk_score"),
    )
    return totals.selectExpr(
        """CASE WHEN restricted_zone IS NULL THEN 'total' WHEN flight_date IS NULL THEN 'zone'
                WHEN flight_hour IS NULL THEN 'day' ELSE 'hour' END AS group_level""",
        "*",
    )


def compute_zone_quantiles(pairs: DataFrame) -> DataFrame:
    """Compute approximate altitude and distance percentiles per zone and status from `risk_pairs`."""
    percentiles = {"altitude": (10, 50, 90), "miles": (10, 50)}
    percentile_aggs = (
        F.percentile_approx(
            metric,
            [percentile / 100 for percentile in metric_percentiles],
            QUANTILE_ACCURACY,
        ).alias(metric)
        for metric, metric_percentiles in percentiles.items()
    )
    grouped = pairs.withColumnRenamed("miles_from_zone", "miles").groupBy(
        "restricted_zone", "zone_status"
    )
    return grouped.agg(F.count("*").alias("pairs"), *percentile_aggs).selectExpr(
        "restricted_zone",
        "zone_status",
        "pairs",
        *(
            f"{metric}[{i}] AS {metric}_p{percentile}"
            for metric in percentiles
            for i, percentile in enumerate(percentiles[metric])
        ),
    )


def group_zones_into_blocks(zones: DataFrame, borders: DataFrame) -> DataFrame:
    """Label each distinct `restricted_zone` with `block_name`, the minimum name in its connected component of adjacent zones."""
    vertices = explode_vertices(explode_rings(zone_borders(zones, borders).distinct()))
    zone_vertices = vertices.select("name", "longitude", "latitude").distinct()
    adjacent_zones = zone_vertices.selectExpr(
        "name AS one", "min(name) OVER (PARTITION BY longitude, latitude) AS other"
    )
    edges = adjacent_zones.union(zones.selectExpr("country", "country")).distinct()
    return connected_components(edges).selectExpr(
        "node AS restricted_zone", "component AS block_name"
    )


def compute_block_traffic(blocks: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add each block's zone count and distinct aircraft inside it (from `risk_pairs`) to the `group_zones_into_blocks` output."""
    inside = pairs.filter(F.col("zone_status") == classes.INSIDE).select(
        "restricted_zone", "icao24"
    )
    aircraft = (
        Lookup.of(blocks)
        .attach(inside, ["restricted_zone"])
        .select("block_name", "icao24")
        .distinct()
    )
    totals = (
        blocks.unionByName(aircraft, allowMissingColumns=True)
        .groupBy("block_name")
        .agg(
            F.count("restricted_zone").alias("block_zones"),
            F.count("icao24").alias("block_aircraft"),
        )
    )
    return blocks.join(totals, "block_name").select(
        "restricted_zone", "block_name", "block_zones", "block_aircraft"
    )
