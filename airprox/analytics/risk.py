"""Score positions against zones and build the risk view, which lists each aircraft with its highest-risk zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airprox.functions import classes, clock, plane
from airprox.operators.boxes import join_boxes
from airprox.operators.ordered import first_row_per_key
from airprox.operators.zone_index import BAND_DEGREES, DistanceLimits, ZoneIndex

RECENCY_WINDOW = timedelta(minutes=2)

# Identifies an aircraft within a batch.
AIRCRAFT_BATCH_KEY = ["icao24", "created_at"]
POSITION_KEY = [*AIRCRAFT_BATCH_KEY, "latitude", "longitude"]
STATE_COLUMNS = [
    "icao24",
    "callsign",
    "latitude",
    "longitude",
    "altitude",
    "heading",
    "velocity",
    "vertical_rate",
    "created_at",
]

PAIR_COLUMNS = [
    *STATE_COLUMNS,
    "restricted_zone",
    "severity",
    "reason",
    "miles_from_zone",
    "zone_area",
    "zone_status",
    "risk_score",
    "risk_label",
]
VIEW_COLUMNS = [
    *STATE_COLUMNS,
    "restricted_zone",
    "severity",
    "reason",
    "miles_from_zone",
    "zone_status",
    "flight_phase",
    "risk_score",
    "speed_category",
    "altitude_category",
    "heading_direction",
    "risk_label",
]

# On equal score and distance, prefer the smaller, more specific zone. The tie-breakers only ensure determinism.
RISK_SORT_ORDER = ["risk_score DESC", "miles_from_zone", "zone_area"]
_TIE_BREAKERS = [
    "created_at DESC",
    "restricted_zone",
    "severity",
    "reason",
    "latitude",
    "longitude",
    "callsign",
    "altitude",
    "heading",
    "velocity",
    "vertical_rate",
]


class OutsideBorderPolicy(Enum):
    """How to handle positions outside a known border. Each value is the SQL predicate that a pair must satisfy."""

    MEASURE = f"miles_from_zone <= {classes.APPROACHING_MILES}"
    EXCLUDE = "coalesce(contained, miles_from_zone < 999)"

    @property
    def reach(self) -> DistanceLimits:
        """The minimum distance limits an index needs to support this policy."""
        return (
            DistanceLimits.FULL
            if self is OutsideBorderPolicy.MEASURE
            else DistanceLimits.BOXES_ONLY
        )


POLICIES_BY_NAME = {
    "distance": OutsideBorderPolicy.MEASURE,
    "exclude": OutsideBorderPolicy.EXCLUDE,
}
VIEW_NAMES = {
    OutsideBorderPolicy.MEASURE: "flight_risk_analytics",
    OutsideBorderPolicy.EXCLUDE: "flight_risk_analytics_exclude",
}


def compute_zone_distances(
    positions: DataFrame,
    index: ZoneIndex,
    within: float | None = classes.APPROACHING_MILES,
) -> DataFrame:
    """Compute each position's distance to each indexed zone, limited to `within` miles unless it is None."""
    pairs = index.measure(positions.select(*POSITION_KEY))
    in_range = (
        pairs if within is None else pairs.filter(F.col("miles_from_zone") <= within)
    )
    return in_range.selectExpr(
        *POSITION_KEY,
        "country AS restricted_zone",
        "severity",
        "contained",
        "miles_from_zone",
    )


def find_zone_candidates(flights: DataFrame, zones: DataFrame) -> DataFrame:
    """Join each eligible position to the zones whose buffered bounding box contains it."""
    pairs = join_boxes(flights.filter(classes.IS_ELIGIBLE), zones, BAND_DEGREES)
    return pairs.selectExpr(
        *POSITION_KEY,
        "country AS restricted_zone",
        "severity",
        f"{plane.in_box()} AS in_box",
    )


def risk_pairs(
    positions: DataFrame,
    index: ZoneIndex,
    outside: OutsideBorderPolicy = OutsideBorderPolicy.MEASURE,
    matching: Sequence[str] = (),
) -> DataFrame:
    """Pair each eligible position with its nearby zones and add a risk score and label, without a shuffle."""
    pairs = index.measure(
        positions.filter(classes.IS_ELIGIBLE), matching=matching
    ).filter(outside.value)
    scored = pairs.selectExpr(
        *positions.columns,
        *(f"{expr} AS {name}" for name, expr in _risk_column_exprs().items()),
    )
    return scored.selectExpr("*", f"{classes.risk_label('risk_score')} AS risk_label")


def score_positions(
    positions: DataFrame, index: ZoneIndex, matching: Sequence[str] = ()
) -> DataFrame:
    """Score positions like `risk_pairs`, but keep every position. Unmatched rows have a null zone and a score of 0."""
    distances = index.measure(positions, classes.IS_ELIGIBLE, matching, keep_all=True)
    risk_exprs = (
        f"IF({OutsideBorderPolicy.MEASURE.value}, {expr}, NULL) AS {name}"
        for name, expr in _risk_column_exprs().items()
    )
    return distances.selectExpr(*positions.columns, *risk_exprs).fillna(
        {"risk_score": 0}
    )


def get_max_risk_scores(
    positions: DataFrame,
    index: ZoneIndex,
    passthrough_columns: Sequence[str],
    at_least: int = 0,
) -> DataFrame:
    """Return `passthrough_columns` and the maximum `risk_score` for each position with a pair scoring `at_least` or more.

    Only those positions are shuffled, each as one narrow row. Input order must be deterministic, as from a scan.
    """
    with_row_id = positions.filter(classes.IS_ELIGIBLE).withColumn(
        "row_no", F.monotonically_increasing_id()
    )
    pairs = risk_pairs(with_row_id, index).filter(F.col("risk_score") >= at_least)
    return (
        pairs.groupBy("row_no", *passthrough_columns)
        .agg(F.max("risk_score").alias("risk_score"))
        .drop("row_no")
    )


def _risk_column_exprs() -> dict[str, str]:
    return {
        "restricted_zone": "country",
        "severity": "severity",
        "reason": "reason",
        "miles_from_zone": "miles_from_zone",
        "zone_area": "(max_lat - min_lat) * (max_lon - min_lon)",
        "zone_status": classes.zone_status("miles_from_zone"),
        "risk_score": classes.risk_score("miles_from_zone", "severity"),
    }


def is_recent(flights: DataFrame, now: datetime | None = None) -> Column:
    """Return a predicate for rows created no earlier than two minutes before `now` (default: the latest batch time)."""
    return F.col("created_at") >= _resolve_batch_time(flights, now) - F.lit(
        RECENCY_WINDOW
    )


def get_latest_batch(
    flights: DataFrame, batch_time: datetime | None = None
) -> DataFrame:
    """Return the rows of the latest batch. Pass `batch_time`, if known, to avoid an extra scan."""
    return flights.filter(
        F.col("created_at") == _resolve_batch_time(flights, batch_time)
    )


def _resolve_batch_time(flights: DataFrame, batch_time: datetime | None) -> Column:
    return (
        F.expr(clock.timestamp_literal(batch_time))
        if batch_time
        else flights.agg(F.max("created_at")).scalar()
    )


def risk_view(
    flights: DataFrame,
    index: ZoneIndex,
    now: datetime | None = None,
    outside: OutsideBorderPolicy = OutsideBorderPolicy.MEASURE,
) -> DataFrame:
    """Return each recently seen aircraft with its highest-risk nearby zone."""
    return _select_highest_risk_pairs(
        risk_pairs(flights.filter(is_recent(flights, now)), index, outside), ["icao24"]
    )


def register_risk_view(
    flights: DataFrame,
    index: ZoneIndex,
    now: datetime | None = None,
    outside: OutsideBorderPolicy = OutsideBorderPolicy.MEASURE,
) -> DataFrame:
    """Register the `risk_view` output as a temp view under its name in `VIEW_NAMES`, and return it."""
    risk_view(flights, index, now, outside).createOrReplaceTempView(VIEW_NAMES[outside])
    return flights.sparkSession.table(VIEW_NAMES[outside])


def build_risk_history(flights: DataFrame, index: ZoneIndex) -> DataFrame:
    """Return the highest-risk zone per aircraft and batch."""
    return _select_highest_risk_pairs(risk_pairs(flights, index), AIRCRAFT_BATCH_KEY)


def _select_highest_risk_pairs(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    highest_risk = first_row_per_key(pairs, keys, [*RISK_SORT_ORDER, *_TIE_BREAKERS])
    return highest_risk.selectExpr("*", *classes.FLIGHT_CLASSES).select(*VIEW_COLUMNS)


def classify_positions(flights: DataFrame, now: datetime | None = None) -> DataFrame:
    """Classify each position and flag whether it is eligible and recent enough for the risk view."""
    passthrough_columns = [
        *AIRCRAFT_BATCH_KEY,
        "altitude",
        "heading",
        "velocity",
        "vertical_rate",
    ]
    labelled = flights.selectExpr(
        *passthrough_columns,
        *classes.FLIGHT_CLASSES,
        f"{classes.IS_ELIGIBLE} IS TRUE AS eligible",
    )
    return labelled.withColumn("recent", is_recent(flights, now))
