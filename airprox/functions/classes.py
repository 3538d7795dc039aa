"""Spark SQL CASE expressions that map distances, severities and flight data to statuses, scores and labels.

The first matching branch applies. A null input matches no WHEN clause and falls through to ELSE.
"""

from __future__ import annotations

from collections.abc import Iterable

INSIDE = "INSIDE"
NEAR = "NEAR"
APPROACHING = "APPROACHING"

# Alert distance thresholds around a zone, in miles: about one and two degrees of latitude.
NEAR_MILES = 69
APPROACHING_MILES = 138
STATUS_MILES = {INSIDE: 0, NEAR: NEAR_MILES, APPROACHING: APPROACHING_MILES}

# Known severities, most severe first, and their risk scores inside and near a zone.
CLOSED = "CLOSED"
SEVERITIES = (CLOSED, "HIGH RISK", "RESTRICTED")
SCORES_INSIDE = (10, 7, 5)
SCORES_NEAR = (7, 5, 3)
OTHER_SEVERITY_INSIDE = 3
LOWEST_SCORE = 2
HIGH_SCORE = 5
TOP_SCORE = SCORES_INSIDE[0]

# Lower bounds: inclusive for risk labels, exclusive for speed (knots) and altitude (feet) categories.
RISK_LABELS = {"🔴 CRITICAL": 8, "🟠 HIGH": HIGH_SCORE, "🟡 MEDIUM": 3}
SPEED_CATEGORIES = {"HIGH SPEED": 500, "CRUISE SPEED": 300, "LOW SPEED": 100}
ALTITUDE_CATEGORIES = {
    "HIGH ALTITUDE": 35000,
    "MID ALTITUDE": 20000,
    "LOW ALTITUDE": 10000,
}

# Compass sectors in degrees, with inclusive bounds.
HEADING_SECTORS = (
    ("NORTH", 315, 360),
    ("NORTH", 0, 45),
    ("EAST", 45, 135),
    ("SOUTH", 135, 225),
    ("WEST", 225, 315),
)

LEVEL_FEET_PER_MINUTE = 500
AIRBORNE_FEET = 1000
AIRBORNE_KNOTS = 50

IS_AIRBORNE = f"(altitude > {AIRBORNE_FEET} AND velocity > {AIRBORNE_KNOTS})"

# Whether a position is eligible for risk scoring. Can evaluate to null when a value is missing.
IS_ELIGIBLE = f"({IS_AIRBORNE} AND heading IS NOT NULL)"

IS_CLOSED = f"severity = '{CLOSED}'"


def _case_when(
    branches: Iterable[tuple[str, str | int]], otherwise: str | int | None = None
) -> str:
    when_clauses = " ".join(
        f"WHEN {condition} THEN {value!r}" for condition, value in branches
    )
    return f"CASE {when_clauses} ELSE {'NULL' if otherwise is None else repr(otherwise)} END"


def _case_by_severity(
    severity: str, values: Iterable[int], otherwise: int | None = None
) -> str:
    return _case_when(
        ((f"{severity} = '{name}'", value) for name, value in zip(SEVERITIES, values)),
        otherwise,
    )


def zone_status(miles: str) -> str:
    return _case_when(
        (f"{miles} <= {max_miles}", status)
        for status, max_miles in STATUS_MILES.items()
    )


def risk_score(miles: str, severity: str) -> str:
    inside_score = _case_by_severity(severity, SCORES_INSIDE, OTHER_SEVERITY_INSIDE)
    near_score = _case_by_severity(severity, SCORES_NEAR, LOWEST_SCORE)
    return f"CASE WHEN {miles} = 0 THEN {inside_score} WHEN {miles} <= {NEAR_MILES} THEN {near_score} ELSE {LOWEST_SCORE} END"


def risk_label(score: str) -> str:
    return _case_when(
        (
            (f"{score} >= {min_score}", label)
            for label, min_score in RISK_LABELS.items()
        ),
        "🟢 LOW",
    )


def severity_rank(severity: str) -> str:
    return _case_by_severity(severity, range(1, len(SEVERITIES) + 1))


def flight_phase(vertical_rate: str) -> str:
    is_climbing = f"{vertical_rate} > {LEVEL_FEET_PER_MINUTE}"
    is_descending = f"{vertical_rate} < -{LEVEL_FEET_PER_MINUTE}"
    return _case_when(
        [(is_climbing, "CLIMBING"), (is_descending, "DESCENDING")], "CRUISING"
    )


def speed_category(velocity: str) -> str:
    return _case_when(
        ((f"{velocity} > {knots}", name) for name, knots in SPEED_CATEGORIES.items()),
        "SLOW",
    )


def altitude_category(altitude: str) -> str:
    return _case_when(
        ((f"{altitude} > {feet}", name) for name, feet in ALTITUDE_CATEGORIES.items()),
        "VERY LOW",
    )


def heading_direction(heading: str) -> str:
    return _case_when(
        (f"{heading} BETWEEN {start} AND {end}", name)
        for name, start, end in HEADING_SECTORS
    )


# Aliased select expressions for the four classification columns of a position.
FLIGHT_CLASSES = (
    f"{flight_phase('vertical_rate')} AS flight_phase",
    f"{speed_category('velocity')} AS speed_category",
    f"{altitude_category('altitude')} AS altitude_category",
    f"{heading_direction('heading')} AS heading_direction",
)
