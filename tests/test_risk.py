"""Check zone distances, risk scores and views against hand-calculated values."""

import math

import pytest

from airprox.analytics import panels, risk
from airprox.functions import classes
from airprox.operators.zone_index import ZoneIndex
from tests.rows import at, make_border, make_flight, make_rectangle_ring, make_zone
from tests.support import make_dataframe

MILES_PER_DEGREE = math.radians(1) * 3958.760109


@pytest.fixture(scope="module")
def index(spark):
    zones = [
        make_zone("Ring", "CLOSED", 0, 0, 4, 4),
        make_zone("Edge", "CLOSED", 178, -1, 180, 1),
        make_zone("Wide", "RESTRICTED", -135, 45, -45, 70),
        make_zone("Large", "HIGH RISK", 60, 0, 70, 10),
        make_zone("Small", "HIGH RISK", 64, 4, 66, 6),
    ]
    borders = [
        make_border(
            "RING", [make_rectangle_ring(0, 0, 4, 4), make_rectangle_ring(1, 1, 3, 3)]
        ),
        make_border("Edge", [make_rectangle_ring(178, -1, 180, 1)]),
    ]
    return ZoneIndex.build(
        make_dataframe(spark, "restricted_airspace", zones),
        make_dataframe(spark, "country_borders", borders),
    )


def test_zone_distances(spark, index):
    cases = {
        "inside": ((0.5, 0.5), True, 0),
        "on a vertex": ((0, 0), False, 0),
        "on an edge": ((2, 4), False, 0),
        "rounds to inside": ((-0.0007, 2), False, 0),
        "a degree south": ((-1, 2), False, 1),
        "off a corner": ((0, -1.5), False, 1.5),
        "in the hole": ((2, 1.25), False, 0.25 * math.cos(math.radians(2))),
        "past 180": ((0, 181), False, 1),
        "under the bulge of a box": (
            (53, -90),
            None,
            math.degrees(math.atan(math.sqrt(2))) - 53,
        ),
        "above a box, in its bulge": ((71.5, -90), None, 0),
    }
    flights = [make_flight(name, *position) for name, (position, _, _) in cases.items()]
    flights += [
        make_flight("just too far", -1.999, 2),
        make_flight("across 180, outside the band", 0, -179.5),
    ]
    actual = risk.compute_zone_distances(
        make_dataframe(spark, "flights", flights), index
    ).collect()
    assert {row.icao24: (row.contained, row.miles_from_zone) for row in actual} == {
        name: (contained, round(degrees * MILES_PER_DEGREE, 1))
        for name, (_, contained, degrees) in cases.items()
    }


def test_scores_by_distance_and_severity(spark):
    severities = "array('CLOSED', 'HIGH RISK', 'RESTRICTED', 'closed', NULL)"
    scores = f"transform({severities}, severity -> {classes.risk_score('miles', 'severity')})"
    distances = "explode(array(0, 0.1, 69, 69.1, 138, 138.1)) AS distances(miles)"
    scores_df = spark.sql(
        f"SELECT {classes.zone_status('miles')}, {scores} FROM {distances}"
    )
    near = ("NEAR", [7, 5, 3, 2, 2])
    approaching = ("APPROACHING", [2] * 5)
    assert scores_df.collect() == [
        ("INSIDE", [10, 7, 5, 3, 3]),
        near,
        near,
        approaching,
        approaching,
        (None, [2] * 5),
    ]


def test_risk_view_excludes_stale_positions_and_prefers_smaller_zone(spark, index):
    flights_df = make_dataframe(
        spark,
        "flights",
        [
            make_flight("old", 5, 65, -120.001),
            make_flight("recent", 5, 65, -120),
            make_flight("new", 1, 61, 500),
        ],
    )
    risk.register_risk_view(flights_df, index, now=at(0))
    actual = spark.sql(
        "SELECT icao24, restricted_zone, risk_label FROM flight_risk_analytics ORDER BY 1"
    ).collect()
    assert actual == [("new", "Large", "🟠 HIGH"), ("recent", "Small", "🟠 HIGH")]


def test_exclude_policy_drops_flights_not_inside_borders_but_keeps_distant_box_matches(
    spark, index
):
    flights_df = make_dataframe(
        spark,
        "flights",
        [
            make_flight("on edge", 2, 4),
            make_flight("inside", 0.5, 0.5),
            make_flight("far box", 44, -90),
        ],
    )
    actual_df = risk.risk_view(
        flights_df, index, outside=risk.OutsideBorderPolicy.EXCLUDE
    ).select("icao24", "zone_status", "risk_score")
    assert sorted(actual_df.collect()) == [
        ("far box", None, 2),
        ("inside", "INSIDE", 10),
    ]


def test_alerts_round_half_up_and_have_display_titles(spark, index):
    flights_df = make_dataframe(
        spark, "flights", [make_flight("a", -0.005, 2, altitude=1000.5, velocity=138.5)]
    )
    alerts_df = panels.with_titles(
        panels.build_alert_feed(
            risk.risk_view(flights_df, index).selectExpr(
                "*", "created_at AS snapshot_time"
            )
        )
    )
    actual_df = alerts_df.select(
        "Risk Level", "Zone Status", "Miles From Zone", "Altitude ft", "Speed Knots"
    )
    assert actual_df.collect() == [("🟠 HIGH", "NEAR", 0, 1001, 139)]
