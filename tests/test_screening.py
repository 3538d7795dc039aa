"""Check flight plan screening against hand-calculated distances and densely sampled routes."""

import math
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from airprox.operators.zone_index import DistanceLimits
from tests.rows import make_border, make_flight_plan, make_rectangle_ring, make_zone
from tests.support import InputDataset

MILES_PER_DEGREE = math.radians(1) * 3958.760109
SAMPLE_STEP_MILES = 1


def test_route_lengths_across_holes_bands_boxes_and_antimeridian(spark, tmp_path):
    zones = [
        make_zone("Ring", "RESTRICTED", 0, -2, 4, 2),
        make_zone("Ring", "CLOSED", 80, 50, 81, 51),
        make_zone("Region", "HIGH RISK", 20, -1, 23, 1),
        make_zone("Dateline", None, 178, -1, 180, 1),
        make_zone("Wide", "RESTRICTED", -135, 45, -45, 70),
    ]
    borders = [
        make_border(
            "RING",
            [make_rectangle_ring(0, -2, 4, 2), make_rectangle_ring(1, -1, 2.5, 1)],
        ),
        make_border("Region", [make_rectangle_ring(20, -1, 30, 1)]),
    ]
    plans = [
        make_flight_plan(1, (0, -1), (0, 3), (0, 40)),
        make_flight_plan(2, (0, -179), (0, 177), (0, 179)),
        make_flight_plan(3, (40, -90), (80, -90)),
    ]
    dataset = InputDataset.of(
        spark,
        tmp_path,
        restricted_airspace=zones,
        country_borders=borders,
        flight_plans=plans,
    )
    arc_peak_latitude = math.degrees(math.atan(math.sqrt(2)))
    expected = {
        (1, "Ring", 10): (1, 2.5),
        (1, "Region", 7): (21, 5),
        (2, "Dateline", 3): (1, 3),
        (3, "Wide", 5): (arc_peak_latitude - 40, 72 - arc_peak_latitude),
    }
    actual = {
        (row.plan_id, row.restricted_zone, row.risk_score): row[-2:]
        for row in dataset.run("flight_plan_screening").collect()
    }
    assert actual == {
        key: pytest.approx(np.multiply(degrees, MILES_PER_DEGREE), abs=0.02)
        for key, degrees in expected.items()
    }


def sample_route(plan_id, waypoints):
    """Yield the midpoint of each sampling step, with its length and the distance flown before it, in miles."""
    coordinates = [
        point.values() for point in waypoints or [] if None not in point.values()
    ]
    coordinates = [
        np.radians([lat, lon])
        for lat, lon in coordinates
        if abs(lat) <= 90 and abs(lon) <= 180
    ]
    vectors = [
        np.array([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])
        for lat, lon in coordinates
    ]
    cumulative_miles = 0.0
    for start, end in pairwise(vectors):
        angle = 2 * np.arcsin(np.linalg.norm(end - start) / 2)
        miles = np.degrees(angle) * MILES_PER_DEGREE
        num_steps = math.ceil(miles / SAMPLE_STEP_MILES)
        for fraction in (np.arange(num_steps) + 0.5) / num_steps:
            x, y, z = (
                np.sin((1 - fraction) * angle) * start + np.sin(fraction * angle) * end
            )
            latitude, longitude = np.degrees(
                [math.atan2(z, math.hypot(x, y)), math.atan2(y, x)]
            )
            yield {
                "plan_id": plan_id,
                "latitude": latitude,
                "longitude": longitude,
                "before": cumulative_miles,
                "miles": miles / num_steps,
            }
            cumulative_miles += miles / num_steps


def test_screening_matches_routes_sampled_every_mile(world):
    plans = world.sql(
        "SELECT plan_id, waypoints FROM flight_plans ORDER BY plan_id LIMIT 60"
    ).fetchall()
    points_df = world.spark.createDataFrame(
        pa.Table.from_pylist([point for row in plans for point in sample_route(*row)])
    )
    inside_df = (
        world.inputs.zone_index(DistanceLimits.NONE)
        .measure(points_df)
        .filter("miles_from_zone = 0")
    )
    steps_by_key = defaultdict(list)
    for plan_id, country, *step in sorted(
        inside_df.select("plan_id", "country", "before", "miles").distinct().collect()
    ):
        steps_by_key[plan_id, country].append(step)

    rows = (
        world.run("flight_plan_screening")
        .filter(f"plan_id <= {plans[-1][0]}")
        .collect()
    )
    actual = {(row.plan_id, row.restricted_zone): row for row in rows}
    assert len(actual) == len(rows) and len(steps_by_key) > 10
    assert all(
        actual[key].miles_inside < 2 * SAMPLE_STEP_MILES
        for key in actual.keys() - steps_by_key.keys()
    )
    for key, inside_steps in steps_by_key.items():
        start_miles, step_miles = np.array(inside_steps).T
        num_segments = 1 + int((np.diff(start_miles) > 1.01 * SAMPLE_STEP_MILES).sum())
        assert actual[key].miles_inside == pytest.approx(
            step_miles.sum(), abs=(num_segments + 1) * SAMPLE_STEP_MILES
        ), key
        assert actual[key].miles_to_entry <= start_miles[0] + SAMPLE_STEP_MILES, key
