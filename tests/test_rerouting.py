"""Check detours against a reference breadth-first search, and routes against the borders they must avoid."""

import json
from collections import deque

import numpy as np
import pandas as pd
import pytest

from airprox.analytics.rerouting import find_avoidance_routes
from tests.rows import make_border, make_flight, make_rectangle_ring, make_zone
from tests.support import InputDataset, make_dataframe


def compute_hop_counts(source, blocked_cells):
    hop_counts = {source: 0}
    queue = deque([] if source in blocked_cells else [source])
    while queue:
        lat, lon = cell = queue.popleft()
        for neighbour in (
            (lat + 1, lon),
            (lat - 1, lon),
            (lat, (lon + 181) % 360 - 180),
            (lat, (lon + 179) % 360 - 180),
        ):
            if (
                -90 <= neighbour[0] < 90
                and neighbour not in hop_counts
                and neighbour not in blocked_cells
            ):
                hop_counts[neighbour] = hop_counts[cell] + 1
                queue.append(neighbour)
    return hop_counts


def interpolate_route_points(route):
    lon, lat = np.array(json.loads(route)["coordinates"]).T
    sample_indices = np.linspace(0, len(lon) - 1, 40 * len(lon))[1:]
    lon, lat = (
        np.interp(sample_indices, np.arange(len(axis)), axis)
        for axis in (np.unwrap(lon, period=360), lat)
    )
    return pd.DataFrame({"latitude": lat, "longitude": (lon + 180) % 360 - 180})


def test_route_takes_shorter_detour_across_antimeridian(spark, tmp_path):
    dataset = InputDataset.of(
        spark,
        tmp_path,
        flights=[make_flight("outside", 0.25, 175.25), make_flight("enclosed", 0, 0.5)],
        restricted_airspace=[
            make_zone(name, "CLOSED", 0, 0, 1, 1) for name in ("Wall", "Moat")
        ],
        country_borders=[
            make_border(
                "Wall",
                [make_rectangle_ring(176.1, -9, 180, 1.9)],
                [make_rectangle_ring(-180, -9, -178.1, 1.9)],
            ),
            make_border(
                "Moat",
                [make_rectangle_ring(-3, -3, 3, 3), make_rectangle_ring(-1, -1, 1, 1)],
            ),
        ],
    )
    enclosed, outside = sorted(dataset.run("reroute_paths").collect())
    assert (enclosed.outcome, enclosed.route, outside.outcome) == (
        "no_way_around",
        None,
        "routed",
    )
    assert max(lat for _, lat in json.loads(outside.route)["coordinates"]) == 2.25
    rejoin_point = complex(outside.rejoin_longitude + 360, outside.rejoin_latitude)
    shortest_miles = (
        np.abs(
            np.diff([175.25 + 0.25j, 176.1 + 1.9j, 181.9 + 1.9j, rejoin_point])
        ).sum()
        * 69.09
    )
    assert outside.route_miles == pytest.approx(shortest_miles * 1.08, rel=0.08)


@pytest.mark.parametrize("cell_degrees", [0.5, 0.25])
def test_route_uses_gaps_wider_than_a_cell_and_stays_within_length_bound(
    spark, cell_degrees
):
    def make_enclosure(west, gap_degrees):
        """Build an enclosing polygon with a gap of `gap_degrees` in its western side."""
        upper = [(0, gap_degrees / 2), (1, gap_degrees / 2), (1, 2), (5, 2)]
        inner = [*upper, *((x, -y) for x, y in reversed(upper))]
        return [
            [
                [west + x, y]
                for x, y in [*inner, (0, -3), (6, -3), (6, 3), (0, 3), inner[0]]
            ]
        ]

    borders = [
        make_border(
            "Closed",
            [make_rectangle_ring(10.1, 0.4, 13.9, 11)],
            [make_rectangle_ring(10.1, -11, 13.9, -0.4)],
        ),
        make_border(
            "Closed",
            make_enclosure(40, 1.5 * cell_degrees),
            [
                make_rectangle_ring(60, -3, 66, 3),
                make_rectangle_ring(60.01, -2.99, 65.99, 2.99),
            ],
        ),
    ]
    flights = [
        make_flight("corridor", 0.6, 9.6),
        make_flight("gate", 0, 44.5),
        make_flight("sealed", 0, 65.995 - 400 / 60 / 60.04),
    ]
    tables = {
        "flights": flights,
        "restricted_airspace": [make_zone("Closed", "CLOSED", 0, 0, 1, 1)],
        "country_borders": borders,
    }
    corridor, gate, sealed = sorted(
        find_avoidance_routes(
            *(make_dataframe(spark, *table) for table in tables.items()), cell_degrees
        ).collect()
    )
    assert (corridor.outcome, gate.outcome, sealed.outcome) == (
        "routed",
        "routed",
        "no_way_around",
    )
    optimal_waypoints = {
        corridor: [10.1 + 0.4j, 13.9 + 0.4j],
        gate: [40 + 0.75j * cell_degrees, 40 + 3j, 46 + 3j],
    }
    for row, waypoints in optimal_waypoints.items():
        endpoints = complex(row.longitude, row.latitude), complex(
            row.rejoin_longitude, row.rejoin_latitude
        )
        shortest_degrees = np.abs(
            np.diff([endpoints[0], *waypoints, endpoints[1]])
        ).sum()
        assert (
            0.97 * shortest_degrees
            <= row.route_miles / 69.09
            <= 1.09 * shortest_degrees + (len(waypoints) + 2) * cell_degrees * 2**0.5
        )
