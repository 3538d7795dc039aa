"""A small synthetic dataset of edge cases. Malformed payloads and responses are intentional."""

from __future__ import annotations

import json
import math
import random

from tests.rows import (
    at,
    make_border,
    make_bounding_box,
    feature,
    make_flight,
    make_map_file,
    make_message,
    make_flight_plan,
    make_poll,
    make_report,
    make_rectangle_ring,
    make_zone,
)

SECONDS_PER_DAY = 86400
SHARED_ICAO24 = "000000"

L_SHAPED_RING = [[10, 10], [16, 10], [16, 13], [13, 13], [13, 16], [10, 16], [10, 10]]
BOW_TIE_RING = [[20, -4], [24, 0], [24, -4], [20, 0], [20, -4]]

# Aircraft start positions: in and around the zones, on both sides of the antimeridian, and near both poles.
HUBS = [
    (12.5, 13.2),
    (11, 9.6),
    (12, 16.3),
    (14.4, 14),
    (-2, 22),
    (-20, 179.9),
    (-19, -179.2),
    (82, 5),
    (89.8, 40),
    (46, -60),
    (58, -60),
    (-41.5, 62),
    (31, 31.3),
    (-89.9, 0),
    (0.1, -0.2),
]


def make_jagged_ring(
    lon: float, lat: float, radius: float, rng: random.Random, stretch: float = 1
) -> list[list[float]]:
    """Return a closed, star-shaped ring with short edges."""
    ring = []
    for step in range(150):
        angle = step / 150 * math.tau
        distance = radius * rng.uniform(0.8, 1)
        ring.append(
            [
                round(lon + stretch * distance * math.cos(angle), 4),
                round(lat + distance * math.sin(angle), 4),
            ]
        )
    return [*ring, ring[0]]


def make_tables() -> dict[str, list[dict]]:
    rng = random.Random(11)
    zones = _zones()
    return {
        "country_borders": _make_borders(rng),
        "restricted_airspace": zones,
        "country_bounds": [
            *{row["country"].lower().strip(): row for row in zones[::-1]}.values(),
            make_bounding_box("Far", 1, 1, 2, 2),
        ],
        "flights": _make_tracks(rng) + _make_edge_case_positions(rng),
        "flight_plans": _make_flight_plans(random.Random(12)),
        "position_messages": _make_messages(rng),
        "feed_polls": _make_polls(rng),
        "zone_reports": _make_zone_reports(),
        "border_files": _make_border_files(rng),
        "name_overrides": [
            {"source_name": "Old Elbow", "country_name": "Elbow"},
            {"source_name": "x", "country_name": "y"},
        ],
        "region_aliases": [
            {"alias_name": alias, "country_name": country}
            for alias, country in [("Elbow (West)", "Elbow")] * 2
            + [("Chained", "Elbow (West)"), ("Lost", "elbow")]
        ],
    }


def _make_flight_plans(rng: random.Random) -> list[dict]:
    def jitter_position(lat: float, lon: float) -> tuple[float, float]:
        return (
            max(-90, min(90, lat + rng.uniform(-4, 4))),
            (lon + rng.uniform(-6, 6) + 180) % 360 - 180,
        )

    routes = [[jitter_position(*hub) for _ in range(3)] for hub in HUBS]
    round_trip = [(10.5, 9), (None, 1), (10.5, 9), (10.5, 17), (91, 0), (10.5, 9)]
    polar_route = [(78, 0), (78, 180)]
    routes += [round_trip, polar_route, [(12.5, 12.5)], []]
    return [
        *(make_flight_plan(i, *route) for i, route in enumerate(routes)),
        {**make_flight_plan(99), "waypoints": None},
    ]


def _make_borders(rng: random.Random) -> list[dict]:
    elbow_polygons = [L_SHAPED_RING, make_rectangle_ring(11, 11, 12, 12)], [
        make_rectangle_ring(14, 14, 15.5, 15.5)[::-1]
    ]
    return [
        make_border("Elbow", *elbow_polygons),
        make_border("Elbow", *elbow_polygons),
        make_border("Elbow (West)", *elbow_polygons),
        make_border("ÖSTERN", [[[16, 10], [19, 11.5], [16, 13], [16, 13], [16, 10]]]),
        make_border("Third", [[[19, 11.5], [21, 10], [21, 13], [19, 11.5]]]),
        make_border("Twice", [make_rectangle_ring(29, 29, 31, 31)]),
        make_border("Twice", [make_jagged_ring(31, 31, 1.5, rng)]),
        make_border(
            "Dateline",
            [make_rectangle_ring(177, -22, 180, -18)],
            [make_rectangle_ring(-180, -21, -178.5, -19.5)],
        ),
        make_border("Polar", [make_jagged_ring(0, 82, 2.5, rng, stretch=6)]),
        make_border("Twisted", [BOW_TIE_RING]),
        make_border("Peaceful", [make_rectangle_ring(-1, -1, 0, 0)]),
    ]


def _zones() -> list[dict]:
    return [
        make_zone("Elbow", "CLOSED", 10, 10, 16, 16, reason="b"),
        make_zone("Elbow", "CLOSED", 10, 10, 16, 16, reason="b"),
        make_zone("Elbow", "CLOSED", 10, 10, 16, 16),
        make_zone("Elbow", "RESTRICTED", 10, 10, 14, 16, reason="a"),
        make_zone("Elbow (West)", "HIGH RISK", 10, 10, 10.5, 16, since=at(0).date()),
        make_zone("Östern", "HIGH RISK", 16, 10, 19, 13),
        make_zone("östern", None, 16, 10, 19, 13),
        make_zone("Third", "Closed", 19, 10, 21, 13),
        make_zone("Twice", "CLOSED", 29, 29, 32.5, 32.5),
        make_zone("\xa0Twice ", "ADVISORY", 29, 29, 32.5, 32.5),
        make_zone("Dateline", "CLOSED", 177, -22, 180, -18),
        make_zone("Polar", "CLOSED", -15, 79.5, 15, 84.5),
        make_zone("Twisted", "RESTRICTED", 20, -4, 24, 0),
        make_zone("Wide", "CLOSED", -130, 40, 10, 50, reason="x" * 3000),
        make_zone("Southern", "HIGH RISK", 60, -42, 64, -41),
    ]


def _make_tracks(rng: random.Random) -> list[dict]:
    """Generate tracks on three days, with one window spanning midnight and gaps right at the gap thresholds."""
    rows = []
    for start in (
        -3 * SECONDS_PER_DAY,
        -SECONDS_PER_DAY / 2 - 300,
        0,
        2 * SECONDS_PER_DAY,
    ):
        for i in range(45):
            (lat, lon), seconds = rng.choice(HUBS), start
            heading = rng.uniform(0, 360)
            velocity = rng.choice([90, 250, 480, 700])
            icao24 = (
                SHARED_ICAO24
                if i % 3 == 0
                else rng.choice([f"a{i:05x}"] * 9 + ["", f"A{i:05X}"])
            )
            for _ in range(14):
                fields = {
                    "callsign": rng.choice(
                        [
                            "ABC12",
                            "abc7",
                            "XYZ9",
                            "XYZ9",
                            "",
                            None,
                            " ABC1",
                            "ÄBC1",
                            "ſKY1",
                        ]
                    ),
                    "altitude": rng.choice(
                        [velocity * 70] * 9 + [0, 1000, 10000, 20000, 35000, None]
                    ),
                    "heading": rng.choice(
                        [round(heading % 360, 1)] * 12
                        + [0, 45, 135, 225, 315, 360, -1, 361, None]
                    ),
                    "velocity": rng.choice(
                        [velocity] * 12 + [50, 100, 300, 500.5, None]
                    ),
                    "vertical_rate": rng.choice([0, 500, -500, 501, -1800, None]),
                    "reported_at": rng.choice(
                        [f"{at(seconds - 1.25).isoformat()}+00:00"] * 5 + ["n/a", None]
                    ),
                }
                rows += [
                    make_flight(icao24, round(lat, 6), round(lon, 6), seconds, **fields)
                ] * rng.choice([1] * 9 + [2])
                gap_seconds = rng.choice(
                    [30] * 24 + [20, 40, 120, 120.000001, 600, 601, 1200, 1201]
                )
                degrees = velocity * gap_seconds / 3600 / 60
                heading = heading + rng.gauss(0, 8)
                lon = (
                    lon
                    + degrees
                    * math.sin(math.radians(heading))
                    / math.cos(math.radians(lat))
                    + 180
                ) % 360 - 180
                lat = max(
                    -89.99, min(89.99, lat + degrees * math.cos(math.radians(heading)))
                )
                seconds = seconds + gap_seconds
    return rows


def _make_edge_case_positions(rng: random.Random) -> list[dict]:
    boundary_grid = [
        (lat / 2, lon / 2) for lat in range(15, 38) for lon in range(15, 44)
    ]
    bow_tie_grid = [(lat, lon) for lat in range(-5, 2) for lon in range(19, 26)]
    extreme = [
        (90, 0),
        (-90, 180),
        (91, 12),
        (-95, 0),
        (-20, 180),
        (-20, -180),
        (-20, 181),
        (-19, 182),
        (12, -200.5),
        (12, 372),
        (0, 0),
        (-0.0, -0.5),
        (1e300, -1e300),
    ]
    worldwide = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(400)]
    northern = [(rng.uniform(36, 88), rng.uniform(-135, 30)) for _ in range(400)]
    positions = boundary_grid + bow_tie_grid + extreme + worldwide + northern
    rows = [
        make_flight(f"b{i:05x}", lat, lon, 2 * SECONDS_PER_DAY + 9000 + i % 3 * 60)
        for i, (lat, lon) in enumerate(positions)
    ]
    rows += [
        make_flight("c00001", lat, lon, 9000, altitude=0)
        for lat, lon in HUBS + [(11.5, 11.5), (90, 180)]
    ]
    for batch, spread in enumerate([0.3, 0.001, 0.3, 0.02]):
        cluster = [
            (12 + rng.uniform(0, spread), 8 + rng.uniform(0, spread))
            for _ in range(120)
        ]
        rows += [
            make_flight(SHARED_ICAO24, lat, lon, 5000 + 30 * batch)
            for lat, lon in cluster
        ]
    unbatched = [
        (rng.uniform(12, 12.1), rng.uniform(9.95, 10.05), rng.uniform(6000, 6080))
        for _ in range(900)
    ]
    return rows + [make_flight(SHARED_ICAO24, *position) for position in unbatched]


def _make_messages(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(700):
        (lat, lon), seconds = HUBS[i % 8], rng.uniform(-900, 900)
        timestamp = at(
            round(seconds) - rng.choice([0, 0, 0, 1.5, 120, 121, 599, 700, -100])
        ).isoformat()
        fields = {
            "timestamp": rng.choice(
                [f"{timestamp}+00:00"] * 9
                + [f"{timestamp}Z", "2025-02-30T00:00:00+00:00", None, 17]
            ),
            "callsign": rng.choice(["  ABC1 ", "\tABC2", None, 1234, True]),
            "altitude": rng.choice(
                [30000.25, 2000.15, 1000.04, 1000.05, "ground", None]
            ),
            "vertical_rate": rng.choice([-0.05, -500.05, "64", [1], {"a": 1}, False]),
        }
        icao24 = (
            SHARED_ICAO24
            if i % 3 == 0
            else rng.choice([f"a{i % 16:05x}"] * 9 + ["", 42])
        )
        position = lat + rng.uniform(-1.5, 1.5), lon + rng.uniform(-1.5, 1.5)
        rows.append(
            make_message(i * 7919 % 10007, round(seconds), icao24, *position, **fields)
        )
    rows += [
        {**row, "message_id": -i, "logged_at": at(rng.uniform(-3000, 890))}
        for i, row in enumerate(rows[::9], 1)
    ]
    rows += [
        make_message(30000 + i, 900 + i, f"d{i % 7}", lat, lon)
        for i, (lat, lon) in enumerate(HUBS)
    ]

    valid = json.dumps({"icao24": "e1", "latitude": 12.5, "longitude": 12.5})
    malformed = [
        None,
        "",
        " ",
        "null",
        "{}",
        f"[{valid}]",
        f"{valid} more",
        valid + valid,
        valid[:-1],
        valid.replace('"', "'"),
        valid.replace("12.5", '"12.5"', 1),
        valid.replace("longitude", "Longitude"),
        valid.replace('"e1"', "null"),
    ]
    return rows + [
        {"message_id": 20000 + i, "logged_at": at(1000 + i), "payload": payload}
        for i, payload in enumerate(malformed)
    ]


def _make_polls(rng: random.Random) -> list[dict]:
    field_choices = {
        "hex": [
            SHARED_ICAO24,
            SHARED_ICAO24,
            " A00001\t",
            "a00004",
            "\xa0a00005",
            "a00006",
            "a00007",
            "",
            7,
        ],
        "flight": ["ABC1    ", "　XYZ2", 12, None],
        "r": ["Q1-AAA", "Q1-BBB ", "", None],
        "t": ["VE10", " ", ["VE10"]],
        "desc": ["Glider", None],
        "alt_baro": [31000, 8000.55, 8000, "ground", "9000", True],
        "alt_geom": [31025, "ground", None],
        "track": [12.25, 270, "90"],
        "gs": [420.5, 130, 130, {"knots": 1}],
        "geom_rate": [0, 0.0, -640, "64"],
        "baro_rate": [0, 704, None],
        "seen_pos": [0, 1.5, 2, 3, 30, 30.01, "1"],
        "squawk": ["0042", "7700", "7500", 7600, "1200", "1200"],
        "emergency": ["none", "none", "", "general", "None", False],
        "category": ["A3", "A3", "A3", "", 3],
        "type": ["mlat", None],
        "dst": [1.5e3, "far"],
    }

    def make_aircraft() -> dict:
        lat, lon = rng.choice(HUBS)
        fields = {key: rng.choice(values) for key, values in field_choices.items()}
        fields |= {
            "lat": rng.choice([lat + rng.random()] * 9 + [str(lat), None]),
            "lon": lon,
        }
        return {key: value for key, value in fields.items() if rng.random() < 0.95}

    rows = [
        make_poll(
            i,
            i // 4 * 30 + i % 2 * 0.25,
            *(make_aircraft() for _ in range(25)),
            None,
            3,
            "x",
            [],
        )
        for i in range(16)
    ]
    failed_polls = [
        make_poll(100 + i, 500, make_aircraft(), http_status=status)
        for i, status in enumerate([None, 400, 503])
    ]
    bodies = [
        None,
        "",
        "<html>",
        "[]",
        "{}",
        '{"ac": []}',
        '{"ac": {"lat": 1}}',
        '{"ac": null}',
        '{"ac": [1]}',
        rows[0]["body"][:-2],
        rows[0]["body"] + "!",
        f"[{rows[0]['body']}]",
    ]
    return (
        rows
        + failed_polls
        + [
            make_poll(200 + i, 600, body=body, http_status=304)
            for i, body in enumerate(bodies)
        ]
    )


def _make_zone_reports() -> list[dict]:
    def make_entry(
        country: object, severity: object = "CLOSED", since: object = "2024-02-29"
    ) -> dict:
        return {
            "country": country,
            "severity": severity,
            "reason": f"It is {severity}.",
            "since": since,
            "min_lat": 0,
        }

    base_entries = [
        make_entry("Elbow"),
        make_entry(" ÖSTERN\n", "HIGH RISK", "2023-02-29"),
        make_entry("Twice", None, "2024-2-1"),
    ]
    mixed_entries = [
        *base_entries,
        make_entry("elbow"),
        make_entry("Elbow", "RESTRICTED", 2024),
        make_entry(" Nowhere ", 5),
        make_entry(None),
        "Elbow",
        None,
    ]
    base_json = json.dumps(base_entries)
    runs = [
        (-200 * SECONDS_PER_DAY, [mixed_entries]),
        (
            -2 * SECONDS_PER_DAY,
            [None, " \n", f"Sure:\n```\nnotes\n```json\n{base_json}\n```"],
        ),
        (
            -1.5 * SECONDS_PER_DAY,
            ["[]", f"{base_json} Hope this helps.", base_json[:-5]],
        ),
        (-SECONDS_PER_DAY / 2, [[make_entry("Nowhere")], base_entries]),
        (
            -SECONDS_PER_DAY / 4,
            [f"Here: {base_json}", f"```JSON\n{base_json}```", f"\xa0{base_json}"],
        ),
        (
            0,
            [
                [
                    make_entry("Twisted"),
                    *base_entries[1:],
                    make_entry("Dateline", "RESTRICTED"),
                ]
            ],
        ),
        (300, ['{"zones": []}']),
        (
            SECONDS_PER_DAY,
            [
                [
                    *mixed_entries,
                    make_entry("Twisted"),
                    make_entry("Polar"),
                    make_entry("Southern"),
                    make_entry("Elbow (West)"),
                ]
            ],
        ),
        (3 * SECONDS_PER_DAY, ["No answer."]),
    ]
    return [
        make_report(run * 10 - attempt, seconds, response, attempt)
        for run, (seconds, responses) in enumerate(runs)
        for attempt, response in enumerate(responses, 1)
    ]


def _make_border_files(rng: random.Random) -> list[dict]:
    angles = [i * 0.8 * math.pi for i in range(5)]
    star_ring = [
        [round(31 + 2 * math.sin(angle), 3), round(31 + 2 * math.cos(angle), 3)]
        for angle in angles
    ]
    complete_file = make_map_file(
        1,
        feature(
            "Old Elbow",
            [L_SHAPED_RING[:-1], make_rectangle_ring(11, 11, 12.5, 12)],
            ISO_A3="ELB",
        ),
        feature("", [BOW_TIE_RING], name="Twisted", ISO_A3=None),
        feature("Twice", [star_ring]),
        feature(
            "Twice",
            [make_rectangle_ring(29, 29, 31, 31)[::-1]],
            [make_rectangle_ring(30, 30, 32, 32)],
        ),
        feature(None, [[[0, 0], [0, 0], [1, 0], [1, 1], [1, 1]]]),
        {
            "properties": {"ADMIN": "Southern"},
            "geometry": {"type": "Point", "coordinates": [62, -41.5]},
        },
        {"properties": {"ADMIN": "Hollow"}, "geometry": {}},
        {"properties": {"name": "Void"}, "geometry": None},
        {"geometry": feature("", [make_rectangle_ring(3, 3, 4, 4)])["geometry"]},
        None,
    )
    return [
        complete_file,
        make_map_file(
            2,
            feature("Polar", [make_jagged_ring(0, 82, 2.5, rng, stretch=6)]),
            feature("Flat", [[[5, 5], [6, 6], [5, 5]]]),
        ),
        make_map_file(3),
        {**make_map_file(4), "geojson": complete_file["geojson"][:-9]},
        {**make_map_file(5), "geojson": '{"type": "FeatureCollection"}'},
    ]
