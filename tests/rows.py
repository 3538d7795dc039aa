"""Builders for input rows. All names, places and reports in the tests are synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

BASE_TIME = datetime(2025, 3, 9, 12)


def at(seconds: float) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def make_rectangle_ring(
    west: float, south: float, east: float, north: float
) -> list[list[float]]:
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def make_multipolygon(*polygons: list) -> dict:
    if len(polygons) == 1:
        return {"type": "Polygon", "coordinates": polygons[0]}
    return {"type": "MultiPolygon", "coordinates": list(polygons)}


def make_border(name: str, *polygons: list) -> dict:
    return {"country_name": name, "border": json.dumps(make_multipolygon(*polygons))}


def make_bounding_box(
    country: str, west: float, south: float, east: float, north: float
) -> dict:
    return {
        "country": country,
        "min_lat": south,
        "max_lat": north,
        "min_lon": west,
        "max_lon": east,
    }


def make_zone(country: str, severity: str | None, *bounds: float, **overrides) -> dict:
    return {
        **make_bounding_box(country, *bounds),
        "severity": severity,
        "updated_at": BASE_TIME,
        **overrides,
    }


def make_aircraft_state(
    icao24: str, latitude: float, longitude: float, **overrides
) -> dict:
    defaults = {
        "callsign": "TST1",
        "altitude": 30000,
        "heading": 90,
        "velocity": 400,
        "vertical_rate": 0,
    }
    return {
        "icao24": icao24,
        "latitude": latitude,
        "longitude": longitude,
        **defaults,
        **overrides,
    }


def make_flight(
    icao24: str, latitude: float, longitude: float, seconds: float = 0, **overrides
) -> dict:
    return make_aircraft_state(
        icao24, latitude, longitude, **{"created_at": at(seconds), **overrides}
    )


def make_flight_plan(plan_id: int, *route: tuple[float | None, float | None]) -> dict:
    waypoints = [
        {"latitude": latitude, "longitude": longitude} for latitude, longitude in route
    ]
    return {
        "plan_id": plan_id,
        "icao24": f"{plan_id:06x}",
        "filed_at": BASE_TIME,
        "waypoints": waypoints,
    }


def make_message(
    message_id: int,
    seconds: float,
    icao24: str,
    latitude: float,
    longitude: float,
    **overrides,
) -> dict:
    fields = make_aircraft_state(
        icao24,
        latitude,
        longitude,
        **{"timestamp": f"{at(seconds).isoformat()}+00:00", **overrides},
    )
    return {
        "message_id": message_id,
        "logged_at": at(seconds),
        "payload": json.dumps(fields),
    }


def make_poll(poll_id: int, seconds: float, *aircraft: object, **overrides) -> dict:
    return {
        "poll_id": poll_id,
        "polled_at": at(seconds),
        "http_status": 200,
        "body": json.dumps({"ac": aircraft}),
        **overrides,
    }


def make_report(
    report_id: int, seconds: float, response: list | str | None, attempt: int = 1
) -> dict:
    text = json.dumps(response) if isinstance(response, list) else response
    return {
        "report_id": report_id,
        "run_at": at(seconds),
        "attempt": attempt,
        "response": text,
    }


def feature(admin: str | None, *polygons: list, **properties) -> dict:
    return {
        "properties": {"ADMIN": admin, **properties},
        "geometry": make_multipolygon(*polygons),
    }


def make_map_file(file_id: int, *features: object) -> dict:
    return {
        "file_id": file_id,
        "file_name": f"map{file_id}.geojson",
        "geojson": json.dumps({"features": features}),
    }
