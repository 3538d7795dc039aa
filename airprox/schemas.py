"""Explicit schemas for the monitor's inputs and core tables. Schemas are never inferred from data.

Timestamps are timezone-naive UTC. Coordinates are in degrees, altitudes in feet,
velocities in knots and vertical rates in feet per minute.
"""

_BOX_FIELDS = "min_lat double NOT NULL, max_lat double NOT NULL, min_lon double NOT NULL, max_lon double NOT NULL"

_STATE_VECTOR_FIELDS = """
    icao24 string NOT NULL, callsign string, latitude double NOT NULL, longitude double NOT NULL,
    altitude double, heading double, velocity double, vertical_rate double"""

FEED_POLLS = "poll_id bigint NOT NULL, polled_at timestamp_ntz NOT NULL, http_status int, body string"

POSITION_MESSAGES = (
    "message_id bigint NOT NULL, logged_at timestamp_ntz NOT NULL, payload string"
)

PUBLISHED_MESSAGES = (
    f"{POSITION_MESSAGES}, poll_id bigint NOT NULL, entry_no int NOT NULL"
)

REJECTED_MESSAGES = "message_id bigint NOT NULL, logged_at timestamp_ntz NOT NULL, reject_reason string, payload string"

FLIGHTS = (
    f"{_STATE_VECTOR_FIELDS}, reported_at string, created_at timestamp_ntz NOT NULL"
)

FLIGHT_PLANS = """
    plan_id bigint NOT NULL, icao24 string NOT NULL, callsign string, filed_at timestamp_ntz NOT NULL,
    waypoints array<struct<latitude: double, longitude: double>>"""

INGESTED_POSITIONS = f"message_id bigint NOT NULL, {FLIGHTS}"

ZONE_REPORTS = "report_id bigint NOT NULL, run_at timestamp_ntz NOT NULL, attempt int NOT NULL, response string"

COUNTRY_BOUNDS = f"country string NOT NULL, {_BOX_FIELDS}"

ZONES = f"""
    country string NOT NULL, reason string, {_BOX_FIELDS}, severity string, since date, updated_at timestamp_ntz NOT NULL"""

BORDER_FILES = (
    "file_id bigint NOT NULL, file_name string NOT NULL, geojson string NOT NULL"
)

NAME_OVERRIDES = "source_name string NOT NULL, country_name string NOT NULL"

REGION_ALIASES = "alias_name string NOT NULL, country_name string NOT NULL"

BORDERS = "country_name string NOT NULL, source_name string, iso_a3 string, border string NOT NULL"

RISK_VIEW = f"""
    {_STATE_VECTOR_FIELDS}, created_at timestamp_ntz NOT NULL, restricted_zone string NOT NULL, severity string,
    reason string, miles_from_zone double, zone_status string, flight_phase string, risk_score int,
    speed_category string, altitude_category string, heading_direction string, risk_label string"""

SNAPSHOT = f"{RISK_VIEW}, snapshot_time timestamp_ntz NOT NULL"
