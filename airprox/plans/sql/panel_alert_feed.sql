SELECT callsign AS flight, restricted_zone, severity, risk_label AS risk_level, zone_status,
       round(miles_from_zone)::BIGINT AS miles_from_zone, round(altitude)::BIGINT AS altitude_ft,
       round(velocity)::BIGINT AS speed_knots, flight_phase, snapshot_time AS last_seen
FROM {{snapshot_rebuild}} AS latest
ORDER BY risk_score DESC, latest.miles_from_zone, icao24
