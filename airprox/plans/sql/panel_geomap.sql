SELECT callsign AS flight, restricted_zone, severity, risk_label AS risk_level, risk_score, zone_status,
       miles_from_zone, altitude AS altitude_ft, heading, velocity AS speed_knots, flight_phase, icao24, latitude,
       longitude
FROM {{snapshot_rebuild}}
ORDER BY risk_score DESC, icao24
