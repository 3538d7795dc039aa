SELECT icao24, callsign, latitude, longitude, altitude, heading, velocity, vertical_rate, created_at,
       restricted_zone, severity, reason, miles_from_zone, zone_area, zone_status, risk_score, risk_label
FROM {{scored_pairs}}
WHERE in_current_view
