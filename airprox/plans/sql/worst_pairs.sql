-- The worst of the scored `candidates` for each icao24 and period, in the columns of the risk view.
WITH positions AS (
    SELECT DISTINCT ON (icao24, period) * FROM candidates
    ORDER BY risk_score DESC, miles_from_zone, zone_area, created_at DESC, restricted_zone, severity NULLS FIRST,
             reason NULLS FIRST, latitude, longitude, callsign NULLS FIRST, altitude, heading, velocity,
             vertical_rate NULLS FIRST
)
SELECT icao24, callsign, latitude, longitude, altitude, heading, velocity, vertical_rate, created_at,
       restricted_zone, severity, reason, miles_from_zone, zone_status, flight_phase, risk_score, speed_category,
       altitude_category, heading_direction, risk_label
FROM {{with_classes}}
