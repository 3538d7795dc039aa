WITH positions AS (SELECT icao24, created_at, altitude, heading, velocity, vertical_rate FROM flights)
SELECT *, coalesce(altitude > 1000 AND velocity > 50 AND heading IS NOT NULL, false) AS eligible,
       created_at >= max(created_at) OVER () - INTERVAL 2 MINUTE AS recent
FROM {{with_classes}}
