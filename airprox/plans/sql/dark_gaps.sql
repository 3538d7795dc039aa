WITH seen AS (
    SELECT icao24, created_at, lead(created_at) OVER (PARTITION BY icao24 ORDER BY created_at) AS next_seen_at
    FROM (SELECT DISTINCT icao24, created_at FROM flights)
)
SELECT icao24, created_at AS last_seen_at, next_seen_at,
       (epoch_us(next_seen_at) - epoch_us(created_at)) / 1e6 AS gap_seconds,
       restricted_zone, zone_status, miles_from_zone, risk_score
FROM seen JOIN {{risk_history}} USING (icao24, created_at)
WHERE gap_seconds > 120 AND gap_seconds <= 1200 AND zone_status IN ('INSIDE', 'NEAR')
