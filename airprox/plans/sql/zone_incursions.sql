WITH gaps AS (
    SELECT *, created_at - lag(created_at) OVER (PARTITION BY icao24, restricted_zone ORDER BY created_at) AS gap
    FROM {{risk_pairs}} WHERE zone_status = 'INSIDE'
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 2 MINUTE)
              OVER (PARTITION BY icao24, restricted_zone ORDER BY created_at) AS stay
    FROM gaps
)
SELECT icao24, restricted_zone, min(created_at) AS entered_at, max(created_at) AS last_inside_at,
       count(DISTINCT created_at) AS batches, max(risk_score) AS max_risk_score, min(altitude) AS min_altitude
FROM numbered
GROUP BY icao24, restricted_zone, stay
