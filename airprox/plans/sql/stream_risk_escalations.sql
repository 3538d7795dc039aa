WITH flights AS MATERIALIZED {{position_ingest_stream}}, scores AS MATERIALIZED (
    SELECT DISTINCT ON (icao24, created_at)
           icao24, created_at, coalesce(risk_score, 0) AS score, restricted_zone, miles_from_zone
    FROM (SELECT DISTINCT icao24, created_at FROM flights) LEFT JOIN {{risk_pairs}} USING (icao24, created_at)
    ORDER BY score DESC, miles_from_zone, restricted_zone
)
SELECT icao24, created_at,
       if(created_at - lag(created_at) OVER track <= INTERVAL 2 MINUTE, lag(score) OVER track, 0) AS previous_score,
       score AS risk_score, restricted_zone, miles_from_zone
FROM scores
WINDOW track AS (PARTITION BY icao24 ORDER BY created_at)
QUALIFY score >= 5 AND score > previous_score
