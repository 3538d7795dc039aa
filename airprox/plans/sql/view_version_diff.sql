WITH scores AS (
    SELECT icao24, coalesce(max(risk_score) FILTER (in_older_view), 0) AS old_score,
           coalesce(max(risk_score) FILTER (in_current_view), 0) AS new_score
    FROM (SELECT DISTINCT icao24, created_at FROM flights) LEFT JOIN {{scored_pairs}} USING (icao24, created_at)
    GROUP BY icao24, created_at
)
SELECT old_score, new_score, count(*) AS cases, count(DISTINCT icao24) AS aircraft FROM scores GROUP BY ALL
