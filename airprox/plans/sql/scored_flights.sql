-- Every flights row with the highest score of its pairs, or 0.
SELECT flights.*, coalesce(worst, 0) AS score
FROM flights LEFT JOIN (
    SELECT latitude, longitude, altitude, velocity, heading, max(risk_score) AS worst FROM {{risk_pairs}} GROUP BY ALL
) USING (latitude, longitude, altitude, velocity, heading)
