-- The highest score of each aircraft and batch, and the least zone name that gives it.
SELECT DISTINCT ON (icao24, created_at) icao24, created_at, risk_score, restricted_zone
FROM {{risk_pairs}}
ORDER BY risk_score DESC, restricted_zone
