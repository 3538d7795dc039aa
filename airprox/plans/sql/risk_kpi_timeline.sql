SELECT created_at, positions, aircraft, count(icao24) AS flagged,
       count(DISTINCT restricted_zone) FILTER (zone_status = 'INSIDE') AS active_conflict_zones,
       count(*) FILTER (risk_score = 10) AS score_10, count(*) FILTER (risk_score = 7) AS score_7,
       count(*) FILTER (risk_score = 5) AS score_5
FROM (SELECT created_at, count(*) AS positions, count(DISTINCT icao24) AS aircraft FROM flights GROUP BY ALL)
LEFT JOIN {{risk_history}} USING (created_at)
GROUP BY ALL
