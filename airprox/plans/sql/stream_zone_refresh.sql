WITH flights AS MATERIALIZED {{position_ingest_stream}}
SELECT created_at, zones_as_of, zones, count(worst) AS flagged, count(*) FILTER (worst = 10) AS score_10,
       count(*) FILTER (worst = 7) AS score_7, count(*) FILTER (worst = 5) AS score_5
FROM {{batch_runs}}
LEFT JOIN (SELECT created_at, icao24, max(risk_score) AS worst FROM {{pairs_as_of}} GROUP BY ALL) USING (created_at)
GROUP BY ALL
