SELECT icao24, created_at, coalesce(before.risk_score, 0) AS old_score, coalesce(after.risk_score, 0) AS new_score,
       before.restricted_zone AS old_zone, after.restricted_zone AS new_zone
FROM {{top_scores}} AS before
FULL JOIN (WITH restricted_airspace AS {{zone_refresh}} FROM {{top_scores}}) AS after USING (icao24, created_at)
WHERE old_score != new_score
