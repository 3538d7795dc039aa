-- Each batch in flights with the last good run at its time, and the number of zones that the run lists.
SELECT created_at, run_at AS zones_as_of, coalesce(zones, 0) AS zones
FROM (SELECT DISTINCT created_at FROM flights)
ASOF LEFT JOIN (SELECT run_at, count(DISTINCT country) AS zones FROM {{reported_zones}} GROUP BY ALL)
  ON created_at >= run_at
