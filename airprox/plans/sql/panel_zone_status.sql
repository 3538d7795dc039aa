SELECT zone_status AS status, count(DISTINCT icao24) AS flight_count
FROM {{snapshot_rebuild}}
GROUP BY ALL
ORDER BY flight_count DESC, status
