SELECT flight_phase AS phase, count(DISTINCT icao24) AS flight_count FROM {{snapshot_rebuild}} GROUP BY ALL
