SELECT count(DISTINCT icao24) AS total_flights,
       (SELECT count(DISTINCT country) FROM restricted_airspace) AS restricted_zones,
       count(DISTINCT restricted_zone) FILTER (zone_status = 'INSIDE') AS active_conflict_zones,
       count(DISTINCT icao24) FILTER (risk_score = 10) AS inside_closed,
       count(DISTINCT icao24) FILTER (risk_score = 7) AS near_closed_or_inside_high_risk,
       count(DISTINCT icao24) FILTER (risk_score = 5) AS near_high_risk_or_inside_restricted
FROM {{snapshot_rebuild}}
