SELECT DISTINCT ON (icao24, created_at)
       icao24, created_at, zones_as_of, restricted_zone, severity, miles_from_zone, zone_status, risk_score
FROM {{pairs_as_of}}
ORDER BY risk_score DESC, miles_from_zone, zone_area, restricted_zone, severity NULLS FIRST
