SELECT CASE grouping(restricted_zone, flight_date, flight_hour)
           WHEN 0 THEN 'hour' WHEN 1 THEN 'day' WHEN 3 THEN 'zone' ELSE 'total' END AS group_level,
       restricted_zone, flight_date, flight_hour, count(DISTINCT icao24) AS aircraft,
       count(DISTINCT icao24) FILTER (zone_status = 'INSIDE') AS inside_aircraft,
       count(DISTINCT icao24) FILTER (zone_status = 'NEAR') AS near_aircraft,
       count(DISTINCT icao24) FILTER (zone_status = 'APPROACHING') AS approaching_aircraft,
       max(risk_score) AS max_risk_score
FROM (SELECT *, created_at::DATE AS flight_date, hour(created_at)::INT AS flight_hour FROM {{risk_pairs}})
GROUP BY ROLLUP (restricted_zone, flight_date, flight_hour)
