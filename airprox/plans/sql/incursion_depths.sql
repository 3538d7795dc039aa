WITH points AS (FROM flights),
probes AS MATERIALIZED (SELECT *, lower(restricted_zone) AS shape FROM {{zone_holders}} WHERE is_closed),
arcs AS (SELECT *, lower(country_name) AS shape FROM {{border_segments}})
SELECT icao24, created_at, latitude, longitude, restricted_zone, round(miles, 1) AS depth_miles
FROM flights JOIN probes USING (latitude, longitude) JOIN {{nearest_arcs}} USING (shape, latitude, longitude)
