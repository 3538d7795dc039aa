WITH points AS (FROM flights),
countries AS MATERIALIZED (SELECT latitude, longitude, min(country_name) AS name FROM {{holders}} GROUP BY ALL)
SELECT origin.name AS from_country, target.name AS to_country, count(*) AS crossings, count(DISTINCT icao24) AS aircraft
FROM {{steps}}
LEFT JOIN countries AS origin ON origin.latitude = from_lat AND origin.longitude = from_lon
LEFT JOIN countries AS target ON target.latitude = to_lat AND target.longitude = to_lon
WHERE to_at - from_at <= INTERVAL 2 MINUTE AND origin.name IS DISTINCT FROM target.name
GROUP BY ALL
