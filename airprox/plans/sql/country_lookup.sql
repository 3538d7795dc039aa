WITH points AS (FROM flights)
SELECT icao24, created_at, latitude, longitude, country_name
FROM flights LEFT JOIN {{holders}} USING (latitude, longitude)
