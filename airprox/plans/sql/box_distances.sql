WITH country_borders AS (SELECT '' AS country_name, '{}' AS border WHERE false)
SELECT icao24, created_at, latitude, longitude, country AS restricted_zone, miles_from_zone AS miles_from_box
FROM {{band_pairs}}
