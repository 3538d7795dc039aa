SELECT icao24, created_at, latitude, longitude, country AS restricted_zone, severity, contained, miles_from_zone
FROM {{band_pairs}}
WHERE miles_from_zone <= 138
