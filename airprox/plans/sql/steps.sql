-- Consecutive fixes of an address.
SELECT icao24, lag(created_at) OVER track AS from_at, created_at AS to_at, lag(latitude) OVER track AS from_lat,
       lag(longitude) OVER track AS from_lon, latitude AS to_lat, longitude AS to_lon
FROM {{fixes}}
WINDOW track AS (PARTITION BY icao24 ORDER BY created_at)
QUALIFY from_at IS NOT NULL
