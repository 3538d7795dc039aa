-- The moments in which an address has one position, and that on the globe.
FROM (SELECT DISTINCT icao24, created_at, latitude, longitude FROM flights)
QUALIFY count(*) OVER (PARTITION BY icao24, created_at) = 1 AND abs(latitude) <= 90 AND abs(longitude) <= 180
