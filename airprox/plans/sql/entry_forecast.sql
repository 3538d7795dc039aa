WITH courses AS (
    SELECT icao24, created_at, latitude, longitude, minute, radians(latitude) AS phi, radians(heading) AS course,
           velocity * 1852 * minute / 60 / 6371008.8 AS arc,
           asin(least(1, greatest(-1, sin(phi) * cos(arc) + cos(phi) * sin(arc) * cos(course)))) AS to_phi,
           longitude + degrees(atan2(sin(course) * sin(arc) * cos(phi), cos(arc) - sin(phi) * sin(to_phi))) AS east,
           degrees(to_phi) AS to_latitude, east - 360 * floor((east + 180) / 360) AS to_longitude
    FROM flights, range(1, 11) AS minutes(minute)
    WHERE altitude > 1000 AND velocity > 50 AND heading IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
), points AS (SELECT latitude, longitude FROM courses UNION SELECT to_latitude, to_longitude FROM courses),
closed AS MATERIALIZED (FROM {{zone_holders}} WHERE is_closed)
SELECT icao24, created_at, later.restricted_zone, min(minute)::INT AS minutes_to_entry
FROM courses
JOIN closed AS later ON later.latitude = to_latitude AND later.longitude = to_longitude
ANTI JOIN closed AS own
  ON own.latitude = courses.latitude AND own.longitude = courses.longitude
    AND own.restricted_zone = later.restricted_zone
GROUP BY ALL
