WITH RECURSIVE points AS MATERIALIZED (
    SELECT *, row_number() OVER () AS point
    FROM (SELECT DISTINCT icao24, created_at, latitude, longitude FROM flights)
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
), links AS MATERIALIZED (
    SELECT DISTINCT ON (p.point) p.point, q.point AS predecessor,
           2 * 3958.760109 * asin(least(1, sqrt(
               sin(radians(p.latitude - q.latitude) / 2) ** 2 + cos(radians(q.latitude)) * cos(radians(p.latitude))
               * sin(radians(p.longitude - q.longitude) / 2) ** 2))) AS miles
    FROM points AS p JOIN points AS q ON p.icao24 = q.icao24
     AND q.created_at BETWEEN p.created_at - INTERVAL 40 SECOND AND p.created_at - INTERVAL 20 SECOND
    WHERE miles <= 7
    ORDER BY miles, q.created_at, q.latitude, q.longitude
), chains AS (
    SELECT point, point AS origin, 0 AS hops FROM points ANTI JOIN links USING (point)
    UNION ALL
    SELECT links.point, origin, hops + 1 FROM chains JOIN links ON predecessor = chains.point
)
SELECT p.icao24, p.created_at, p.latitude, p.longitude, o.created_at AS origin_at, o.latitude AS origin_latitude,
       o.longitude AS origin_longitude, hops
FROM chains JOIN points AS p USING (point) JOIN points AS o ON o.point = origin
