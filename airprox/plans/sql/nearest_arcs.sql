-- Each distinct row of `probes` against all `arcs` of its shape: the miles to the nearest, and whether the place
-- is to the left of them all.
WITH ends AS (
    SELECT shape,
           cos(radians(lat1)) * cos(radians(lon1)) AS a1, cos(radians(lat1)) * sin(radians(lon1)) AS a2,
           sin(radians(lat1)) AS a3,
           cos(radians(lat2)) * cos(radians(lon2)) AS b1, cos(radians(lat2)) * sin(radians(lon2)) AS b2,
           sin(radians(lat2)) AS b3
    FROM arcs
), planes AS MATERIALIZED (
    SELECT *, a2 * b3 - a3 * b2 AS n1, a3 * b1 - a1 * b3 AS n2, a1 * b2 - a2 * b1 AS n3,
           sqrt(n1 * n1 + n2 * n2 + n3 * n3) AS sine
    FROM ends
), places AS MATERIALIZED (
    SELECT DISTINCT shape, latitude, longitude,
           cos(radians(latitude)) * cos(radians(longitude)) AS p1,
           cos(radians(latitude)) * sin(radians(longitude)) AS p2, sin(radians(latitude)) AS p3
    FROM probes
), nearest AS (
    SELECT shape, latitude, longitude,
           min((p1 - a1) * (p1 - a1) + (p2 - a2) * (p2 - a2) + (p3 - a3) * (p3 - a3)) AS squared_chord,
           min(CASE WHEN (n2 * a3 - n3 * a2) * p1 + (n3 * a1 - n1 * a3) * p2 + (n1 * a2 - n2 * a1) * p3 > 0
                     AND (b2 * n3 - b3 * n2) * p1 + (b3 * n1 - b1 * n3) * p2 + (b1 * n2 - b2 * n1) * p3 > 0
                    THEN abs(n1 * p1 + n2 * p2 + n3 * p3) / sine END) AS off_plane,
           min(n1 * p1 + n2 * p2 + n3 * p3) > 0 AS is_left
    FROM places JOIN planes USING (shape)
    GROUP BY ALL
)
SELECT shape, latitude, longitude, is_left,
       least(2 * asin(least(sqrt(squared_chord) / 2, 1)), asin(off_plane)) * 6371008.8 * 0.000621371 AS miles
FROM nearest
