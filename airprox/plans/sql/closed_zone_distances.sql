-- The unrounded distance from each distinct place on the globe to each closed zone.
WITH pairs AS (
    FROM (SELECT DISTINCT latitude, longitude FROM flights), restricted_airspace
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND severity = 'CLOSED'
)
SELECT latitude, longitude, country AS restricted_zone, min(exact_miles) AS exact_miles
FROM {{measured_pairs}}
GROUP BY ALL
