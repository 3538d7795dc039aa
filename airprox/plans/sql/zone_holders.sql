-- Each distinct place in `points` with every zone that has a border around it, and whether that zone is closed.
SELECT latitude, longitude, country AS restricted_zone, coalesce(bool_or(severity = 'CLOSED'), false) AS is_closed
FROM {{holders}} JOIN restricted_airspace ON lower(country) = lower(country_name)
GROUP BY ALL
