WITH points AS (FROM flights), held AS MATERIALIZED {{zone_holders}}, crossed AS (
    SELECT DISTINCT step.*, country AS restricted_zone
    FROM (FROM {{steps}} WHERE to_at - from_at <= INTERVAL 20 MINUTE AND abs(to_lon - from_lon) < 180) AS step
    JOIN {{border_segments}}
      ON least(from_lon, to_lon) <= greatest(lon1, lon2) AND greatest(from_lon, to_lon) >= least(lon1, lon2)
    JOIN restricted_airspace ON lower(country) = lower(country_name)
    WHERE sign((lon2 - lon1) * (from_lat - lat1) - (lat2 - lat1) * (from_lon - lon1))
        * sign((lon2 - lon1) * (to_lat - lat1) - (lat2 - lat1) * (to_lon - lon1)) < 0
      AND sign((to_lon - from_lon) * (lat1 - from_lat) - (to_lat - from_lat) * (lon1 - from_lon))
        * sign((to_lon - from_lon) * (lat2 - from_lat) - (to_lat - from_lat) * (lon2 - from_lon)) < 0
)
SELECT icao24, from_at, to_at, restricted_zone
FROM crossed
ANTI JOIN held AS a ON a.restricted_zone = crossed.restricted_zone AND a.latitude = from_lat AND a.longitude = from_lon
ANTI JOIN held AS b ON b.restricted_zone = crossed.restricted_zone AND b.latitude = to_lat AND b.longitude = to_lon
