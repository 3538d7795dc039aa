SELECT row_number() OVER (ORDER BY count(DISTINCT icao24) DESC, restricted_zone)::INT AS place, restricted_zone,
       count(DISTINCT icao24) AS flight_count
FROM {{snapshot_rebuild}}
WHERE zone_status = 'INSIDE'
GROUP BY restricted_zone
QUALIFY place <= 10
ORDER BY place
