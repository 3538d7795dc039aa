WITH points AS (FROM flights), bordered AS (
    SELECT country AS restricted_zone, list((min_lat, max_lat, min_lon, max_lon)) AS boxes FROM restricted_airspace
    WHERE lower(country) IN (SELECT lower(country_name) FROM country_borders)
    GROUP BY ALL
), tested AS (
    SELECT restricted_zone, is_closed IS NOT NULL AS in_border,
           len([1 FOR b IN boxes IF latitude BETWEEN b[1] AND b[2] AND longitude BETWEEN b[3] AND b[4]]) > 0 AS in_box
    FROM bordered LEFT JOIN flights ON true LEFT JOIN {{zone_holders}} USING (latitude, longitude, restricted_zone)
)
SELECT restricted_zone, count(*) FILTER (in_box AND in_border) AS in_both,
       count(*) FILTER (in_box AND NOT in_border) AS box_only,
       count(*) FILTER (in_border AND NOT in_box) AS border_only,
       box_only / nullif(in_both + box_only, 0) AS false_positive_share
FROM tested
GROUP BY restricted_zone
