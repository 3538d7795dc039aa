WITH positions AS (
    SELECT country_name, border_no, polygon_no, unnest(ring)[1] AS lon, unnest(ring)[2] AS lat FROM {{border_rings}}
), parted AS (
    SELECT lat, lon, min(country_name) OVER named AS country,
           CASE WHEN max(lon) OVER named - min(lon) OVER named < 180 THEN 'whole'
                WHEN min(lon) OVER (PARTITION BY border_no, polygon_no) < 0 THEN 'west' ELSE 'east' END AS part
    FROM positions WINDOW named AS (PARTITION BY lower(country_name))
)
SELECT country, part, min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon
FROM parted
GROUP BY ALL
