-- Each row of `pairs`, a position and a zone, with its containment and its distance, however far.
WITH shaped AS MATERIALIZED (
    SELECT *, hash(if(has_border, lower(country), [min_lat, max_lat, min_lon, max_lon]::TEXT)) AS shape
    FROM (SELECT *, lower(country) IN (SELECT lower(country_name) FROM country_borders) AS has_border FROM pairs)
), arcs AS (
    SELECT hash(lower(country_name)) AS shape, lon1, lat1, lon2, lat2 FROM {{border_segments}}
    UNION
    SELECT shape, unnest([min_lon, max_lon, max_lon, min_lon]), unnest([min_lat, min_lat, max_lat, max_lat]),
           unnest([max_lon, max_lon, min_lon, min_lon]), unnest([min_lat, max_lat, max_lat, min_lat])
    FROM shaped WHERE NOT has_border
), points AS (FROM shaped), probes AS (FROM shaped),
held AS (SELECT DISTINCT latitude, longitude, hash(lower(country_name)) AS shape, true AS is_held FROM {{holders}})
SELECT shaped.* EXCLUDE (has_border, shape),
       CASE WHEN has_border THEN is_held IS NOT NULL END AS contained,
       CASE WHEN coalesce(contained, is_left) THEN 0 ELSE miles END AS exact_miles,
       round(exact_miles, 1) AS miles_from_zone
FROM shaped
JOIN {{nearest_arcs}} USING (shape, latitude, longitude)
LEFT JOIN held USING (shape, latitude, longitude)
