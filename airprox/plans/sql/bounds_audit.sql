SELECT country, count(lat1) AS vertices, min(lat1) AS border_min_lat, max(lat1) AS border_max_lat,
       min(lon1) AS border_min_lon, max(lon1) AS border_max_lon,
       count(*) FILTER (lat1 < min_lat OR lat1 > max_lat OR lon1 < min_lon OR lon1 > max_lon) AS outside_box,
       count(*) FILTER (lat1 < min_lat - 2 OR lat1 > max_lat + 2 OR lon1 < min_lon - 2 OR lon1 > max_lon + 2)
         AS outside_band
FROM country_bounds
LEFT JOIN (SELECT DISTINCT lower(country_name) AS name, lon1, lat1 FROM {{border_segments}}) ON lower(country) = name
GROUP BY ALL
