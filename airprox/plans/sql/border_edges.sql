SELECT lower(country_name) AS country_key, polygon_no, ring_no, edge_no, lon1, lat1, lon2, lat2,
       2 * 3958.760109 * asin(sqrt(sin(radians(lat2 - lat1) / 2) ** 2
           + cos(radians(lat1)) * cos(radians(lat2)) * sin(radians(lon2 - lon1) / 2) ** 2)) AS miles
FROM {{border_segments}}
