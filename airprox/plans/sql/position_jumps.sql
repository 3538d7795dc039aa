SELECT icao24, from_at, to_at, to_lat AS latitude, to_lon AS longitude,
       2 * 3958.760109 * asin(least(1, sqrt(
           sin(radians(to_lat - from_lat) / 2) ** 2
           + cos(radians(from_lat)) * cos(radians(to_lat)) * sin(radians(to_lon - from_lon) / 2) ** 2))) AS miles,
       miles / (epoch(to_at - from_at) / 3600) AS miles_per_hour
FROM {{steps}}
WHERE miles_per_hour > 1200
