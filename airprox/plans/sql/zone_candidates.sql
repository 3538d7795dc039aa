SELECT icao24, created_at, latitude, longitude, country AS restricted_zone, severity,
       latitude BETWEEN min_lat AND max_lat AND longitude BETWEEN min_lon AND max_lon AS in_box
FROM flights JOIN restricted_airspace
  ON latitude BETWEEN min_lat - 2 AND max_lat + 2 AND longitude BETWEEN min_lon - 2 AND max_lon + 2
WHERE altitude > 1000 AND velocity > 50 AND heading IS NOT NULL
