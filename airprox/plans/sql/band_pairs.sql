-- Every position with each zone in whose two-degree band it lies, measured.
WITH pairs AS (
    FROM flights JOIN restricted_airspace
      ON latitude BETWEEN min_lat - 2 AND max_lat + 2 AND longitude BETWEEN min_lon - 2 AND max_lon + 2
)
FROM {{measured_pairs}}
