-- Only borders that come within three degrees of a position's latitude are tried, to keep this affordable.
WITH extents AS (
    SELECT lower(country_name) AS name, min(lat1) - 3 - max(abs(lon2 - lon1)) AS south,
           max(lat1) + 3 + max(abs(lon2 - lon1)) AS north
    FROM {{border_segments}} GROUP BY ALL
), pairs AS (
    FROM flights, restricted_airspace LEFT JOIN extents ON lower(country) = name
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND coalesce(latitude BETWEEN south AND north, true)
      AND NOT (latitude BETWEEN min_lat - 2 AND max_lat + 2 AND longitude BETWEEN min_lon - 2 AND max_lon + 2)
)
SELECT icao24, created_at, latitude, longitude, country AS restricted_zone, severity, contained, miles_from_zone
FROM {{measured_pairs}}
WHERE miles_from_zone <= 138
