SELECT DISTINCT ON (icao24, restricted_zone, flight_date)
       icao24, restricted_zone, created_at::DATE AS flight_date, miles_from_zone AS min_miles, created_at AS closest_at,
       latitude, longitude, count(DISTINCT created_at) OVER passes AS batches,
       max(risk_score) OVER passes AS max_risk_score
FROM {{risk_pairs}}
WINDOW passes AS (PARTITION BY icao24, restricted_zone, created_at::DATE)
ORDER BY miles_from_zone, created_at, latitude, longitude
