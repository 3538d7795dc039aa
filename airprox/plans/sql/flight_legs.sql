WITH gaps AS (
    SELECT *, created_at - lag(created_at) OVER (PARTITION BY icao24 ORDER BY created_at) AS gap,
           (created_at, latitude, longitude) AS place
    FROM flights
), numbered AS MATERIALIZED (
    SELECT *, count(*) FILTER (gap > INTERVAL 10 MINUTE) OVER (PARTITION BY icao24 ORDER BY created_at) AS leg FROM gaps
), callsigns AS (
    SELECT DISTINCT ON (icao24, leg) icao24, leg, callsign AS commonest FROM numbered WHERE callsign != ''
    GROUP BY icao24, leg, callsign ORDER BY count(*) DESC, callsign
)
SELECT icao24, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS positions,
       count(DISTINCT created_at) AS batches, min(place)[2] AS start_latitude, min(place)[3] AS start_longitude,
       max(place)[2] AS end_latitude, max(place)[3] AS end_longitude, min(commonest) AS callsign,
       max(altitude) AS max_altitude
FROM numbered LEFT JOIN callsigns USING (icao24, leg)
GROUP BY icao24, leg
