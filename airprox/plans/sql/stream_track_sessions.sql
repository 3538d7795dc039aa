WITH gaps AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY icao24 ORDER BY event_time) AS gap
    FROM {{decoded_messages}}
    WHERE reject_reason IS NULL AND abs(epoch_us(logged_at) - epoch_us(event_time)) <= 600e6
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 2 MINUTE) OVER (PARTITION BY icao24 ORDER BY event_time) AS spell
    FROM gaps
)
SELECT icao24, min(event_time) AS first_at, max(event_time) AS last_at, count(*) AS messages,
       max(altitude) AS max_altitude
FROM numbered
GROUP BY icao24, spell
