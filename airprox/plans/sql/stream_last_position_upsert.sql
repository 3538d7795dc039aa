SELECT DISTINCT ON (icao24) *
FROM (
    SELECT icao24, event_time, latitude, longitude, altitude, callsign, true AS from_stream
    FROM {{decoded_messages}} WHERE reject_reason IS NULL
    UNION ALL
    SELECT icao24, try_cast(reported_at[:-7] AS TIMESTAMP), latitude, longitude, altitude, callsign, false
    FROM flights WHERE regexp_full_match(reported_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?\+00:00')
)
WHERE event_time IS NOT NULL
ORDER BY event_time DESC, latitude DESC, longitude DESC, altitude DESC NULLS LAST, callsign DESC NULLS LAST,
         from_stream DESC
