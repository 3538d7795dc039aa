-- Every message of the topic with its cleaned fields, and the reason to reject it, if any.
WITH parsed AS (
    SELECT *, try_cast(payload AS JSON) AS body,
           [if(json_type(member) IN ('DOUBLE', 'BIGINT', 'UBIGINT'), member::TEXT, NULL) FOR member
            IN json_extract(body, ['latitude', 'longitude', 'altitude', 'heading', 'velocity', 'vertical_rate'])]
              AS numbers,
           [round(number::DECIMAL(38, 18), 1)::DOUBLE FOR number IN numbers[3:]] AS rounded
    FROM position_messages
)
SELECT message_id, logged_at, payload, body ->> '$.icao24' AS icao24, trim(body ->> '$.callsign', ' ') AS callsign,
       numbers[1]::DOUBLE AS latitude, numbers[2]::DOUBLE AS longitude, rounded[1] AS altitude, rounded[2] AS heading,
       rounded[3] AS velocity, rounded[4] AS vertical_rate, body ->> '$.timestamp' AS reported_at,
       time_bucket(INTERVAL 30 SECOND, logged_at) AS created_at,
       CASE WHEN regexp_full_match(reported_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?\+00:00')
            THEN try_cast(reported_at[:-7] AS TIMESTAMP) END AS event_time,
       CASE WHEN coalesce(payload, '') = '' THEN 'empty' WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN latitude IS NULL THEN 'no_latitude' WHEN longitude IS NULL THEN 'no_longitude'
            WHEN icao24 IS NULL THEN 'no_icao24' END AS reject_reason
FROM parsed
