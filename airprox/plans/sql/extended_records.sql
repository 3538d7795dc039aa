-- The 19 published values of every aircraft with a fresh position.
WITH fresh AS (
    SELECT *, [regexp_replace(coalesce(texts[key], ''), '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g')
               FOR key IN ['hex', 'flight', 'r', 't', 'desc']] AS stripped
    FROM {{feed_aircraft}}
    WHERE numbers['lat'] IS NOT NULL AND numbers['lon'] IS NOT NULL AND numbers['seen_pos'] <= 30
)
SELECT poll_id, entry_no, polled_at, lower(stripped[1]) AS icao24, stripped[2] AS callsign, stripped[3] AS registration,
       stripped[4] AS aircraft_type, stripped[5] AS description, numbers['lat'] AS latitude,
       numbers['lon'] AS longitude,
       if(texts['alt_baro'] IS NULL, numbers['alt_baro'], 0) AS altitude,
       if(texts['alt_geom'] IS NULL, numbers['alt_geom'], 0) AS altitude_geom,
       numbers['gs'] AS velocity, numbers['track'] AS heading,
       if(numbers['geom_rate'] != 0, numbers['geom_rate'], numbers['baro_rate']) AS vertical_rate,
       texts['squawk'] AS squawk, coalesce(texts['emergency'], 'none') AS emergency, texts['category'] AS category,
       coalesce(texts['type'], 'unknown') AS source, numbers['seen_pos'] AS seen_pos, numbers['dst'] AS distance_km,
       strftime(polled_at, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS reported_at
FROM fresh
