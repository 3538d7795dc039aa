WITH flights AS MATERIALIZED (
    FROM {{extended_records}} WHERE squawk IN ('7500', '7600', '7700') OR emergency NOT IN ('none', '')
), nearest AS (
    SELECT DISTINCT ON (poll_id, entry_no) poll_id, entry_no, country AS restricted_zone, severity, miles_from_zone
    FROM {{band_pairs}} WHERE miles_from_zone <= 138
    ORDER BY miles_from_zone, country, severity NULLS FIRST
)
SELECT poll_id, entry_no, polled_at, icao24, callsign, squawk, emergency, restricted_zone, severity, miles_from_zone
FROM flights LEFT JOIN nearest USING (poll_id, entry_no)
