SELECT icao24,
       last(registration ORDER BY place) FILTER (registration != '') AS registration,
       last(aircraft_type ORDER BY place) FILTER (aircraft_type != '') AS aircraft_type,
       last(description ORDER BY place) FILTER (description != '') AS description,
       last(category ORDER BY place) FILTER (category != '') AS category,
       min(polled_at) AS first_seen, max(polled_at) AS last_seen, count(*) AS reports,
       count(DISTINCT nullif(registration, '')) AS registrations
FROM (SELECT *, (polled_at, poll_id, entry_no) AS place FROM {{extended_records}})
WHERE icao24 != ''
GROUP BY icao24
