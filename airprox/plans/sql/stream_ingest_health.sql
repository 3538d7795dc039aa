SELECT created_at AS slot_start, count(*) AS messages, count(*) FILTER (is_kept) AS kept,
       count(reject_reason) AS rejected,
       count(DISTINCT icao24) FILTER (is_kept) AS aircraft, count(*) FILTER (is_kept AND delay IS NULL) AS unstamped,
       count(*) FILTER (is_kept AND delay > 120) AS late, max(delay) FILTER (is_kept) AS max_delay_seconds
FROM (
    SELECT *, reject_reason IS NULL AS is_kept, (epoch_us(logged_at) - epoch_us(event_time)) / 1e6 AS delay
    FROM {{decoded_messages}}
)
GROUP BY ALL
