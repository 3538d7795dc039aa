WITH flights AS MATERIALIZED (
    FROM {{decoded_messages}} WHERE reject_reason IS NULL AND abs(epoch_us(logged_at) - epoch_us(event_time)) <= 120e6
)
SELECT time_bucket(INTERVAL 30 SECOND, event_time) - back * INTERVAL 30 SECOND AS window_start, restricted_zone,
       count(DISTINCT icao24) AS aircraft, count(DISTINCT icao24) FILTER (zone_status = 'INSIDE') AS inside_aircraft,
       max(risk_score) AS max_risk_score
FROM {{scored_pairs}}, range(4) AS slides(back)
WHERE in_current_view
GROUP BY ALL
