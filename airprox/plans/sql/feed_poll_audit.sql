WITH counts AS (
    SELECT poll_id, count(*) AS listed, count(numbers['lat'] + numbers['lon']) AS placed,
           count(numbers['lat'] + numbers['lon']) FILTER (numbers['seen_pos'] <= 30) AS fresh
    FROM {{feed_aircraft}} GROUP BY ALL
)
SELECT poll_id, polled_at,
       CASE WHEN coalesce(http_status, 400) >= 400 THEN 'request_failed'
            WHEN json_type(try_cast(body AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
            WHEN listed IS NULL THEN 'no_aircraft' ELSE 'ok' END AS outcome,
       coalesce(listed, 0) AS fetched, coalesce(listed - placed, 0) AS no_position,
       coalesce(placed - fresh, 0) AS stale,
       coalesce(fresh, 0) AS published
FROM feed_polls LEFT JOIN counts USING (poll_id)
