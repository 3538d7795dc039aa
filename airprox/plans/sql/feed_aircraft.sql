-- Every element of every usable poll's array, with its JSON numbers and strings as two maps.
WITH elements AS (
    SELECT poll_id, polled_at, generate_subscripts(listed, 1)::INT - 1 AS entry_no, unnest(listed) AS aircraft
    FROM (SELECT *, try_cast(body AS JSON) -> '$.ac[*]' AS listed FROM feed_polls WHERE http_status < 400)
)
SELECT poll_id, polled_at, entry_no,
       map_entries(try_cast(if(json_type(aircraft) = 'OBJECT', aircraft, NULL) AS MAP(TEXT, JSON))) AS members,
       map_from_entries([(m.key, try_cast(m.value AS DOUBLE)) FOR m IN members
                         IF json_type(m.value) IN ('DOUBLE', 'BIGINT', 'UBIGINT')]) AS numbers,
       map_from_entries([(m.key, m.value ->> '$') FOR m IN members IF json_type(m.value) = 'VARCHAR']) AS texts
FROM elements
