-- Every edge of some length in country_borders. Open rings are closed.
WITH ends AS (
    SELECT * EXCLUDE (ring), generate_subscripts(ring, 1)::INT - 1 AS edge_no,
           unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b
    FROM {{border_rings}}
)
SELECT * EXCLUDE (a, b), a[1] AS lon1, a[2] AS lat1, b[1] AS lon2, b[2] AS lat2 FROM ends WHERE a != b
