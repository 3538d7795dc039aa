WITH country_borders AS MATERIALIZED {{map_features}}, edges AS MATERIALIZED {{border_segments}}, crossed AS (
    SELECT file_id, feature_no, polygon_no, ring_no, count(*) AS crossings
    FROM edges AS a JOIN edges AS b USING (file_id, feature_no, polygon_no, ring_no)
    WHERE a.edge_no < b.edge_no
      AND sign((a.lon2 - a.lon1) * (b.lat1 - a.lat1) - (a.lat2 - a.lat1) * (b.lon1 - a.lon1))
        * sign((a.lon2 - a.lon1) * (b.lat2 - a.lat1) - (a.lat2 - a.lat1) * (b.lon2 - a.lon1)) < 0
      AND sign((b.lon2 - b.lon1) * (a.lat1 - b.lat1) - (b.lat2 - b.lat1) * (a.lon1 - b.lon1))
        * sign((b.lon2 - b.lon1) * (a.lat2 - b.lat1) - (b.lat2 - b.lat1) * (a.lon2 - b.lon1)) < 0
    GROUP BY ALL
), areas AS (
    SELECT file_id, feature_no, polygon_no, ring_no, sum(lon1 * lat2 - lon2 * lat1) / 2 AS area FROM edges GROUP BY ALL
)
SELECT file_id, feature_no, polygon_no, ring_no, len(ring)::INT AS positions, ring[1] = ring[-1] AS is_closed,
       len([1 FOR pair IN list_zip(ring, ring[2:]) IF pair[1] = pair[2]])::INT AS repeats,
       coalesce(crossings, 0) AS crossings, coalesce(area, 0) AS signed_area
FROM {{border_rings}}
LEFT JOIN crossed USING (file_id, feature_no, polygon_no, ring_no)
LEFT JOIN areas USING (file_id, feature_no, polygon_no, ring_no)
