-- Every feature of the readable map files.
WITH features AS (
    SELECT file_id, generate_subscripts(listed, 1)::INT - 1 AS feature_no, unnest(listed) AS feature
    FROM (SELECT file_id, try_cast(geojson AS JSON) -> '$.features[*]' AS listed FROM border_files)
)
SELECT file_id, feature_no,
       coalesce(nullif(feature ->> '$.properties.ADMIN', ''), feature ->> '$.properties.name') AS source_name,
       coalesce(feature ->> '$.properties.ISO_A3', '') AS iso_a3, feature ->> '$.geometry' AS border
FROM features
