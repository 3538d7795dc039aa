-- The rows of the border table, with each geometry as it was downloaded.
WITH named AS MATERIALIZED (
    SELECT file_id, feature_no, coalesce(country_name, source_name) AS country_name, source_name, iso_a3, border
    FROM {{map_features}} LEFT JOIN name_overrides USING (source_name)
    WHERE source_name != '' AND border NOT IN ('', '{}', '[]')
)
SELECT *, false AS is_alias FROM named
UNION ALL
SELECT named.* REPLACE (alias_name AS country_name), true FROM named JOIN region_aliases USING (country_name)
