WITH country_bounds AS MATERIALIZED {{border_bounds}}
SELECT entry_no, part, zones.* EXCLUDE (entry_no)
FROM {{zone_refresh}} AS zones JOIN country_bounds USING (country, min_lat, max_lat, min_lon, max_lon)
