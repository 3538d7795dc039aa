WITH spaces AS (SELECT '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$' AS padding), counted AS (
    SELECT country, zone_rows, count(*) FILTER (lower(country) = lower(country_name)) AS border_rows,
           count(*) FILTER (regexp_replace(lower(country), padding, '', 'g')
                            = regexp_replace(lower(country_name), padding, '', 'g')) AS alike
    FROM (SELECT country, count(*) AS zone_rows FROM restricted_airspace GROUP BY ALL), spaces
    LEFT JOIN country_borders ON true
    GROUP BY ALL
)
SELECT country, zone_rows, border_rows, border_rows = 0 AS uses_box, uses_box AND alike > 0 AS lost_by_padding
FROM counted
