-- Every element of every chosen attempt, with the proper name and the trusted box if its country is known.
WITH elements AS (
    SELECT run_at, generate_subscripts(entries, 1)::INT - 1 AS entry_no, unnest(entries) AS entry
    FROM {{judged_attempts}} WHERE chosen
), members AS (
    SELECT run_at, entry_no,
           [if(json_type(member) = 'VARCHAR', member ->> '$', NULL)
            FOR member IN json_extract(entry, ['country', 'reason', 'severity', 'since'])] AS texts,
           regexp_replace(texts[1], '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g') AS reported_country
    FROM elements
)
SELECT run_at, entry_no, reported_country, country, texts[2] AS reason, min_lat, max_lat, min_lon, max_lon,
       texts[3] AS severity,
       if(regexp_full_match(texts[4], '\d{4}-\d\d-\d\d'), try_cast(texts[4] AS DATE), NULL) AS since
FROM members LEFT JOIN country_bounds ON lower(reported_country) = lower(country)
