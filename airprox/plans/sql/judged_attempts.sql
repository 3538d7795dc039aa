-- Every research answer with its outcome, its array of entries if it is good, and whether its run used it.
WITH spaces AS (SELECT '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$' AS padding), answers AS (
    SELECT report_id, run_at, attempt,
           [regexp_replace(regexp_replace(regexp_replace(part, padding, '', 'g'), '^json', ''), padding, '', 'g')
            FOR part IN string_split(response, '```')] AS parts,
           coalesce([part FOR part IN parts IF len(parts) > 1 AND part[1] = '['][1],
                    regexp_replace(response, padding, '', 'g'), '') AS answer
    FROM zone_reports, spaces
)
SELECT report_id, run_at, attempt, try_cast(answer AS JSON) -> '$[*]' AS entries,
       CASE WHEN answer = '' THEN 'blank' WHEN answer[1] != '[' THEN 'no_array' WHEN entries IS NULL THEN 'bad_json'
            WHEN len(entries) = 0 THEN 'empty_array' ELSE 'good' END AS outcome,
       outcome = 'good' AND row_number() OVER (PARTITION BY run_at, outcome ORDER BY attempt, report_id) = 1 AS chosen
FROM answers
