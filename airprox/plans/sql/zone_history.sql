WITH entries AS MATERIALIZED (
    SELECT DISTINCT run_at, dense_rank() OVER (ORDER BY run_at) AS run_no, country, severity FROM {{reported_zones}}
), stretches AS (
    SELECT country, severity, min(run_at) AS valid_from, max(run_no) AS last_no, count(*) AS runs
    FROM (SELECT *, run_no - row_number() OVER (PARTITION BY country, severity ORDER BY run_no) AS island FROM entries)
    WHERE country IS NOT NULL
    GROUP BY country, severity, island
)
SELECT country, severity, valid_from, (SELECT min(run_at) FROM entries WHERE run_no = last_no + 1) AS valid_to, runs
FROM stretches
