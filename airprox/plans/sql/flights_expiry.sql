SELECT *, partition_date < max(partition_date) OVER () - 1 AS expired, if(expired, 0, rows_before) AS rows_after
FROM (SELECT created_at::DATE AS partition_date, count(*) AS rows_before FROM flights GROUP BY ALL)
