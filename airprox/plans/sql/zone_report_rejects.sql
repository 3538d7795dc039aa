SELECT run_at, entry_no, coalesce(reported_country, '') AS country, severity
FROM {{reported_zones}} AS entry
WHERE entry.country IS NULL
