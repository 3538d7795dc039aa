SELECT * EXCLUDE (run_at, reported_country), run_at AS updated_at
FROM {{reported_zones}}
QUALIFY run_at = max(run_at) OVER () AND country IS NOT NULL
