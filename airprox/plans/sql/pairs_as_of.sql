-- The scored pairs of each position with the zone list that was in force at its time.
WITH runs AS MATERIALIZED {{batch_runs}},
restricted_airspace AS (FROM {{reported_zones}} WHERE country IS NOT NULL AND run_at IN (SELECT zones_as_of FROM runs))
FROM {{scored_pairs}} JOIN runs USING (created_at)
WHERE in_current_view AND run_at = zones_as_of
