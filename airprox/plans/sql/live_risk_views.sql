WITH earlier AS MATERIALIZED (FROM flights WHERE created_at < (SELECT max(created_at) FROM flights)),
     reloaded AS MATERIALIZED (SELECT * EXCLUDE (entry_no) FROM {{zone_refresh}})
(WITH flights AS (FROM earlier) SELECT 'initial' AS stage, * FROM {{both_risk_views}})
UNION ALL
(SELECT 'appended', * FROM {{both_risk_views}})
UNION ALL
(WITH restricted_airspace AS (FROM reloaded) SELECT 'reloaded', * FROM {{both_risk_views}})
