WITH candidates AS (
    SELECT *, 0 AS period FROM {{risk_pairs}}
    WHERE created_at >= (SELECT max(created_at) FROM flights) - INTERVAL 2 MINUTE
)
FROM {{worst_pairs}}
