WITH candidates AS (
    SELECT *, 0 AS period FROM {{scored_pairs}}
    WHERE in_older_view AND created_at >= (SELECT max(created_at) FROM flights) - INTERVAL 2 MINUTE
)
FROM {{worst_pairs}}
