WITH candidates AS (SELECT *, created_at AS period FROM {{risk_pairs}})
FROM {{worst_pairs}}
