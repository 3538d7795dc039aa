SELECT *, created_at AS snapshot_time FROM {{risk_history}} WHERE created_at = (SELECT max(created_at) FROM flights)
