FROM flights WHERE created_at = (SELECT max(created_at) FROM flights)
