SELECT country, severity, reason, since, updated_at AS last_updated,
       list_position(['CLOSED', 'HIGH RISK', 'RESTRICTED'], severity)::INT AS severity_rank
FROM restricted_airspace
ORDER BY severity_rank NULLS FIRST, country
