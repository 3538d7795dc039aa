SELECT view_form, (SELECT max(created_at) FROM flights) AS as_of, * EXCLUDE (view_form)
FROM (SELECT 'distance' AS view_form, * FROM {{risk_view}} UNION ALL SELECT 'exclude', * FROM {{risk_view_exclude}})
