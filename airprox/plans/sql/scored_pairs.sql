-- The band pairs of eligible positions, scored, and whether the current and the older form of the view keep them.
SELECT *, country AS restricted_zone, (max_lat - min_lat) * (max_lon - min_lon) AS zone_area,
       CASE WHEN miles_from_zone = 0 THEN 'INSIDE' WHEN miles_from_zone <= 69 THEN 'NEAR'
            WHEN miles_from_zone <= 138 THEN 'APPROACHING' END AS zone_status,
       coalesce(list_position(['CLOSED', 'HIGH RISK', 'RESTRICTED'], severity), 4) AS grade,
       CASE zone_status WHEN 'INSIDE' THEN [10, 7, 5, 3][grade]
         WHEN 'NEAR' THEN [7, 5, 3, 2][grade] ELSE 2 END AS risk_score,
       MAP {10: '🔴 CRITICAL', 7: '🟠 HIGH', 5: '🟠 HIGH', 3: '🟡 MEDIUM', 2: '🟢 LOW'}[risk_score] AS risk_label,
       miles_from_zone <= 138 AS in_current_view,
       contained OR contained IS NULL AND miles_from_zone < 999 AS in_older_view
FROM {{band_pairs}}
WHERE altitude > 1000 AND velocity > 50 AND heading IS NOT NULL
