SELECT date_trunc('hour', created_at) AS hour_start, floor(latitude)::INT AS cell_lat,
       floor(longitude)::INT AS cell_lon,
       count(*) AS positions, count(DISTINCT icao24) AS aircraft, avg(altitude) AS mean_altitude,
       max(score) AS max_risk_score, avg(score) AS mean_risk_score
FROM {{scored_flights}}
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
GROUP BY ALL
