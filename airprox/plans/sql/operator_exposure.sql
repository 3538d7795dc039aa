SELECT CASE WHEN regexp_matches(callsign, '^[A-Za-z]{3}[0-9]') THEN upper(callsign[:3]) END AS operator_code,
       count(*) AS positions, count(DISTINCT icao24) AS aircraft, count(*) FILTER (score >= 5) AS high_risk_positions,
       high_risk_positions / positions AS high_risk_share, count(*) FILTER (score = 10) AS closed_positions,
       count(DISTINCT icao24) FILTER (score = 10) AS closed_aircraft
FROM {{scored_flights}}
GROUP BY operator_code
